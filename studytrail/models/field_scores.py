"""Predict each student's accuracy in every field, including fields they have not practised.

The Rasch model provides a prior mean from student ability and field difficulty. For practised
fields, the observed accuracy is shrunk towards that prior. The amount of shrinkage is estimated
from how much results vary around the Rasch predictions (empirical Bayes).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit, struct

from studytrail.functions.counts import row_count
from studytrail.models.rasch import fit_rasch
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.profiles import compute_field_baseline
from studytrail.policy import MIN_QUESTIONS
from studytrail.storage.scratch import materialize
from studytrail.storage.versions import Version

# Bounds on the prior's effective sample size, in questions.
_PRIOR_WEIGHT_BOUNDS = (1.0, 1000.0)

_EXPECTED_ACCURACY_SQL = "1 / (1 + exp(difficulty - ability)) AS expected"


def _expected_scores(students: DataFrame, fields: DataFrame) -> DataFrame:
    """Return `asked` and `solved` counts and `expected` accuracy for every student-field pair."""
    all_fields = fields.agg(collect_list(struct(*fields.columns))).scalar()
    return (
        students.withColumn("catalogue", all_fields)
        .selectExpr("* EXCEPT (catalogue)", "inline(catalogue)")
        .withColumn("own", expr("int(array_position(positions, position)) - 1"))
        .selectExpr(
            "student_name",
            *fields.columns,
            "coalesce(get(questions, own), 0D) AS asked",
            "coalesce(get(correct, own), 0D) AS solved",
            _EXPECTED_ACCURACY_SQL,
        )
    )


def _estimate_prior_weight(students: DataFrame, fields: DataFrame) -> float:
    """Estimate the beta-binomial precision from the overdispersion of the observed results."""
    variance = "expected * (1 - expected)"
    # Cap each pair's weight so that a shared account cannot dominate the estimate.
    weight = "least(1, 100 / asked)"
    excess_var = (
        f"sum({weight} * (pow(solved - asked * expected, 2) / asked - {variance}))"
    )
    max_excess_var = f"sum({weight} * (asked - 1) * {variance})"
    explode_sql = (
        "inline(arrays_zip(positions, questions, correct)) AS (position, asked, solved)"
    )
    pairs = students.selectExpr("ability", explode_sql).join(
        broadcast_if_fits(fields), "position"
    )
    observations = pairs.selectExpr("asked", "solved", _EXPECTED_ACCURACY_SQL)
    dispersion = observations.selectExpr(
        f"try_divide({excess_var}, {max_excess_var})"
    ).first()[0]
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if dispersion is None or dispersion <= 0:
        return max_weight
    return min(max(1 / dispersion - 1, min_weight), max_weight)


@dataclass(frozen=True)
class FieldScoreModel:
    """A fitted model; the `fields` and `students` tables hold everything needed to predict."""

    fields: DataFrame
    students: DataFrame

    @classmethod
    def fit(cls, totals: DataFrame, valid_totals: DataFrame) -> "FieldScoreModel":
        """Fit the model to totals per student name and field.

        `totals` aggregates all rows and determines which students and fields are covered. Training
        uses only `valid_totals`, which excludes rows with missing or invalid counts.
        """
        rasch = fit_rasch(valid_totals)
        named_totals = totals.filter("student_name IS NOT NULL")
        question_counts = named_totals.groupBy("student_name").agg(
            expr("sum(questions) AS volume")
        )
        eligible_students = question_counts.filter(f"volume >= {MIN_QUESTIONS}").drop(
            "volume"
        )
        students = materialize(
            eligible_students.join(rasch.students, "student_name", "left").fillna(
                0.0, ["ability"]
            )
        )
        fitted_fields = rasch.fields.drop("questions")
        prior_weight = _estimate_prior_weight(students, fitted_fields)
        baselines = (
            compute_field_baseline(totals)
            .filter("questions > 0")
            .select("field", "school_avg")
        )
        fields = baselines.join(fitted_fields, "field", "left").fillna(
            0.0, ["difficulty"]
        )
        return cls(fields.withColumn("prior_weight", lit(prior_weight)), students)

    @classmethod
    def load(cls, version: Version) -> "FieldScoreModel":
        return cls(version.table("model/fields"), version.table("model/students"))

    def save(self, version: Version) -> None:
        version.save_all({"model/fields": self.fields, "model/students": self.students})

    def predict(self) -> DataFrame:
        """Return `predicted_pct` and the field's `school_avg` for every student-field pair."""
        posterior_mean = "(solved + prior_weight * expected) / (asked + prior_weight)"
        return _expected_scores(self.students, self.fields).selectExpr(
            "student_name",
            "field",
            f"{posterior_mean} * 100 AS predicted_pct",
            "school_avg",
        )


def relative_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE against `later_pct`, relative to a school-average baseline.

    Returns one row for `all` pairs with a later result and one for the `unpractised` subset.
    """
    sse_sql = "sum(pow({} - later_pct, 2))"
    ratio = f"sqrt(try_divide({sse_sql.format('predicted_pct')}, {sse_sql.format('school_avg')}))"
    return (
        predictions.filter("later_pct IS NOT NULL")
        .withColumn("pairs", explode(lit(["all", "unpractised"])))
        .filter("pairs = 'all' OR earlier_questions = 0")
        .groupBy("pairs")
        .agg(row_count("compared"), expr(f"{ratio} AS error_ratio"))
    )
