"""Forecast which students will fall below the pass mark in the coming weeks.

A logistic regression is trained on a temporal split: the weeks just before the cutoff supply the
labels and earlier weeks the features. To avoid leakage, training ignores data from the cutoff on.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, lit, when

from studytrail.functions import all_not_null
from studytrail.functions.scores import accuracy
from studytrail.operators.identity import normalize_by_tidy_name
from studytrail.policy import MIN_QUESTIONS, PASS_MARK
from studytrail.schema import COUNT_COLUMNS
from studytrail.session import run_concurrently
from studytrail.storage.scratch import materialize

HORIZON = timedelta(days=14)

# Half-life in days of the exponential decay used for recent accuracy.
_HALF_LIFE = 10

# Pseudo-count of questions at the pass mark, which shrinks small samples towards it.
_SMOOTHING = 10


def _pass_margin_sql(period: str) -> str:
    """Return SQL for a period's smoothed accuracy margin over the pass mark, clipped to [-1, 1]."""
    margin = f"{period}_correct - {period}_questions * {PASS_MARK / 100}D"
    return f"greatest(-1, least(1, 2 * ({margin}) / (abs({period}_questions) + {_SMOOTHING})))"


def student_outcomes(daily: DataFrame, cutoff: date) -> DataFrame:
    """Compute `features` and `earlier_pct` for students with enough questions before the cutoff.

    The `fell_below` label is true if their accuracy from the cutoff on is below the pass mark, and
    null if that period has too few questions.
    """
    weights = {
        "earlier": "int(age > 0)",
        "recent": f"IF(age > 0, pow(0.5D, age / {_HALF_LIFE}), 0)",
        "later": "int(age <= 0)",
    }
    weighted_sums = [
        expr(f"coalesce(sum({column} * {weight}), 0) AS {period}_{column}")
        for period, weight in weights.items()
        for column in COUNT_COLUMNS
    ]
    fell_below = accuracy("later_correct", "later_questions") < PASS_MARK
    return (
        normalize_by_tidy_name(daily.filter(all_not_null("student_name", "study_date")))
        .withColumn("age", datediff(lit(cutoff), "study_date"))
        .groupBy("student_name")
        .agg(*weighted_sums)
        .filter(f"earlier_questions >= {MIN_QUESTIONS}")
        .select(
            "student_name",
            accuracy("earlier_correct", "earlier_questions").alias("earlier_pct"),
            expr(
                f"array({_pass_margin_sql('earlier')}, {_pass_margin_sql('recent')}) AS features"
            ),
            when(expr(f"later_questions >= {MIN_QUESTIONS}"), fell_below).alias(
                "fell_below"
            ),
        )
    )


def build_training_examples(daily: DataFrame, cutoff: date) -> DataFrame:
    """Build `features` and `fell_below` labels from a temporal split of the data before the cutoff.

    The label window is the last two weeks of data, or the later half of the dates if shorter. If
    no student has enough data on both sides of the split, features and labels both come from the
    full history before the cutoff.
    """
    history = daily.filter(col("study_date") < cutoff)
    days = sorted(
        day for (day,) in history.select("study_date").distinct().collect()
    ) or [cutoff]
    split_date = max(days[-1] + timedelta(days=1) - HORIZON, days[len(days) // 2])
    examples = materialize(student_outcomes(history, split_date).dropna())
    if not examples.isEmpty():
        return examples
    return student_outcomes(history, cutoff).withColumn(
        "fell_below", col("earlier_pct") < PASS_MARK
    )


def fit_risk_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of `build_training_examples`; it must be non-empty."""
    return LogisticRegression(regParam=1e-3, tol=1e-5, family="binomial").fit(
        examples.select(
            array_to_vector("features").alias("features"),
            expr("double(fell_below) AS label"),
        )
    )


def forecast(
    model: LogisticRegressionModel | None, daily: DataFrame, cutoff: date
) -> DataFrame:
    """Return each student's `risk` as of the cutoff (null without a model) and actual outcome."""
    students = student_outcomes(daily, cutoff).withColumn(
        "features", array_to_vector("features")
    )
    risk = vector_to_array("probability")[1] if model else expr("double(NULL)")
    scored = model.transform(students) if model else students
    return scored.select(
        "student_name", "earlier_pct", risk.alias("risk"), "fell_below"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of metrics comparing forecasts with known outcomes against two baselines.

    `auc` is paired with `baseline_auc`, which ranks by lowest earlier accuracy. `error_ratio` is
    the MSE relative to the best constant predictor. All three are null unless both classes occur.
    """
    labelled = forecasts.dropna().selectExpr(
        "risk", "-earlier_pct AS weakness", "double(fell_below) AS label"
    )
    ratio = "try_divide(avg(pow(risk - label, 2)), var_pop(label)) AS error_ratio"
    score_columns = {"auc": "risk", "baseline_auc": "weakness"}
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol=column)
        for column in score_columns.values()
    ]
    aucs = run_concurrently(
        labelled.sparkSession,
        *[partial(evaluator.evaluate, labelled) for evaluator in evaluators],
    )
    return labelled.selectExpr("count(*) AS compared", ratio).withColumns(
        {
            name: when(isnotnull("error_ratio"), auc)
            for name, auc in zip(score_columns, aucs)
        }
    )
