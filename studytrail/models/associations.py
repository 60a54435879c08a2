"""Associations between fields: score correlations and frequent itemsets of weak fields."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from studytrail.functions.counts import row_count
from studytrail.functions.scores import accuracy
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.profiles import filter_by_min_questions
from studytrail.storage.scratch import materialize


def field_score_correlation(totals: DataFrame, min_students: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each field pair, over students with a score in both.

    Pairs are generated from each student's own fields, after dropping fields with fewer than
    `min_students` students. The correlation is null if either score has zero variance.
    """
    scores = filter_by_min_questions(totals).withColumn("score", accuracy())
    eligible_fields = scores.groupBy("field").count().filter(f"count >= {min_students}")
    pearson = "try_divide(covar_pop(a.score, b.score), sqrt(var_pop(a.score) * var_pop(b.score)))"
    has_variance = "min(a.score) < max(a.score) AND min(b.score) < max(b.score)"
    return (
        scores.join(broadcast_if_fits(eligible_fields), "field", "left_semi")
        .groupBy("student_name")
        .agg(expr("sort_array(collect_list(struct(field, score))) AS own"))
        .selectExpr("own", "posexplode(own) AS (index, a)")
        .selectExpr("a", "explode(slice(own, index + 2, size(own))) AS b")
        .groupBy(expr("a.field AS field_a"), expr("b.field AS field_b"))
        .agg(
            row_count("students"),
            expr(f"IF({has_variance}, {pearson}, NULL) AS correlation"),
        )
        .filter(f"students >= {min_students}")
    )


def weak_field_combinations(
    profiles: DataFrame, min_students: int = 3, min_percent: int = 2
) -> DataFrame:
    """Mine frequent itemsets of two or more weak fields with FP-growth.

    `support` is a fraction of all students, including those with no weak fields.
    """
    baskets = materialize(profiles.selectExpr("weak.field AS items"))
    num_students = max(baskets.count(), 1)
    min_count = max(min_students, math.ceil(num_students * min_percent / 100))
    # Subtract 0.5 so that the support threshold is not rounded up past `min_count`.
    model = FPGrowth(minSupport=min((min_count - 0.5) / num_students, 1.0)).fit(baskets)
    return model.freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_count}"
    ).selectExpr(
        "sort_array(items) AS field_set",
        "bigint(size(items)) AS set_size",
        "freq AS students",
        f"freq / {num_students} AS support",
    )
