"""Approximate dashboard metrics that trade a documented error for a cheaper query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from studytrail.functions import all_not_null
from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.names import short_id
from studytrail.functions.scores import accuracy
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.profiles import filter_by_min_questions
from studytrail.storage.scratch import materialize

# 2^14 HLL registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 1000


def active_students(sessions: DataFrame) -> DataFrame:
    """Estimate distinct short IDs and count sessions exactly per period and field, with subtotals.

    Only one HyperLogLog sketch per period and field is shuffled; subtotals merge those sketches.
    """
    sketch = hll_sketch_agg(xxhash64(short_id()), _SKETCH_BITS)
    grain = "element_at(array('period_field', 'period', 'field', 'total'), int(grouping_id()) + 1)"
    return (
        sessions.filter(all_not_null("student_id", "field"))
        .groupBy("period_folder", "field")
        .agg(row_count("sessions"), sketch.alias("sketch"))
        .cube("period_folder", "field")
        .agg(
            expr(f"{grain} AS grain"),
            *sum_columns("sessions"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS students"),
        )
        .select("grain", "period_folder", "field", "sessions", "students")
        .fillna("", ["period_folder", "field"])
    )


def estimate_accuracy_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate quantiles of student accuracy per field. Each quantile is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(accuracy(), fractions, _QUANTILE_ACCURACY)
    quantile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    return (
        filter_by_min_questions(totals, minimum=1)
        .groupBy("field")
        .agg(row_count("students"), quantiles.alias("quantiles"))
        .select(
            "field",
            "students",
            explode(quantile_map).alias("quantile_pct", "accuracy_pct"),
        )
        .select("field", "quantile_pct", "students", "accuracy_pct")
    )


def find_heavy_hitter_ids(
    sessions: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find short IDs that account for at least `1 / share_denominator` of their period's sessions.

    Map-side aggregation already reduces the sessions to one count per ID, so these counts are
    exact and a sketch would save little.
    """
    id_counts = materialize(
        sessions.filter("student_id IS NOT NULL")
        .groupBy("period_folder", short_id().alias("student_id"))
        .agg(row_count("sessions"))
    )
    period_totals = id_counts.groupBy("period_folder").agg(
        expr("sum(sessions) AS folder_sessions")
    )
    joined = id_counts.join(broadcast_if_fits(period_totals), "period_folder")
    return joined.filter(f"sessions * {share_denominator} >= folder_sessions")
