"""Approximate aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import estimates
from studytrail.operators.profiles import totals_by_name
from studytrail.sources.tables import Tables


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active students per period and field, with subtotals."""
    return estimates.active_students(Tables(spark, data_dir).sessions)


def approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student accuracy quantiles per field, for evaluating the level thresholds."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_accuracy_quantiles(
        totals_by_name(tables.daily, ["field"], tables.excluded)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or anomalous accounts with enough sessions to skew a period's school average."""
    return estimates.find_heavy_hitter_ids(Tables(spark, data_dir).sessions)
