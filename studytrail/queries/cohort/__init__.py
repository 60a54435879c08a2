"""Student totals, summaries and rankings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import profiles, rollups
from studytrail.operators.copies import distinct_sessions
from studytrail.operators.ordering import number_rows
from studytrail.schema import PER_PERIOD
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import materialize, new_scratch_path


def daily_rollup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions from all periods into a daily table, identifying students by name."""
    return rollups.daily_rollup_by_name(Tables(spark, data_dir).sessions).drop(
        "sessions"
    )


def daily_rollup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions from all periods into a daily table, identifying students by ID."""
    return rollups.daily_rollup_by_id(Tables(spark, data_dir).sessions)


def student_field_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deduplicated sessions by exact name and field across periods, with one ID per name."""
    return rollups.field_totals_by_exact_name(Tables(spark, data_dir).sessions)


def student_totals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per short ID across all periods, numbered with the weakest student first."""
    totals = materialize(rollups.student_totals_by_id(Tables(spark, data_dir).sessions))
    return number_rows(totals, rollups.WEAKEST_FIRST, "row_no").select(
        "row_no", *totals.columns
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, students, days and fields in the daily table."""
    return rollups.profile_dataset(Tables(spark, data_dir).daily)


def field_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's percentile rank among those who practised the same field."""
    tables = Tables(spark, data_dir)
    return profiles.field_percentile_ranks(
        profiles.field_totals(tables.daily, tables.excluded)
    )
