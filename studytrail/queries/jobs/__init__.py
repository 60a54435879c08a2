"""Queries that run a weekly job end to end and return its main output table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from studytrail.plans import backfill
from studytrail.schema import COUNT_COLUMNS
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path


def period_backfill_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily table for all stored periods and return a summary per period."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "backfill")
    backfill.backfill(tables.sessions, output)
    return backfill.summarize_periods(spark, output, tables.periods)
