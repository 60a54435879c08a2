"""Resumable backfill of all stored periods into one daily table.

Each period publishes its own versions under `period_folder=<name>/`. Its commit marker durably
records completion, so an interrupted backfill loses only the periods in progress.
"""

import posixpath
from collections.abc import Collection
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from studytrail.functions.counts import row_count, sum_columns
from studytrail.operators.rollups import daily_rollup_by_name
from studytrail.schema import COUNT_COLUMNS, PER_PERIOD, TABLE_SCHEMAS
from studytrail.session import run_concurrently
from studytrail.storage.versions import (
    Version,
    publish,
    published_versions,
    read_version_metadata,
)

_DAILY_SCHEMA = f"period_folder string, {TABLE_SCHEMAS['daily_records']}, accuracy_pct double, sessions bigint"


def _partition_dir(period: str) -> str:
    return f"period_folder={quote(period, safe='')}"


def _completed_period_versions(spark: SparkSession, output: str) -> dict[str, Version]:
    """Return the latest version of each completed period, keyed by partition directory."""
    latest_versions = {}
    for version in published_versions(spark, f"{output}/period_folder=*"):
        latest_versions.setdefault(
            posixpath.basename(posixpath.dirname(version.folder)), version
        )
    return latest_versions


def _backfill_period(
    sessions: DataFrame, output: str, period: str, rows_read: int
) -> None:
    period_sessions = sessions.filter(col("period_folder") == period)
    partition_path = f"{output}/{_partition_dir(period)}"
    with publish(
        sessions.sparkSession, partition_path, period_folder=period, rows_read=rows_read
    ) as version:
        version.save("daily", daily_rollup_by_name(period_sessions, PER_PERIOD))


def backfill(
    sessions: DataFrame,
    output: str,
    reprocess_periods: Collection[str] = (),
    max_concurrency: int = 6,
) -> list[str]:
    """Build the daily rollup by name for each incomplete period and return the periods processed.

    If `reprocess_periods` is given, only those periods are rebuilt and all others are unchanged.
    """
    spark = sessions.sparkSession
    completed = [
        unquote(dir_name.partition("=")[2])
        for dir_name in _completed_period_versions(spark, output)
    ]
    period = col("period_folder")
    pending_sessions = sessions.filter(
        period.isin(*reprocess_periods)
        if reprocess_periods
        else ~period.isin(completed)
    )
    row_counts = dict(pending_sessions.groupBy(*PER_PERIOD).count().toLocalIterator())
    pending = sorted(set(reprocess_periods) or row_counts)
    jobs = [
        partial(_backfill_period, sessions, output, p, row_counts.get(p, 0))
        for p in pending
    ]
    run_concurrently(spark, *jobs, at_once=max_concurrency)
    return pending


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily table for all completed periods."""
    paths = [
        version.path("daily")
        for version in _completed_period_versions(spark, output).values()
    ]
    return spark.read.schema(_DAILY_SCHEMA).parquet(*paths)


def summarize_periods(
    spark: SparkSession, output: str, periods: DataFrame
) -> DataFrame:
    """Summarize the backfill output for each period that is completed or listed in `periods`."""
    version_metadata = read_version_metadata(
        spark,
        _completed_period_versions(spark, output).values(),
        "period_folder string, rows_read bigint",
    )
    output_stats = (
        read_daily(spark, output)
        .groupBy(*PER_PERIOD, "student_name", "student_id")
        .agg(row_count("daily_rows"), *sum_columns(*COUNT_COLUMNS, "sessions"))
        .groupBy(*PER_PERIOD)
        .agg(
            row_count("students"),
            expr("count(DISTINCT student_id) AS student_ids"),
            *sum_columns("daily_rows", *COUNT_COLUMNS, "sessions"),
        )
    )
    return (
        version_metadata.join(output_stats, list(PER_PERIOD), "left")
        .join(periods.select(*PER_PERIOD, "starts_on"), list(PER_PERIOD), "full")
        .fillna(0)
        .selectExpr(
            *PER_PERIOD,
            "starts_on IS NOT NULL AS listed",
            "rows_read",
            "rows_read - sessions AS rows_dropped",
            "daily_rows",
            "students",
            "student_ids",
            *COUNT_COLUMNS,
        )
    )
