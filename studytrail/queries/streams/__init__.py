"""Queries that run a streaming job over all available input and return its output table.

Reuse the same `output` to resume the stream and process files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path
from studytrail.streaming import activity, ingest, totals


def _read_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("practice_sessions")


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest export files and report each file's status and inserts into the sessions table."""
    root = output or new_scratch_path(spark, "ingest")
    ingest.export_ingest(
        Tables(spark, data_dir).stream("export_files"), root
    ).catch_up()
    return ingest.build_ingest_report(spark, root)


def stream_dedupe_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the session stream and return one row per session."""
    root = output or new_scratch_path(spark, "distinct")
    return (
        ingest.dedupe_sessions(_read_session_stream(spark, data_dir), root)
        .catch_up()
        .drop("digest")
    )


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily totals per short ID from the session stream."""
    root = output or new_scratch_path(spark, "daily")
    return totals.daily_rollup(_read_session_stream(spark, data_dir), root).catch_up()


def stream_student_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each student's canonical name, totals and level as sessions arrive."""
    root = output or new_scratch_path(spark, "standing")
    return totals.student_standing(
        _read_session_stream(spark, data_dir), root
    ).catch_up()


def stream_weak_field_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return open alerts for students with streamed field scores well below the school average."""
    tables = Tables(spark, data_dir)
    root = output or new_scratch_path(spark, "alerts")
    job = totals.weak_field_alerts(
        _read_session_stream(spark, data_dir), tables.daily, tables.excluded, root
    )
    return job.catch_up()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate practice volume and accuracy per field over one-hour sliding windows."""
    root = output or new_scratch_path(spark, "windows")
    return activity.hourly_activity(
        _read_session_stream(spark, data_dir), root
    ).catch_up()


def stream_study_sittings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each student's activity to measure continuous study time."""
    root = output or new_scratch_path(spark, "sittings")
    return activity.study_sittings(
        _read_session_stream(spark, data_dir), root
    ).catch_up()
