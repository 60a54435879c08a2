"""Cleaning and data quality queries for the stored sessions."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import cleaning, copies, quality
from studytrail.plans import screening
from studytrail.schema import LINE_KEY
from studytrail.sources.tables import Tables
from studytrail.storage.layout import partition_by_range
from studytrail.storage.scratch import new_scratch_path
from studytrail.storage.versions import publish_table


def clean_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish raw sessions as typed rows with short ID, normalized names, date and counts."""
    # Range partitioning scans the input an extra time, so do it before the expensive cleaning step.
    sessions = partition_by_range(
        Tables(spark, data_dir).sessions, "period_folder", *LINE_KEY
    )
    cleaned = cleaning.clean_sessions(sessions)
    return publish_table(
        cleaned, output or new_scratch_path(spark, "typed"), "sessions", "period_folder"
    )


def quarantine_bad_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return rows that jobs would drop, coerce to 0 or fail on, with all reasons."""
    output = output or new_scratch_path(spark, "quarantine")
    run = screening.quarantine_bad_sessions(Tables(spark, data_dir).sessions, output)
    return run.table("sessions").filter("outcome = 'quarantined'").drop("outcome")


def upload_validation_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each upload's errors and status; an invalid value fails the file, not the run."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "gate")
    return screening.filter_valid_uploads(
        tables.sessions, tables.uploads, output
    ).table("verdicts")


def dedupe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sessions, keeping the first occurrence and an occurrence count."""
    return copies.keep_first_deliveries(Tables(spark, data_dir).sessions)


def disguised_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that are double-counted due to inconsistent ID, name or date formatting."""
    return copies.disguised_duplicates(Tables(spark, data_dir).sessions)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and questions remaining after each cleaning stage, per period."""
    tables = Tables(spark, data_dir)
    return quality.cleaning_audit(tables.sessions, tables.excluded)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per period to detect data drift in the exports early."""
    return quality.column_quality_profile(Tables(spark, data_dir).sessions)


def exclusion_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusion entries that have no effect and spelling variants that the list misses."""
    tables = Tables(spark, data_dir)
    return quality.exclusion_list_audit(tables.sessions, tables.excluded)


def late_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of out-of-period sessions in each folder and their arrival delay."""
    tables = Tables(spark, data_dir)
    return quality.late_session_report(tables.sessions, tables.uploads, tables.periods)
