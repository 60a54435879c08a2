"""Incremental updates to stored tables. Reuse the same `output` to update an existing table."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.plans import daily_store, session_store
from studytrail.schema import COUNT_COLUMNS
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path


def append_new_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append export records not already in the sessions table and return the inserted rows."""
    tables = Tables(spark, data_dir)
    root = output or new_scratch_path(spark, "sessions")
    run = session_store.append_new_sessions(tables.files, root, initial=tables.sessions)
    return run.table("inserted").drop("period_folder")


def merge_daily_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new and late-arriving sessions into the daily table and return the updated table."""
    tables = Tables(spark, data_dir)
    root = output or new_scratch_path(spark, "daily")
    daily_store.merge_sessions(tables.sessions, root, initial=tables.daily)
    return daily_store.daily_table(spark, root).read()


def replace_reuploaded_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace re-uploaded files and return each file's current upload and totals."""
    tables = Tables(spark, data_dir)
    root = output or new_scratch_path(spark, "sessions")
    files = session_store.apply_uploads(tables.sessions, tables.uploads, root).table(
        "files"
    )
    return files.select(
        "file_path",
        "upload_id",
        "versions",
        "sessions",
        *COUNT_COLUMNS,
        "replaced_sessions"
    )


def remove_excluded_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete excluded students' sessions and return removed and retained counts per period."""
    tables = Tables(spark, data_dir)
    root = output or new_scratch_path(spark, "sessions")
    run = session_store.remove_excluded_students(
        tables.excluded, root, initial=tables.sessions
    )
    return run.table("removals")
