"""Maintain the raw sessions table: append records, replace corrected files and delete rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.dates import to_day
from studytrail.functions.names import tidy_name
from studytrail.operators.cleaning import with_counts, with_excluded_flag, drop_excluded
from studytrail.operators.copies import (
    keep_first_deliveries,
    drop_already_stored,
    drop_retries,
)
from studytrail.operators.joins import skew_aware_left_join, anti_join_keys
from studytrail.schema import (
    COUNT_COLUMNS,
    LINE_KEY,
    PER_PERIOD,
    RECORD_KEY,
    TABLE_SCHEMAS,
)
from studytrail.session import run_concurrently
from studytrail.sources.exports import read_exports
from studytrail.storage.scratch import materialize
from studytrail.storage.tables import StoredTable, week_partition
from studytrail.storage.versions import Version, publish

# Sessions appended from exports have a `file_path` instead of an `upload_id`.
_SESSIONS_SCHEMA = f"{TABLE_SCHEMAS['practice_sessions']}, file_path string"
_UPLOADS_SCHEMA = (
    f"{TABLE_SCHEMAS['uploads']}, sessions bigint, questions bigint, correct bigint"
)

# Sentinel partition for sessions without a parsable date; never collides with a week's Monday.
_UNDATED_PARTITION = 0


class SessionTable(StoredTable):
    """The sessions table, partitioned by the week of the session date.

    Replacing a file soft-deletes its previous upload by recording it in `superseded`. Those rows
    are filtered out on read and physically removed the next time the table is rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        week = coalesce(week_partition(to_day()), lit(_UNDATED_PARTITION))
        super().__init__(
            spark, root, "sessions", _SESSIONS_SCHEMA, "period_folder", week
        )
        self.superseded = StoredTable(spark, root, "superseded", "upload_id bigint")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        if not self.superseded.exists():
            return super().read(partitions)
        return anti_join_keys(
            super().read(partitions), "upload_id", self.superseded.read()
        )


def _to_stored_schema(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("file_path", expr("string(NULL)"))


def _start(table: StoredTable, initial: DataFrame | None) -> None:
    if initial is not None and not table.exists():
        with publish(table.spark, table.root) as run:
            table.replace(run, _to_stored_schema(initial))


def append_new_sessions(
    files: DataFrame, root: str, initial: DataFrame | None = None
) -> Version:
    """Append exported sessions that are not already in the table.

    A missing table is initialized from `initial`. Exports are deduplicated, keeping the first row
    by path and record number. Results are recorded in the version's `inserted` and `skipped_files`
    tables; a rerun inserts nothing. Duplicates share a date, so only the week partitions present
    in the exports are read.
    """
    spark = files.sparkSession
    table = SessionTable(spark, root)
    exports = read_exports(files).materialized()
    deduped = keep_first_deliveries(exports.records().drop("extra"), RECORD_KEY)
    batch, _ = run_concurrently(
        spark, lambda: materialize(deduped), lambda: _start(table, initial)
    )
    new_sessions = drop_already_stored(
        batch.drop("occurrences"), table.read(table.parts_of(batch))
    )
    with publish(spark, root) as run:
        run.save_all({"inserted": new_sessions, "skipped_files": exports.skipped()})
        inserted = run.table("inserted").selectExpr(
            "*", "bigint(NULL) AS upload_id", "record_no AS line_no"
        )
        table.append(run, inserted.fillna("", ["period_folder"]))
    return run


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    latest = "max(struct(received_at, upload_id, sessions, questions, correct, is_new)) AS current"
    return (
        uploads.groupBy("file_path")
        .agg(expr(latest), row_count("versions"), *sum_columns("sessions"))
        .selectExpr(
            "file_path",
            "versions",
            "current.*",
            "sessions - current.sessions AS replaced_sessions",
        )
    )


def apply_uploads(sessions: DataFrame, uploads: DataFrame, root: str) -> Version:
    """Upsert uploads by file path, keeping only the latest upload of each file.

    `sessions` holds the rows of the `uploads`. Previously applied uploads are skipped, and
    late-arriving older uploads are counted but not loaded. The version's `files` table lists each
    path's current upload, its totals and the number of sessions it replaced.
    """
    spark = sessions.sparkSession
    table = SessionTable(spark, root)
    uploads_table = StoredTable(spark, root, "uploads", _UPLOADS_SCHEMA)
    existing = uploads_table.read()
    totals = (
        with_counts(sessions)
        .select(*LINE_KEY, *COUNT_COLUMNS)
        .distinct()
        .groupBy("upload_id")
        .agg(row_count("sessions"), *sum_columns(*COUNT_COLUMNS))
    )
    new_uploads = materialize(
        uploads.join(existing, "upload_id", "left_anti")
        .join(totals, "upload_id", "left")
        .fillna(0)
    )
    all_uploads = existing.withColumn("is_new", lit(False)).unionByName(
        new_uploads.withColumn("is_new", lit(True))
    )

    with publish(spark, root) as run:
        latest = run.save("files", _get_latest_uploads(all_uploads))
        outdated = existing.join(latest, "upload_id", "left_anti")
        superseded = outdated.join(table.superseded.read(), "upload_id", "left_anti")
        pending = latest.filter("is_new").selectExpr(
            "upload_id", "is_new", "sessions AS weight"
        )
        inserts = (
            skew_aware_left_join(sessions, pending, ["upload_id"])
            .filter("is_new")
            .drop("is_new")
        )
        run_concurrently(
            spark,
            lambda: table.append(run, _to_stored_schema(drop_retries(inserts))),
            lambda: table.superseded.append(run, superseded),
            lambda: uploads_table.append(run, new_uploads),
        )
    return run


def remove_excluded_students(
    excluded: DataFrame, root: str, initial: DataFrame | None = None
) -> Version:
    """Rewrite the table, dropping sessions whose normalized name is on the exclusion list.

    A missing table is initialized from `initial`. The version's `removals` table holds audit counts
    per period. Deleted rows remain in earlier versions until those are purged.
    """
    spark = excluded.sparkSession
    table = SessionTable(spark, root)
    sessions = (
        table.read()
        if initial is None or table.exists()
        else _to_stored_schema(initial)
    )
    normalized = sessions.withColumn("tidy_name", tidy_name())
    name_counts = normalized.groupBy(*PER_PERIOD, "tidy_name").agg(
        row_count("sessions")
    )
    removed_counts = (
        with_excluded_flag(
            name_counts.withColumnRenamed("tidy_name", "student_name"), excluded
        )
        .groupBy(*PER_PERIOD)
        .agg(
            expr("sum(IF(is_excluded, sessions, 0)) AS rows_removed"),
            expr("count_if(is_excluded) AS students_removed"),
        )
    )
    with publish(spark, root) as run:
        retained_sessions, removed_counts = run_concurrently(
            spark,
            lambda: table.replace(
                run, drop_excluded(normalized, excluded, "tidy_name")
            ),
            lambda: materialize(removed_counts),
        )
        retained_counts = (
            with_counts(retained_sessions)
            .groupBy(*PER_PERIOD)
            .agg(
                row_count("rows_kept"),
                *[F.sum(column).alias(f"{column}_kept") for column in COUNT_COLUMNS],
            )
        )
        run.save(
            "removals",
            removed_counts.join(retained_counts, list(PER_PERIOD), "left").fillna(0),
        )
    return run
