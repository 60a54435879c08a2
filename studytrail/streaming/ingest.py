"""Streaming ingestion of export files and deduplication of incoming sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, sha2, struct, to_json, unhex

from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.dates import to_day
from studytrail.operators.cleaning import with_counts
from studytrail.operators.copies import dedup_key, counts_from_dedup_key, with_copy_key
from studytrail.schema import COUNT_COLUMNS, DATA_COLUMNS, DATA_SCHEMA
from studytrail.sources.exports import format_extra_cells, read_exports
from studytrail.sources.packed import drop_superseded_versions
from studytrail.storage.tables import StoredTable, bucket_partition, week_partition
from studytrail.storage.versions import Version
from studytrail.streaming.runner import StreamJob, filter_new_rows

_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz"
_RECORDS_SCHEMA = f"{_FILE_SCHEMA}, record_no bigint, period_folder string, {DATA_SCHEMA}, extra string"
_DISTINCT_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in COUNT_COLUMNS else 'string'}" for name in DATA_COLUMNS
)


def _record_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, "sessions", _RECORDS_SCHEMA)


def _file_log(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, "file_log", f"{_FILE_SCHEMA}, outcome string")


def export_ingest(files: DataFrame, root: str) -> StreamJob:
    """Append records from readable CSV files to the session table and log each file's outcome."""
    records = _record_table(files.sparkSession, root)
    file_log = _file_log(files.sparkSession, root)

    def process_batch(version: Version, batch: DataFrame) -> None:
        exports = read_exports(batch).materialized()
        records.append(
            version,
            exports.records("modified_at").withColumn("extra", format_extra_cells()),
        )
        file_log.append(
            version,
            exports.manifest().selectExpr("*", "coalesce(defect, 'loaded') AS outcome"),
        )

    return StreamJob(files, records, process_batch)


def read_ingested_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Read the records loaded by `export_ingest`, keeping only the latest version of each file."""
    return drop_superseded_versions(
        _record_table(spark, root).read(), _file_log(spark, root).read()
    )


def build_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Report the latest outcome and loaded totals for each file processed by `export_ingest`."""
    file_totals = (
        with_counts(read_ingested_sessions(spark, root))
        .groupBy("file_path")
        .agg(row_count("records"), *sum_columns(*COUNT_COLUMNS))
    )
    file_log = _file_log(spark, root).read()
    latest_files = drop_superseded_versions(file_log, file_log).drop("modified_at")
    return latest_files.join(file_totals, "file_path", "left").fillna(0)


def dedupe_sessions(sessions: DataFrame, root: str) -> StreamJob:
    """Deduplicate sessions across batches, regardless of how late the duplicates arrive.

    The output table serves as the deduplication state. Duplicates share the same date, so each
    batch is checked only against the `digest` column of the weekly partitions it covers.
    """
    spark = sessions.sparkSession
    schema = f"{_DISTINCT_SCHEMA}, digest binary"
    partition_expr = coalesce(week_partition(to_day()), bucket_partition("digest"))
    table = StoredTable(spark, root, "sessions", schema, part=partition_expr)

    def process_batch(version: Version, batch: DataFrame) -> None:
        digest = unhex(sha2(to_json(struct("*")), 256))
        deduped_batch = counts_from_dedup_key(
            batch.distinct().withColumn("digest", digest)
        )
        table.append(version, filter_new_rows(table, deduped_batch, ["digest"]))

    return StreamJob(
        with_copy_key(sessions).select(*dedup_key(sessions)), table, process_batch
    )
