"""The `export_files` table: a copy of an export tree packed into Parquet.

A few large Parquet files are much cheaper to scan than many small files, and the ingestion
stream picks up each append. The table is append-only, so a corrected file becomes a new row with
a later `modified_at`, and readers filter out the superseded versions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from studytrail.operators.joins import broadcast_if_fits
from studytrail.schema import TABLE_SCHEMAS
from studytrail.sources.folders import list_file_tree, with_file_bytes
from studytrail.storage import paths
from studytrail.storage.scratch import materialize

FILE_VERSION_KEY = ["file_path", "modified_at"]

# Marker file written once any path has multiple versions. Readers skip deduplication without it.
_CORRECTED = "_corrected"


def drop_superseded_versions(df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Drop rows whose `FILE_VERSION_KEY` is superseded by a later version in `versions_df`."""
    max_modified_at = (
        F.max("modified_at").over(Window.partitionBy("file_path")).alias("newest")
    )
    stale_df = versions_df.select(*FILE_VERSION_KEY, max_modified_at).filter(
        "modified_at < newest"
    )
    return df.join(broadcast_if_fits(stale_df), FILE_VERSION_KEY, "left_anti").select(
        *df.columns
    )


def read_packed_exports(spark: SparkSession, table_path: str) -> DataFrame:
    """Read an `export_files` table, keeping only the latest version of each path."""
    files_df = spark.read.schema(TABLE_SCHEMAS["export_files"]).parquet(table_path)
    if paths.is_file(spark, table_path) or not paths.exists(
        spark, f"{table_path}/{_CORRECTED}"
    ):
        return files_df
    return drop_superseded_versions(files_df, files_df)


def pack_new_exports(spark: SparkSession, root: str, table_path: str) -> None:
    """Append the files under `root` that are new or whose modification time or size has changed.

    An interrupted run can be completed by rerunning it.
    """
    listing_df = list_file_tree(spark, root).withColumn(
        "seen", struct("modified_at", "size_bytes")
    )
    if paths.exists(spark, table_path):
        existing_df = (
            spark.read.schema(listing_df.schema)
            .parquet(table_path)
            .groupBy("file_path")
            .agg(expr("max(struct(modified_at, seen)) AS last"))
        )
        changed_df = materialize(
            listing_df.join(existing_df, "file_path", "left").filter(
                "NOT seen <=> last.seen"
            )
        )
        if not changed_df.filter("last IS NOT NULL").isEmpty():
            paths.overwrite_text(spark, f"{table_path}/{_CORRECTED}", "")
        # A file restored from backup has an older timestamp but must supersede the packed version.
        version_ts = expr(
            "greatest(modified_at, last.modified_at + INTERVAL 1 MICROSECOND)"
        )
        listing_df = changed_df.withColumn("modified_at", version_ts).drop("last")
    with_file_bytes(listing_df, root).write.mode("append").parquet(table_path)
