"""Readers that load a directory tree as a DataFrame with the `export_files` schema."""

from collections.abc import Collection
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from studytrail.storage import paths
from studytrail.storage.scratch import materialize
from studytrail.storage.task_files import (
    LISTING_SCHEMA,
    list_files,
    resolve_file_system,
    read_files,
)

_BYTES_PER_TASK = 64 << 20

# Estimated cost of opening a file, in bytes read, so small files are also spread across tasks.
_OPEN_COST_BYTES = 16 << 10


def list_subfolders(spark: SparkSession, root: str) -> set[str]:
    """Return the names of the immediate subfolders of `root`."""
    file_system, path = resolve_file_system(paths.qualify_path(spark, root))
    entries = file_system.get_file_info(fs.FileSelector(path))
    return {entry.base_name for entry in entries if entry.type == fs.FileType.Directory}


def list_file_tree(
    spark: SparkSession, root: str, only: Collection[str] = ()
) -> DataFrame:
    """List all files under `root` with relative `file_path`, `modified_at` (UTC) and `size_bytes`.

    Each level is listed in parallel. `only` restricts the listing to those top-level subfolders.
    """
    list_folders = partial(list_files, paths.qualify_path(spark, root))
    names = sorted(list_subfolders(spark, root).intersection(only)) if only else [""]
    dirs_df = spark.createDataFrame(pa.table({"file_path": pa.array(names, "string")}))
    levels = []
    while not levels or not dirs_df.isEmpty():
        partitioned_df = dirs_df.select("file_path").repartition(
            spark.sparkContext.defaultParallelism
        )
        levels.append(
            materialize(partitioned_df.mapInArrow(list_folders, LISTING_SCHEMA))
        )
        dirs_df = levels[-1].filter("size_bytes IS NULL")
    return reduce(DataFrame.union, levels).filter("size_bytes IS NOT NULL")


def read_file_tree(
    spark: SparkSession, root: str, only: Collection[str] = ()
) -> DataFrame:
    """Load all files under `root` with their `file_bytes`. Files filtered out by path aren't read."""
    return with_file_bytes(list_file_tree(spark, root, only), root)


def with_file_bytes(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files under `root`, replacing `size_bytes` with `file_bytes`."""
    spark = listing_df.sparkSession
    qualified_root = paths.qualify_path(spark, root)

    @arrow_udf("binary")
    def read_file_bytes(file_paths: pa.Array) -> pa.Array:
        return read_files(qualified_root, file_paths)

    cost_bytes = listing_df.selectExpr(
        f"coalesce(sum(size_bytes + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK
    )
    partitioned_df = listing_df.drop("size_bytes").repartition(
        num_partitions, "file_path"
    )
    return partitioned_df.withColumn("file_bytes", read_file_bytes("file_path"))
