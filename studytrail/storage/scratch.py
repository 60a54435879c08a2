"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from studytrail.storage import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _default_scratch_root(spark: SparkSession) -> str:
    """Return a folder on Spark's default file system, which must be shared by all executors."""
    sc = spark.sparkContext
    folder = paths.qualify_path(spark, f"/tmp/studytrail-{sc.applicationId}")
    if folder.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or checkpoint_dir
        or _default_scratch_root(spark)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{_shared_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, for results several steps read in full."""
    _shared_scratch_root(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize a large DataFrame as Parquet so downstream steps read only what they need."""
    folder = new_scratch_path(df.sparkSession, "spool")
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
