"""Corpus table access and conventions shared by all document operators.

A document is identified by a composite key of its `doc_id` and text hash. Rows are the same
document only if both match, so different texts with null or duplicate IDs get separate results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from studytrail.operators.joins import broadcast_if_fits

DOCUMENT_KEY = "doc struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `conversations` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Encode a text column as UTF-8, keeping its name. Null becomes empty bytes."""
    return coalesce_empty(col_name).cast("binary").alias(col_name)


def document_key() -> Column:
    """Build `doc`, the non-null join key that identifies a document."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the `doc_id` string's CRC-32 modulo `num_folds` is `fold`. False for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose document key appears in the `doc` column of `excluded_df`."""
    keyed_df = documents_df.select(document_key(), pack_row())
    return keyed_df.join(
        broadcast_if_fits(excluded_df.select("doc")), "doc", "left_anti"
    ).select("row.*")
