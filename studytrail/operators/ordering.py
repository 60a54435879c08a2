"""Compute global row numbers and ranks without moving all rows to a single partition.

A range-partitioned sort writes ordered files. A row's number is then its index in its file plus
the row counts of the preceding files, and only those counts are processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, regexp_extract, struct

from studytrail.functions import ColumnOrName
from studytrail.functions.counts import row_count
from studytrail.operators.joins import skew_aware_left_join, broadcast_if_fits
from studytrail.storage.scratch import new_scratch_path


def _part_file_sort_keys(file_name_col: str) -> list[Column]:
    """Parse a part file's task and file counters as integers; either can exceed its zero padding."""
    patterns = (r"^part-(\d+)", r"c(\d+)\.[a-z]")
    return [
        regexp_extract(file_name_col, pattern, 1).cast("int") for pattern in patterns
    ]


def _number_rows_across_files(
    indexed: DataFrame, output_col: str, group_cols: Sequence[str]
) -> DataFrame:
    file_stats = indexed.groupBy(*group_cols, "_file").agg(
        row_count("size"), expr("min(_index) AS first")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(*_part_file_sort_keys("_file"))
    )
    offsets = file_stats.select(
        *group_cols,
        "_file",
        (running_total - expr("size + first - 1")).alias("_offset"),
    )
    return (
        indexed.join(broadcast_if_fits(offsets), [*group_cols, "_file"])
        .withColumn(output_col, expr("_offset + _index"))
        .drop("_file", "_index", "_offset")
    )


def number_parquet_rows(
    df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers per group to a Parquet table, in stored order."""
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    return _number_rows_across_files(indexed, output_col, group_cols)


def number_csv_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers in stored order. CSV parts must be bounded in size and read unsplit."""
    scanned = df.selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _index"
    )
    index_in_file = F.row_number().over(Window.partitionBy("_file").orderBy("_index"))
    return _number_rows_across_files(
        scanned.withColumn("_index", index_in_file), output_col, ()
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by `order_by`. Groups may be of any size."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "sorted")
    df.orderBy(*group_cols, *order_by).write.parquet(scratch_path)
    return number_parquet_rows(
        spark.read.schema(df.schema).parquet(scratch_path), output_col, group_cols
    )


def row_numbers_to_ranks(
    numbered: DataFrame, row_number_col: str, tie_cols: Sequence[str]
) -> DataFrame:
    """Convert row numbers to ranks: rows equal on `tie_cols` (null-safe) get their lowest number."""
    keyed = numbered.withColumn("_tie", struct(*tie_cols))
    ties = keyed.groupBy("_tie").agg(
        F.min(row_number_col).alias("_lowest"), row_count("weight")
    )
    ranked = skew_aware_left_join(keyed, ties.filter("weight > 1"), ["_tie"])
    return ranked.withColumn(row_number_col, coalesce("_lowest", row_number_col)).drop(
        "_tie", "_lowest"
    )


def row_number_in_group(
    group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    """Return the 1-based row number in a group known to be small, such as one student's fields."""
    return (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `order_by`, with their row number as `place`.

    Groups may be of any size: Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(f"place <= {n}")
    return top_rows.withColumn("place", expr("bigint(place)"))
