"""Partitioning helpers that distribute rows across write tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

ROWS_PER_TASK = 1_000_000


def partition_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by the `order` columns, with up to about `ROWS_PER_TASK` rows per partition.

    A task that writes to multiple partition directories sorts all its rows first, and a single
    Parquet input split can contain over ten million rows. Listing the output partition columns
    first in `order` also keeps the number of output files low.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, df.count() // ROWS_PER_TASK + 1)
    # Use the source partition ID as a tiebreaker so a skewed key can span multiple partitions.
    return df.repartitionByRange(
        num_partitions, *dict.fromkeys(order), spark_partition_id()
    )
