"""Skew-aware joins for data where one student, upload or field has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from studytrail.functions.counts import row_count
from studytrail.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

# A hot key has more than 1 / MAX_HOT_KEYS of the rows, so there are always fewer than this many.
MAX_HOT_KEYS = 10_000

# Maximum number of 64-bit words in the Bloom filter, which keeps it small enough to broadcast.
FILTER_WORDS = 1 << 20


def _size_in_bytes_agg() -> Column:
    """Return an aggregate estimating size in bytes: each row as text, plus its hash table entry."""
    return expr("coalesce(sum(octet_length(string(struct(*))) + 16), 0)")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored or materialized DataFrame is small enough to broadcast."""
    return df.agg(_size_in_bytes_agg()).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is within the limit.

    Spark can't estimate the size of an aggregate and would shuffle the other side of the join
    onto a handful of keys.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def split_by_bloom_filter(
    df: DataFrame, hash_expr: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit hash may be in the single-column `wanted`, and the rest.

    The rows aren't shuffled: they are joined to a broadcast Bloom filter of bounded size. There are
    no false negatives, but the false positive rate grows with the number of hashes in `wanted`.
    """
    word_index = expr(f"pmod(_hash, {FILTER_WORDS})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 52)
    )
    bloom_filter = (
        wanted.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({bitmask}) AS _set"))
    )
    joined = df.withColumn("_hash", hash_expr).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    may_match = expr(f"(({bitmask}) & ~coalesce(_set, 0)) = 0")
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `df` to a lookup that grows with the data and has one row per join key.

    The lookup's `weight` column is the approximate row count per key; its other columns are added
    to `df`. A lookup within the size limit is broadcast. Otherwise only its hot keys are broadcast,
    and rows with a hot or null key are salted to distribute them evenly in the sort-merge join.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    size_bytes, total_weight = lookup.agg(_size_in_bytes_agg(), F.sum("weight")).first()
    value_cols = [name for name in lookup.columns if name not in (*keys, "weight")]
    if size_bytes <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(lookup.drop("weight")), keys, "left")
        return joined.select(*df.columns, *value_cols)

    payload = struct(*value_cols)
    hot_lookup = lookup.filter(col("weight") * MAX_HOT_KEYS > total_weight).select(
        *keys, payload.alias("_hot")
    )
    cold_lookup = lookup.select(
        *keys, F.hash(*keys).alias("_lane"), payload.alias("_cold")
    )
    needs_salt = greatest(isnotnull("_hot"), *map(isnull, keys))
    return (
        df.join(broadcast(hot_lookup), keys, "left")
        .withColumn(
            "_lane", when(needs_salt, spark_partition_id()).otherwise(F.hash(*keys))
        )
        .join(cold_lookup.hint("merge"), [*keys, "_lane"], "left")
        .select(
            *df.columns,
            *[coalesce("_hot", "_cold")[name].alias(name) for name in value_cols],
        )
    )


def with_membership_flag(
    df: DataFrame, key: str, keys_df: DataFrame, materialize_input: bool = False
) -> DataFrame:
    """Add `is_listed`: whether `key` is in the single-column `keys_df`. Null keys never match.

    If `keys_df` is too large to broadcast, it is matched against the distinct keys of `df` and the
    flags are joined back, so no task gets all the rows of a hot key. That reads `df` twice; set
    `materialize_input` to avoid recomputing an expensive input in that case.
    """
    lookup = keys_df.toDF(key).distinct().withColumn("is_listed", lit(True))
    if fits_broadcast(keys_df):
        # Spark would push an anti join below the key's projection and evaluate the key twice.
        joined = df.join(broadcast(lookup), key, "left")
    else:
        df = materialize(df) if materialize_input else df
        key_flags = df.groupBy(key).agg(row_count("weight")).join(lookup, key, "left")
        joined = skew_aware_left_join(df, key_flags, [key])
    return joined.select(*df.columns, isnotnull("is_listed").alias("is_listed"))


def semi_join_keys(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in the single-column DataFrame `wanted`."""
    return with_membership_flag(df, key, wanted).filter("is_listed").drop("is_listed")


def anti_join_keys(
    df: DataFrame, key: str, excluded: DataFrame, materialize_input: bool = False
) -> DataFrame:
    """Return the rows whose `key` is not in the single-column DataFrame `excluded`."""
    return (
        with_membership_flag(df, key, excluded, materialize_input)
        .filter("NOT is_listed")
        .drop("is_listed")
    )
