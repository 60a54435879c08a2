"""Deduplicate sessions that were delivered more than once.

Rows are duplicates if all their data columns are equal before any cleaning, including the `extra`
cells of CSV records. Equality is null-safe, and numeric counts compare by value, so 10 equals 10.0.
Deduplication always uses aggregation, which reduces even a huge duplicate group before the shuffle.
Most sessions are unique; shuffling only their hashes proves this and avoids shuffling the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, xxhash64

from studytrail.functions import all_not_null
from studytrail.functions.counts import count_value, row_count
from studytrail.functions.dates import parse_timestamp
from studytrail.functions.names import bare_name
from studytrail.operators.joins import fits_broadcast, split_by_bloom_filter
from studytrail.schema import COUNT_COLUMNS, LINE_KEY, TEXT_COLUMNS
from studytrail.storage.scratch import materialize

_COUNT_KEY = ("questions_value", "questions_junk", "correct_value", "correct_junk")


def dedup_key(sessions: DataFrame) -> list[str]:
    """Return the columns of the `with_copy_key` output that identify duplicates."""
    return [
        *TEXT_COLUMNS,
        *_COUNT_KEY,
        *(["extra"] if "extra" in sessions.columns else []),
    ]


def with_copy_key(sessions: DataFrame) -> DataFrame:
    """Add dedup key columns for each count: its numeric value, or its raw text if unparsable."""
    parsed = {f"{name}_value": count_value(name) for name in COUNT_COLUMNS}
    unparsed = {
        f"{n}_junk": expr(f"IF({n}_value IS NULL, {n}, NULL)") for n in COUNT_COLUMNS
    }
    return sessions.withColumns(parsed).withColumns(unparsed)


def counts_from_dedup_key(keyed: DataFrame) -> DataFrame:
    """Convert the dedup key's count columns to numeric `questions` and `correct`."""
    counts = {
        name: expr(f"coalesce(bigint({name}_value), 0)") for name in COUNT_COLUMNS
    }
    return keyed.withColumns(counts).drop(*_COUNT_KEY)


def _split_duplicate_candidates(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on `columns` and rows guaranteed to be unique."""
    hash_expr = xxhash64(*columns)
    duplicate_hashes = (
        df.groupBy(hash_expr.alias("hash")).count().filter("count > 1").select("hash")
    )
    return split_by_bloom_filter(df, hash_expr, duplicate_hashes)


def distinct_sessions(
    sessions: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    mostly_copies: bool = False,
) -> DataFrame:
    """Deduplicate sessions and parse their counts.

    Each row has its duplicate group's number of `occurrences` and any `extra_aggs`. Set
    `mostly_copies` when most rows are duplicates, to scan the input once without splitting off the
    unique rows.
    """
    key = [*group_cols, *dedup_key(sessions)]

    def deduplicate(keyed: DataFrame) -> DataFrame:
        return keyed.groupBy(*key).agg(row_count("occurrences"), *extra_aggs)

    if mostly_copies:
        return counts_from_dedup_key(deduplicate(with_copy_key(sessions)))
    candidates, unique = map(
        with_copy_key, _split_duplicate_candidates(sessions, *group_cols, *TEXT_COLUMNS)
    )
    # Map-side aggregation of unique sessions would only waste the scan task's memory.
    unique = (
        deduplicate(unique.repartition(*key))
        if extra_aggs
        else unique.selectExpr(*key, "1L AS occurrences")
    )
    return counts_from_dedup_key(deduplicate(candidates).union(unique))


def keep_first_deliveries(
    sessions: DataFrame,
    order_by: Sequence[str] = LINE_KEY,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep each duplicate group's first row by `order_by`, unchanged, and add `occurrences`."""
    key = [*group_cols, *dedup_key(sessions)]
    payload_cols = [name for name in sessions.columns if name not in (*key, *order_by)]
    candidates, unique = _split_duplicate_candidates(
        sessions, *group_cols, *TEXT_COLUMNS
    )
    # This is a sort-based aggregate, and a leading hash short-circuits nearly every key comparison.
    return (
        with_copy_key(candidates)
        .groupBy(xxhash64(*TEXT_COLUMNS), *key)
        .agg(
            F.min(struct(*order_by, *payload_cols)).alias("first"),
            row_count("occurrences"),
        )
        .select(*key, "first.*", "occurrences")
        .select(*sessions.columns, "occurrences")
        .union(unique.selectExpr("*", "1L AS occurrences"))
    )


def drop_retries(sessions: DataFrame) -> DataFrame:
    """Drop loader retries, which unlike other duplicates repeat the original line number."""
    return sessions.dropDuplicates(list(LINE_KEY))


def split_retry_candidates(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into possible loader retries and lines known to be delivered exactly once."""
    hash_expr = xxhash64(*LINE_KEY)
    duplicate_keys = sessions.groupBy(*LINE_KEY).count().filter("count > 1")
    return split_by_bloom_filter(sessions, hash_expr, duplicate_keys.select(hash_expr))


def _prefilter_stored_sessions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prefilter stored sessions at scan time with a Bloom filter of the `incoming` hashes."""
    hash_expr = xxhash64(*TEXT_COLUMNS)
    hashes = materialize(incoming.select(hash_expr.alias("hash")).distinct())
    if not fits_broadcast(hashes):
        # This many hashes would saturate the filter, and only those also stored can be duplicates.
        stored_hashes = stored.select(hash_expr.alias("hash")).distinct()
        hashes = hashes.join(stored_hashes.hint("merge"), "hash", "left_semi")
    return split_by_bloom_filter(stored, hash_expr, hashes)[0]


def drop_already_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming sessions that already exist in `stored`, which is usually far larger."""
    key = struct(*dedup_key(incoming))
    stored_keys = (
        with_copy_key(_prefilter_stored_sessions(stored, incoming))
        .select(key.alias("_copy"))
        .distinct()
    )
    keyed = with_copy_key(incoming).withColumn("_copy", key)
    return keyed.join(stored_keys, "_copy", "left_anti").select(*incoming.columns)


def disguised_duplicates(sessions: DataFrame) -> DataFrame:
    """Find near-duplicates: distinct sessions with the same bare name, timestamp, field and counts.

    They survive deduplication because an ID was rewritten or a name or date was formatted
    differently. `id_forms` and `name_forms` count the raw spellings among a session's `variants`.
    """
    complete = sessions.filter(
        all_not_null("student_name", "date_raw", "time_raw", "field")
    )
    normalized = complete.withColumns(
        {"bare": bare_name(), "started_at": parse_timestamp()}
    )
    candidates, _ = _split_duplicate_candidates(
        normalized, "bare", "started_at", "field"
    )
    return (
        distinct_sessions(candidates, ["bare", "started_at"], mostly_copies=True)
        .groupBy("bare", "started_at", "field", *COUNT_COLUMNS)
        .agg(
            expr("count_if(bare != '' AND started_at IS NOT NULL) AS variants"),
            expr(
                "count(DISTINCT student_id) + max(int(student_id IS NULL)) AS id_forms"
            ),
            expr("count(DISTINCT student_name) AS name_forms"),
        )
        .filter("variants > 1")
        .withColumnRenamed("bare", "student_name")
    )
