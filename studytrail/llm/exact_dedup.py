"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space.
Merging a shard's filters is lossless, so a text with a fingerprint count of one is guaranteed to be
unique. Only the remaining candidates are grouped by their bytes, which also resolves collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, shiftrightunsigned, unhex, xxhash64

from studytrail.functions.counts import row_count
from studytrail.llm.batches import is_run_start
from studytrail.llm.corpus import to_utf8_bytes
from studytrail.llm.quotient_filter import CountingQuotientFilter
from studytrail.operators.joins import skew_aware_left_join
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import spool

register_pickle_by_value(__name__)

FINGERPRINTS_PER_SHARD = 2_000_000

_MIN_SHARD_BITS = 6


def _build_filters(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one filter per shard for this partition. The shard id is `fingerprint >> bits`."""
    arrays = [batch["fingerprint"].to_numpy() for batch in batches]
    fingerprints = np.sort(np.concatenate([np.empty(0, np.int64), *arrays]))
    shard_starts = np.flatnonzero(is_run_start(fingerprints >> bits))
    filters = [
        CountingQuotientFilter.of(
            chunk & ((1 << bits) - 1), np.ones_like(chunk), bits
        ).to_bytes()
        for chunk in np.split(fingerprints, shard_starts)[1:]
    ]
    shard_ids = fingerprints[shard_starts] >> bits
    yield pa.record_batch(
        {"shard": shard_ids, "filter": pa.array(filters, pa.binary())}
    )


def _find_duplicates_in_shard(shard: pa.Table) -> pa.Table:
    filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
    merged = CountingQuotientFilter.merge(filters)
    fingerprints, counts = merged.entries()
    fingerprints |= shard["shard"][0].as_py() << merged.bits
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "weight": counts[counts > 1]}
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the duplicated `fingerprint` values (`bits` bits wide) with their count as `weight`.

    A duplicated value takes two slots in each partition's filter, regardless of its count.
    """
    required_bits = (fingerprints.count() // FINGERPRINTS_PER_SHARD).bit_length()
    shard_bits = min(bits, max(_MIN_SHARD_BITS, required_bits))
    return (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(_build_filters, bits - shard_bits), "shard bigint, filter binary"
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicates_in_shard, "fingerprint bigint, weight bigint")
    )


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 48
) -> DataFrame:
    """Map each row of `documents` (`doc_id`, `text`) to the id to keep among identical texts.

    Output columns: `doc_id`, `keep_id` (the largest id with that text), `group_size`, `kept` and
    `text_sha256`. Lowering `fingerprint_bits` (1 to 63) sends more texts to verification but never
    changes the result.

    Null text is treated as empty. A null id sorts lowest and is kept only if its group has no other
    id. Identical rows each count toward `group_size` and, having the same id, get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", to_utf8_bytes("text")).withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = spool(texts.select("doc_id", "fingerprint", digest))

    candidates = find_duplicate_fingerprints(digests, fingerprint_bits).withColumn(
        "suspect", lit(True)
    )
    duplicates = (
        skew_aware_left_join(texts, candidates, ["fingerprint"])
        .filter("suspect")
        .groupBy("fingerprint", "text")
        .agg(F.max("doc_id").alias("keep_id"), row_count("group_size"))
        .filter("group_size > 1")
        .select(digest, "keep_id", "group_size", col("group_size").alias("weight"))
    )
    return skew_aware_left_join(
        digests.drop("fingerprint"), duplicates, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
