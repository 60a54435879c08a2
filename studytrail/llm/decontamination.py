"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of positional shingles.
A document span that meets the containment threshold must include one of the window's rarest
shingles, so only those are used as join keys. The offset of a matching shingle then identifies the
single candidate span to verify.

The corpus is scanned twice, to count shingles and to probe, and its text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
)

from studytrail.llm.batches import to_list_array, concat_ranges
from studytrail.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    to_utf8_bytes,
    exclude_documents,
)
from studytrail.llm.words import Words, tokenize_in_chunks, shingle_hashes, word_array
from studytrail.operators.joins import skew_aware_left_join, fits_broadcast
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import materialize, spool

register_pickle_by_value(__name__)

PROBES_PER_LANE = 100_000

# The Bloom filter is capped at 32 MB and uses three bit positions derived from the shingle's hash.
_MAX_FILTER_BITS = 28
_FILTER_SHIFTS = (36, 18, 0)
_PROBE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds that define contamination.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a span of equal length if at least a `containment` fraction of its shingles appear at
    the same offsets; 1.0 requires an exact match. A document is contaminated if matches cover at
    least one in `words_per_hit` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    words_per_hit: int = 20


@dataclass(frozen=True)
class _Screen:
    """Broadcast Bloom filter that drops almost all non-matching shingles map-side."""

    bits: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Screen":
        count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
        n_bits = 1 << min(_MAX_FILTER_BITS, 7 + count.bit_length())
        bit_idx = [
            shiftright("token", shift).bitwiseAND(n_bits - 1)
            for shift in _FILTER_SHIFTS
        ]
        bitmasks = (
            shingles.select(explode(array(*bit_idx)).alias("place"))
            .groupBy(expr("place DIV 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(
            shingles.sparkSession.sparkContext.broadcast(bits.view(np.uint8)), widths
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash token of each shingle that passes the filter."""
        bits, hashes = self.bits.value, words.hashes()
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            tokens = shingle_hashes(hashes, width).view(np.int64)
            starts = None
            for shift in _FILTER_SHIFTS:
                bit_idx = (tokens >> shift) & (8 * len(bits) - 1)
                is_set = (bits.take(bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7)) & 1
                passed = np.flatnonzero(is_set.view(bool))
                tokens = tokens[passed]
                starts = passed if starts is None else starts[passed]
            within_document = starts + width <= words.bounds[words.text_of(starts) + 1]
            candidates.append([starts[within_document], tokens[within_document]])
        return tuple(np.hstack(candidates))


def _build_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct `window` of words with the benchmark `items` that contain it."""
    window_size = rule.window_words
    return (
        benchmark.select("item_id", word_array("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"""explode(transform(sequence(1, greatest(1, size(words) - {window_size} + 1)),
                first -> slice(words, first, {window_size}))) AS window""",
        )
        .groupBy("window")
        .agg(collect_set("item_id").alias("items"))
    )


def _explode_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode windows to one row per shingle, with its `offset`, `width` in words and `token`."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = Words.of(texts.to_pylist())
        hashes = words.hashes()
        widths = np.minimum(words.counts, rule.shingle_words)
        counts = words.counts - widths + 1
        starts = concat_ranges(words.bounds[:-1], counts)
        widths = np.repeat(widths, counts)
        tokens = np.zeros(len(starts), np.uint64)
        for width in np.unique(widths):
            tokens[widths == width] = shingle_hashes(hashes, width)[
                starts[widths == width]
            ]
        return to_list_array(tokens.view(np.int64), counts)

    hashed = arrow_udf(hash_shingles, "array<bigint>")(
        array_join("window", " ").cast("binary")
    )
    width = least(size("window"), lit(rule.shingle_words)).alias("width")
    return windows.select("*", width, posexplode(hashed).alias("offset", "token"))


def _count_shingles(
    screen: _Screen, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in tokenize_in_chunks(batch["text"].to_pylist()):
            tokens, counts = np.unique(screen.passing(words)[1], return_counts=True)
            yield pa.record_batch({"token": tokens, "weight": counts})


def _select_prefixes(
    shingles: DataFrame, texts: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which must appear in any match.

    `weight` is the shingle's corpus frequency. Shingles absent from the corpus can't match and are
    dropped.
    """
    frequencies = (
        texts.select("text")
        .mapInArrow(
            partial(_count_shingles, _Screen.of(shingles)),
            "token bigint, weight bigint",
        )
        .groupBy("token")
        .agg(F.sum("weight").alias("weight"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("weight"), "offset"
    )
    n_shingles = expr("size(window) - width + 1")
    return (
        shingles.join(frequencies, "token", "left")
        .withColumn(
            "needed", greatest(lit(1), ceil(n_shingles * rule.containment - 1e-9))
        )
        .withColumn("rarity", row_number().over(rarest_first))
        .filter((col("rarity") <= n_shingles - col("needed") + 1) & isnotnull("weight"))
        .drop("rarity")
    )


def _probe(
    screen: _Screen, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one null-token row per document and one row per candidate shingle with its context."""
    for batch in batches:
        for doc_slice, words in tokenize_in_chunks(batch["text"].to_pylist()):
            documents = pa.record_batch(
                {"doc": batch["doc"][doc_slice], "n_words": words.counts}
            )
            probe_types = {
                "token": pa.int64(),
                "position": pa.int64(),
                "context": pa.binary(),
            }
            column_names = [*documents.schema.names, *probe_types]
            null_columns = [
                pa.nulls(len(documents), dtype) for dtype in probe_types.values()
            ]
            yield pa.record_batch([*documents.columns, *null_columns], column_names)

            all_starts, tokens = screen.passing(words)
            for offset in range(0, len(tokens), _PROBE_BATCH_SIZE):
                probe_slice = slice(offset, offset + _PROBE_BATCH_SIZE)
                starts = all_starts[probe_slice]
                rows = words.text_of(starts)
                context_starts = np.maximum(starts - reach, words.bounds[rows])
                context_ends = np.minimum(starts + reach + 1, words.bounds[rows + 1])
                contexts = pa.array(
                    map(words.passage, context_starts, context_ends), pa.binary()
                )
                probe_columns = [
                    tokens[probe_slice],
                    starts - words.bounds[rows],
                    contexts,
                ]
                yield pa.record_batch(
                    [*documents.take(rows).columns, *probe_columns], column_names
                )


def _join_on_token(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on `token`, broadcasting the prefixes if they fit and salting hot keys otherwise."""
    if fits_broadcast(prefixes):
        return probes.join(broadcast(prefixes), "token")
    prefixes = prefixes.withColumn("lanes", ceil(col("weight") / PROBES_PER_LANE))
    with_salt_counts = skew_aware_left_join(
        probes, prefixes.select("token", "lanes", "weight").distinct(), ["token"]
    )
    return with_salt_counts.withColumn(
        "lane", expr("pmod(hash(doc, position), lanes)")
    ).join(
        prefixes.withColumn("lane", expr("explode(sequence(0L, lanes - 1))")),
        ["token", "lane"],
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame, reach: int) -> DataFrame:
    """Return verified window matches: `doc`, word positions `start` and `end`, and `items`."""
    span_sql = f"slice(split(string(context), ' '), least(position, {reach}) - offset + 1, size)"
    overlap_sql = """size(filter(sequence(1, size - width + 1),
        first -> slice(stretch, first, width) = slice(window, first, width)))"""
    return (
        _join_on_token(probes, prefixes)
        .withColumns({"size": size("window"), "start": expr("position - offset")})
        .filter("n_words >= size")
        .filter("start >= 0 AND start + size <= n_words")
        .withColumn("stretch", expr(f"IF(start >= 0, {span_sql}, NULL)"))
        .filter(
            f"stretch = window OR (needed <= size - width AND {overlap_sql} >= needed)"
        )
        .selectExpr("doc", "start", "start + size AS end", "items")
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's matches into maximal spans, with their total word count and items."""
    by_position = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_items = sort_array(array_distinct(flatten(collect_set("items"))))
    return (
        occurrences.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(by_position))
        .groupBy("doc", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            all_items.alias("items"),
        )
        .groupBy("doc")
        .agg(
            expr("sum(end - start) AS n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            all_items.alias("item_ids"),
        )
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Compute each document's (`doc_id`, `text`) overlap with the benchmark (`item_id`, `text`).

    Output columns: `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids`, the matched
    `spans` (zero-based word positions, `end` exclusive), `contaminated` and the document key `doc`.

    Null and empty texts have no words in either input. Rows with a null or duplicate `doc_id` each
    get their own result. Duplicate items count once, and items with a null id contribute matches
    but aren't listed. An empty benchmark matches nothing, empty `documents` returns no rows, and
    other columns are ignored.
    """
    texts = documents.select(document_key(), to_utf8_bytes("text"))
    shingles = materialize(_explode_shingles(_build_windows(benchmark, rule), rule))
    prefixes = materialize(_select_prefixes(shingles, texts, rule))
    context_radius = rule.window_words - 1
    probes = spool(
        texts.mapInArrow(
            partial(_probe, _Screen.of(prefixes), context_radius),
            f"{DOCUMENT_KEY}, n_words bigint, token bigint, position bigint, context binary",
        )
    )
    hits = _merge_spans(
        _find_occurrences(probes.filter("token IS NOT NULL"), prefixes, context_radius)
    )
    return (
        probes.filter("token IS NULL")
        .select("doc", "n_words")
        .join(hits, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
            f"coalesce({rule.words_per_hit} * n_hit >= n_words, false) AS contaminated",
            "doc",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the uncontaminated documents with all columns unchanged."""
    contamination = find_contamination(documents, benchmark, rule)
    return exclude_documents(documents, contamination.filter("contaminated"))
