"""Corpus-wide near-duplicate line removal.

Each line is treated as a set of words. It is removed if its Jaccard similarity with any earlier
line, whether retained or not, is at least the threshold. Exact duplicates are removed first, and
the distinct lines go through an exact set-similarity join. One verified match is enough to mark a
duplicate, so the top-ranked candidates are checked first. Only unresolved lines are checked against
more candidates, until they match or their candidates are exhausted.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from studytrail.llm.batches import (
    elementwise_udf,
    concat_ranges,
    limit_arrow_batch_size,
)
from studytrail.llm.corpus import coalesce_empty, to_utf8_bytes, pack_row
from studytrail.llm.set_join import NAME, SUMMARY_SCHEMA, PrefixJoin, rarity_levels
from studytrail.llm.words import distinct_words, has_words, tokenize_in_chunks
from studytrail.operators.joins import skew_aware_left_join, broadcast_if_fits
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import materialize, spool

register_pickle_by_value(__name__)

LINES_PER_CELL = 1024

_FIRST_TRIES = 3
_EXTRA_CANDIDATES = 32
_NUM_COUNTERS = 1 << 22


def _with_line_keys(documents: DataFrame) -> DataFrame:
    """Add key columns so that (`owner`, `first_place + n`) identifies line `n` of a document."""
    return documents.select(
        pack_row(),
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("owner"),
        shiftleft(shiftrightunsigned(xxhash64("text"), 33), 32).alias("first_place"),
        coalesce_empty("text").alias("text"),
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in batches:
        for _, words in tokenize_in_chunks(batch["text"].cast(pa.binary()).to_pylist()):
            np.add.at(counts, _counter_indices(words.hashes()), 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"counter": nonzero_indices, "count": counts[nonzero_indices]}
    )


def _estimate_word_rarity(keyed_docs: DataFrame) -> np.ndarray:
    """Estimate word rarity levels from corpus frequencies, using a fixed number of hash buckets.

    Hash collisions can overestimate a word's frequency. This adds candidates but loses no matches,
    since the join is exact under any consistent word ordering.
    """
    totals = (
        keyed_docs.select("text")
        .mapInArrow(_count_words, "counter bigint, count bigint")
        .groupBy("counter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    levels = np.zeros(_NUM_COUNTERS, np.uint8)
    levels[totals["counter"].to_numpy()] = rarity_levels(totals["count"].to_numpy())
    return levels


def _summarize_lines(
    summarize: Callable, rarity: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_lines = pc.split_pattern(batch["text"].cast(pa.binary()), "\n")
        lines = doc_lines.flatten().to_pylist()
        line_counts = doc_lines.value_lengths().to_numpy()
        doc_ids = np.repeat(batch["owner"].to_numpy(), line_counts)
        positions = concat_ranges(batch["first_place"].to_numpy(), line_counts)
        digests = pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary())
        for chunk, words in tokenize_in_chunks(lines):
            hashes = words.hashes()
            nonempty = np.flatnonzero(words.counts)
            summary = summarize(
                hashes, rarity.value[_counter_indices(hashes)], words.counts[nonempty]
            )
            rows = nonempty + chunk.start
            keys = {
                "digest": digests.take(rows),
                "owner": doc_ids[rows],
                "place": positions[rows],
            }
            yield pa.record_batch(keys | summary)


def _distinct_lines(keyed_docs: DataFrame, prefix_join: PrefixJoin) -> DataFrame:
    """Return the key and join summary of the first occurrence of each line containing words."""
    rarity = keyed_docs.sparkSession.sparkContext.broadcast(
        _estimate_word_rarity(keyed_docs)
    )
    lines = keyed_docs.drop("row").mapInArrow(
        partial(_summarize_lines, prefix_join.summarizer(), rarity),
        f"digest binary, owner bigint, place bigint, {SUMMARY_SCHEMA}",
    )
    first_occurrence = F.min(struct(*lines.columns[1:])).alias("first")
    return spool(lines.groupBy("digest").agg(first_occurrence).select("first.*"))


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    """Aggregate line keys into one `numbers` array per document, to join back to the documents."""
    line_number = col("place").bitwiseAND(2**32 - 1)
    by_document = line_keys.groupBy(
        "owner", (col("place") - line_number).alias("first_place")
    )
    return broadcast_if_fits(
        by_document.agg(collect_set(line_number.cast("int")).alias("numbers"))
    )


def _verify_candidates(
    keyed_docs: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the `later` lines whose Jaccard similarity with any candidate meets the threshold."""
    line_weights = materialize(
        candidates.selectExpr("stack(2, later, 0, earlier, 1) AS (line, weight)")
        .groupBy("line")
        .agg(F.sum("weight").alias("weight"))
    )
    lines = spool(
        keyed_docs.join(
            _collect_line_numbers(line_weights.select("line.*")),
            ["owner", "first_place"],
        )
        .select("owner", "first_place", "numbers", split("text", "\n").alias("lines"))
        .selectExpr("*", "explode(numbers) AS number")
        .selectExpr(
            "struct(owner, first_place + number AS place) AS line",
            "lines[number] AS text",
        )
        .select(
            "line",
            elementwise_udf(distinct_words, "binary")(to_utf8_bytes("text")).alias(
                "words"
            ),
        )
    )
    earlier = lines.join(line_weights.filter("weight > 0"), "line").toDF(
        "earlier", "others", "weight"
    )
    return (
        skew_aware_left_join(
            candidates.join(lines.toDF("later", "words"), "later"), earlier, ["earlier"]
        )
        .selectExpr(
            "later", "split(string(words), ' ') AS a", "split(string(others), ' ') AS b"
        )
        .selectExpr(
            "later",
            "size(array_intersect(a, b)) AS shared",
            "size(a) + size(b) AS total",
        )
        .groupBy("later")
        .agg(expr("max(shared / (total - shared)) AS jaccard"))
        .filter(col("jaccard") >= threshold)
        .select("later")
    )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame, lines: DataFrame, prefix_join: PrefixJoin
) -> DataFrame:
    """Return the keys of distinct lines that are near-duplicates of an earlier line."""
    top_k, duplicate_dfs = _FIRST_TRIES, []
    candidates, truncated = prefix_join.first_candidates(lines, top_k)
    while True:
        candidates = materialize(candidates)
        duplicate_dfs.append(
            materialize(
                _verify_candidates(keyed_docs, candidates, prefix_join.threshold)
            )
        )
        truncated = truncated.union(
            candidates.filter(col("rank") == top_k).select("later")
        )
        unresolved = materialize(
            truncated.subtract(duplicate_dfs[-1]).select("later.*")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs).select("later.*")
        top_k *= _EXTRA_CANDIDATES
        probes = materialize(
            lines.join(broadcast_if_fits(unresolved), NAME, "left_semi")
        )
        candidates = prefix_join.further_candidates(lines, probes, top_k)
        truncated = truncated.limit(0)


def _with_deduplicated_text(
    documents: DataFrame, threshold: float, lines_per_cell: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a Jaccard threshold lies above 0 and up to 1, unlike {threshold}"
        )
    keyed_docs = _with_line_keys(documents)
    prefix_join = PrefixJoin(threshold, lines_per_cell)
    with limit_arrow_batch_size(documents.sparkSession):
        lines = _distinct_lines(keyed_docs, prefix_join)
        duplicate_keys = broadcast_if_fits(
            _find_near_duplicate_lines(keyed_docs, lines, prefix_join)
        )
    retained_keys = lines.select(*NAME).join(duplicate_keys, NAME, "left_anti")

    def get_line(index):
        return col("lines")[index]

    all_indices = sequence(lit(0), size("lines") - 1)
    unmatched_indices = array_except(all_indices, coalesce("numbers", array()))
    deduped_text = array_join(
        transform(array_except(all_indices, "removed"), get_line), "\n"
    )
    return (
        keyed_docs.join(
            _collect_line_numbers(retained_keys), ["owner", "first_place"], "left"
        )
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "removed", F.filter(unmatched_indices, lambda i: has_words(get_line(i)))
        )
        .withColumn(
            "text", when(size("removed") > 0, deduped_text).otherwise(col("row.text"))
        )
    )


def dedupe_lines(
    documents: DataFrame, threshold: float = 0.8, lines_per_cell: int = LINES_PER_CELL
) -> DataFrame:
    """Remove near-duplicate lines from `text` in each row of `documents` (`doc_id`, `text`).

    The result also has `doc_id`, `n_lines`, `n_removed` and `removed_lines` (zero-based indices).
    Lines are split on U+000A and ordered by `doc_id`, then by position.

    Lines without words are always retained, and null text stays null. Null ids sort last, and
    different texts with the same id are ordered by text hash. Duplicate rows count as one document
    and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _with_deduplicated_text(documents, threshold, lines_per_cell).selectExpr(
        "row.doc_id",
        "text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed AS removed_lines",
    )


def drop_repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from `text`, update `n_chars` if present and keep all columns.

    A document is dropped only if it had lines with words and all of them were removed.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = when(size("removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        _with_deduplicated_text(documents, threshold, LINES_PER_CELL)
        .filter(isnotnull("numbers") | ~has_words(coalesce_empty("row.text")))
        .select(row.alias("row"))
        .select("row.*")
    )
