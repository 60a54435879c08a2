"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r only if their Hamming balls of radius r/2 intersect.
Each fingerprint therefore emits all its variants within half the radius, equal variants are
shuffled to the same task, and the colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants, so one row per variant would dwarf the input. Variants are
partitioned into cells by their low bits, and all of a fingerprint's variants for one cell are
shuffled as a single *bundle* row, then expanded. Oversized cells are split on additional bits.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from studytrail.functions.counts import row_count
from studytrail.llm.batches import is_run_start, elementwise_udf, index_in_run
from studytrail.llm.corpus import document_key, to_utf8_bytes, pack_row
from studytrail.operators.components import connected_components
from studytrail.operators.joins import skew_aware_left_join, broadcast_if_fits
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import materialize, spool

register_pickle_by_value(__name__)

VARIANTS_PER_CELL = 2_000_000

_SEED = 42
_BITS_PER_SPLIT = 16


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    if width == 0:
        return 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", count
    )
    # Unpack bits to bytes and sum eight per uint64, in chunks of 255 so that no byte overflows.
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(count, 8)
    votes = np.add.reduceat(bits, np.arange(0, count, 255)).view(np.uint8).sum(axis=0)
    return int.from_bytes(
        np.packbits(2 * votes > count).tobytes(), "little", signed=True
    )


def simhash(text: str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than `shingle_words`
    forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    return elementwise_udf(partial(_fingerprint, shingle_words), "bigint")(
        to_utf8_bytes(text)
    )


def _flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` bits in the range [`low`, `high`)."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _split_bundles(
    bundles: DataFrame, depth: int, next_depth: int, radius: int
) -> DataFrame:
    """Split bundles by extending their `cell` key from the low `depth` bits to `next_depth` bits.

    `spare` is the number of higher bits that a bundle's variants may still flip.
    """
    masks = ", ".join(
        f"{mask}L" for mask in _flip_masks(depth, next_depth, radius).view(np.int64)
    )
    new_bits = np.uint64((1 << next_depth) - (1 << depth)).view(np.int64)
    return (
        bundles.selectExpr(
            "*", f"explode(IF(spare = 0, array(0L), array({masks}))) AS flip"
        )
        .filter("bit_count(flip) <= spare")
        .selectExpr(
            "fingerprint",
            f"{next_depth} AS depth",
            f"cell | ((fingerprint & {new_bits}L) ^ flip) AS cell",
            "spare - bit_count(flip) AS spare",
        )
    )


def _partition_variants(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Bundle the distinct fingerprints' variants into cells of at most `cell_size` variants.

    Splitting always stops at single-variant cells, whose size is bounded by one Hamming ball.
    """
    num_variants = fingerprints.count() * sum(
        comb(64, flips) for flips in range(radius + 1)
    )
    depth, next_depth = 0, min(64, max(6, (8 * num_variants // cell_size).bit_length()))
    bundles = fingerprints.selectExpr("fingerprint", "0L AS cell", f"{radius} AS spare")
    finished = []
    while True:
        bundles = _split_bundles(bundles, depth, next_depth, radius)
        depth, next_depth = next_depth, min(64, next_depth + _BITS_PER_SPLIT)
        sizes = np.cumsum(
            [comb(64 - depth, flips) for flips in range(radius + 1)]
        ).tolist()
        load = F.sum(lit(sizes)[col("spare")]).alias("load")
        oversized_cells = materialize(
            bundles.groupBy("cell")
            .agg(load, row_count("weight"))
            .filter(col("load") > cell_size)
        )
        if depth == 64 or oversized_cells.isEmpty():
            return reduce(DataFrame.union, finished, bundles)
        joined = skew_aware_left_join(bundles, oversized_cells, ["cell"])
        finished.append(joined.filter("load IS NULL").drop("load"))
        bundles = spool(joined.filter("load IS NOT NULL").drop("load"))


def _find_collisions(
    variants: np.ndarray, sources: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return distinct index pairs linking each source of a shared variant to its nearest source.

    `sources` holds the index in `hashes` of the fingerprint that emitted each variant. If two
    sources are within the distance limit via a variant, each is also within it of the source
    nearest that variant. This star graph therefore connects the same components as all pairs.
    """
    order = np.argsort(variants)
    is_duplicate = ~is_run_start(variants[order])
    collision_idx = order[is_duplicate | np.append(is_duplicate[1:], False)]
    variants = variants[collision_idx]
    sources = sources[collision_idx]
    order = np.lexsort(
        (sources, np.bitwise_count(variants ^ hashes[sources]), variants)
    )
    sources = sources[order]
    nearest = sources[np.arange(len(sources)) - index_in_run(variants[order])]
    pairs = np.sort(nearest * len(hashes) + sources)
    return np.stack(np.divmod(pairs[is_run_start(pairs)], len(hashes)))


def _component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_edges(bundles: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same components as all fingerprint pairs within `max_distance`."""
    mask_cache = {}

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("fingerprint")
        depth = cell["depth"][0].as_py()
        hashes = cell["fingerprint"].to_numpy().view(np.uint64)
        budgets = cell["spare"].to_numpy()
        base_variants = hashes & np.uint64((1 << 64) - (1 << depth))
        base_variants |= cell["cell"].to_numpy().view(np.uint64)
        variants, sources = [], []
        for max_flips in np.unique(budgets).tolist():
            if (depth, max_flips) not in mask_cache:
                mask_cache[depth, max_flips] = _flip_masks(depth, 64, max_flips)
            indices = np.flatnonzero(budgets == max_flips)
            variants.append(
                (base_variants[indices, None] ^ mask_cache[depth, max_flips]).ravel()
            )
            sources.append(np.repeat(indices, len(mask_cache[depth, max_flips])))
        pairs = _find_collisions(
            np.concatenate(variants), np.concatenate(sources), hashes
        )
        verified = pairs[
            :, np.bitwise_count(hashes[pairs[0]] ^ hashes[pairs[1]]) <= max_distance
        ]
        roots = _component_roots(len(hashes), verified)
        non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
        signed = hashes.view(np.int64)
        return pa.table({"a": signed[non_roots], "b": signed[roots[non_roots]]})

    return bundles.groupBy("cell", "depth").applyInArrow(
        build_cell_edges, "a bigint, b bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    variants_per_cell: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Assign each row of `documents` (`doc_id`, `text`) to its near-duplicate connected component.

    Columns: `doc_id`, `fingerprint`, `component_id` (the group's smallest `doc_id`), `group_size`,
    `doc` (the document's key) and `keeper` (the key of the group's representative).

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null or
    duplicate `doc_id` each get their own result. Null ids sort last when choosing a representative,
    and ties are broken by a hash of the text. Other columns are ignored. Empty input gives no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = spool(documents.select(document_key(), fingerprint))
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), row_count("weight")
        )
    )
    bundles = _partition_variants(
        fingerprints, (max_distance + 1) // 2, variants_per_cell
    )
    roots = connected_components(_build_edges(bundles, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("first")["doc"].alias("keeper"), F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .withColumn("group_size", col("weight"))
    )
    grouped = (
        skew_aware_left_join(with_roots, groups, ["root"])
        .filter("group_size > 1")
        .drop("first", "root")
    )
    return skew_aware_left_join(rows, grouped, ["fingerprint"]).selectExpr(
        "doc.doc_id",
        "fingerprint",
        "coalesce(keeper, doc).doc_id AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "doc",
        "coalesce(keeper, doc) AS keeper",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, with all its columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter("group_size > 1")
        .groupBy("doc", expr("doc = keeper AS repeated"))
        .count()
        .filter("count > 1 OR NOT repeated")
    )
    rows = documents.select(document_key(), pack_row())
    unique_rows = rows.join(
        broadcast_if_fits(duplicates.select("doc")), "doc", "left_anti"
    )
    repeated_keys = duplicates.filter("repeated").select("doc")
    if repeated_keys.isEmpty():
        return unique_rows.select("row.*")
    deduped = rows.join(
        broadcast_if_fits(repeated_keys), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    return unique_rows.union(deduped).select("row.*")
