"""Candidate generation for an exact Jaccard self-join using PPJoin (Xiao et al., WWW 2008).

With each set's tokens sorted by ascending frequency, two similar sets must share a prefix token.
Sets are joined on those tokens, and a pair becomes a candidate only if it passes the length filter,
the positional filter and the bitmap filter (Sandes et al., 2020). None of the filters produces
false negatives.

In a large corpus even a set's rarest tokens are shared by many other sets. Similar sets also have
their second and third common tokens within prefixes that are one and two tokens longer (Wang et
al., SIGMOD 2012), so hot tokens are replaced by token pairs or triples as the join key.

A set is identified by `owner` and `place`, which also define the ordering between sets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr, size, struct, xxhash64

from studytrail.functions.counts import row_count
from studytrail.llm.batches import (
    to_list_array,
    is_run_start,
    index_in_run,
    concat_ranges,
    slice_by_size,
)
from studytrail.operators.joins import skew_aware_left_join
from studytrail.operators.ordering import top_n_per_group
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import materialize, spool

register_pickle_by_value(__name__)

NAME = ["owner", "place"]
SUMMARY_SCHEMA = "size int, low_bits bigint, high_bits bigint, wide_bits binary, skipped int, prefix array<int>"
_BITMAPS = ("low_bits", "high_bits", "wide_bits")

# Larger sets can differ in most of 128 bits and still be similar, so they also get a 512-bit bitmap.
_LARGE_SET = 160
_WIDE_WORDS = 8

# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-9
_LEVELS_PER_DOUBLING = 4
_PAIRS_PER_BATCH = 100_000

# Maximum number of tokens combined into one join key.
_MAX_SIGNATURE_LENGTH = 3

# Relative cost of a longer-signature posting, which is stored, counted and joined before the shuffle.
_LENGTHENING_COST = 4

# A set's role in a cell: probe side (_ASKS, looks up earlier sets), index side (_ANSWERS), or both.
_BOTH, _ASKS, _ANSWERS = range(3)

# Probe sets are replicated across a grid row and index sets down a column, sharing exactly one tile.
_ROW_TILES = "sequence(pmod(lot, bands) * lanes, (pmod(lot, bands) + 1) * lanes - 1)"
_COLUMN_TILES = "sequence(pmod(lot, lanes), bands * lanes - 1, lanes)"
_GRID_TILES = f"explode(IF(role = {_ASKS}, {_ROW_TILES}, {_COLUMN_TILES}))"


def _ceil(values: np.ndarray) -> np.ndarray:
    return np.ceil(values - _EPSILON).astype(np.int64)


def rarity_levels(counts: np.ndarray | int) -> np.ndarray:
    """Quantize token counts to a one-byte log scale. Only counts up to 1 map to level 0."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(
        np.uint8
    )


def _wide_bitmaps(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    large_idx = np.flatnonzero(sizes > _LARGE_SET)
    keys = keys[concat_ranges(starts[large_idx], sizes[large_idx])]
    words = np.zeros((len(large_idx), _WIDE_WORDS), np.int64)
    rows = np.repeat(np.arange(len(large_idx)), sizes[large_idx])
    np.bitwise_xor.at(words, (rows, (keys >> 6) % _WIDE_WORDS), 1 << (keys & 63))
    bitmaps = dict(zip(large_idx.tolist(), map(np.ndarray.tobytes, words)))
    return pa.array(map(bitmaps.get, range(len(sizes))), pa.binary())


def _summarize(
    threshold: float,
    cell_size: int,
    hashes: np.ndarray,
    levels: np.ndarray,
    counts: np.ndarray,
) -> dict:
    # A single sort by (set, level, hash) orders each set's tokens and makes duplicates adjacent.
    set_keys = np.arange(len(counts)) << 40
    keys = np.repeat(set_keys, counts)
    keys |= levels.astype(np.int64) << 32
    keys |= (hashes >> 32).view(np.int64)
    keys.sort()
    keys = keys.compress(is_run_start(keys))

    starts = np.searchsorted(keys, set_keys)
    sizes = np.diff(starts, append=len(keys))
    bits = 1 << (keys & 63)
    high_bits = np.bitwise_xor.reduceat(bits * ((keys >> 6) & 1), starts)

    lengths = sizes - _ceil(threshold * sizes) + 1
    skipped = np.minimum(np.searchsorted(keys, set_keys | 1 << 32) - starts, lengths)
    min_frequent_level = rarity_levels(cell_size)
    may_extend = (keys[starts + lengths - 1] >> 32) & 0xFF >= min_frequent_level
    lengths = np.minimum(lengths + may_extend * (_MAX_SIGNATURE_LENGTH - 1), sizes)
    prefixes = keys[concat_ranges(starts + skipped, lengths - skipped)]
    tokens = (prefixes & 0x7FFFFFFF).astype(np.int32)
    is_frequent = (prefixes >> 32) & 0xFF >= min_frequent_level
    return {
        "size": sizes.astype(np.int32),
        "low_bits": np.bitwise_xor.reduceat(bits, starts) ^ high_bits,
        "high_bits": high_bits,
        "wide_bits": _wide_bitmaps(keys, starts, sizes),
        "skipped": skipped.astype(np.int32),
        "prefix": to_list_array(
            np.where(is_frequent, ~tokens, tokens), lengths - skipped
        ),
    }


def _build_postings(sets: DataFrame, threshold: float, role: int) -> DataFrame:
    """Emit a posting for each `token` that could be a set's first match with a similar set.

    `left` is the maximum overlap from that token onward, and `needed` is the minimum required.
    """
    postings = sets.selectExpr(
        "*", "posexplode(prefix) AS (position, token)"
    ).selectExpr(
        "token",
        *NAME,
        "size",
        "size - skipped - position AS left",
        f"int(ceil({threshold}D * size - {_EPSILON}D)) AS needed",
        f"{role} AS role",
        *_BITMAPS,
        "xxhash64(token, owner, place) AS lot",
        "prefix",
        "position",
    )
    return postings.filter("left >= needed")


def _lengthened(postings: DataFrame, length: int) -> DataFrame:
    """Extend signatures of `length` tokens with each possible next common token.

    `token` becomes a hash of the whole signature. A set that needs no further overlap also keeps
    its original posting.
    """
    next_tokens = (
        "posexplode(slice(prefix, position + 2, left - needed + 1)) AS (passed, next)"
    )
    extended = postings.selectExpr("*", next_tokens).withColumns(
        {
            "token": xxhash64("token", "next"),
            "left": expr("left - passed"),
            "position": expr("position + passed + 1"),
        }
    )
    complete = postings.filter(col("needed") <= length).withColumn(
        "position", size("prefix")
    )
    combined = extended.select(*postings.columns).union(complete)
    return combined if length + 1 < _MAX_SIGNATURE_LENGTH else combined.drop("prefix")


def _assign_cells(postings: DataFrame, tile_expr: str) -> DataFrame:
    """Derive the `cell` key from the token and SQL `tile_expr`, keeping what the filters need."""
    return postings.selectExpr("*", f"{tile_expr} AS tile").selectExpr(
        "shiftleft(tile, 32) ^ token AS cell", *NAME, "size", "left", "role", *_BITMAPS
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `cell` so that no cell spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        pending = [batch[last_cell_start:]]
        if last_cell_start:
            yield batch[:last_cell_start]
    yield from pending


def _filtered_pairs(
    threshold: float, postings: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield same-cell posting pairs that pass all filters, with their bitmap Hamming distances."""
    keys = (
        np.cumsum(is_run_start(postings["cell"].to_numpy())) << 32
        | postings["size"].to_numpy()
    )
    order = np.argsort(keys)
    keys = keys[order]
    sizes, remaining, low, high = (
        postings[name].to_numpy()[order]
        for name in ("size", "left", "low_bits", "high_bits")
    )
    is_large = np.asarray(postings["wide_bits"].is_valid())
    packed = b"".join(postings["wide_bits"].drop_null().to_pylist())
    wide = np.zeros((len(keys), _WIDE_WORDS), np.uint64)
    wide[is_large] = np.frombuffer(packed, np.uint64).reshape(-1, _WIDE_WORDS)
    overlap_ratio = threshold / (1 + threshold)

    # The smaller set of a pair must match within a shorter prefix than the larger one.
    smaller_idx = np.flatnonzero(remaining >= _ceil(2 * overlap_ratio * sizes))
    starts = np.searchsorted(keys[smaller_idx], keys - sizes + _ceil(threshold * sizes))
    pair_counts = np.searchsorted(smaller_idx, np.arange(len(keys))) - starts
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        b = smaller_idx[concat_ranges(starts[chunk], pair_counts[chunk])]
        total_size = sizes[a] + sizes[b]
        min_overlap = _ceil(overlap_ratio * total_size)
        distance = np.bitwise_count((low[a] ^ low[b]).view(np.uint64))
        distance += np.bitwise_count((high[a] ^ high[b]).view(np.uint64))
        max_distance = total_size - 2 * min_overlap
        hits = np.flatnonzero(distance <= max_distance)
        hits = hits[
            np.minimum(remaining[a[hits]], remaining[b[hits]]) >= min_overlap[hits]
        ]
        a, b = order[a[hits]], order[b[hits]]
        exceeds_distance = (
            np.bitwise_count(wide[a] ^ wide[b]).sum(axis=1) > max_distance[hits]
        )
        passed = ~(is_large[a] & is_large[b] & exceeds_distance)
        yield a[passed], b[passed], distance[hits[passed]].astype(np.int64)


def _top_candidates_per_cell(
    threshold: float, tries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for postings in _rebatch_by_cell(batches):
        owners, places, roles = (postings[name].to_numpy() for name in (*NAME, "role"))
        order = np.lexsort((places, owners))
        is_set_start = is_run_start(owners[order]) | is_run_start(places[order])
        set_ids = postings.select(NAME).take(order[is_set_start])
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_set_start) - 1

        for a, b, distance in _filtered_pairs(threshold, postings):
            later, earlier = np.where(ranks[a] > ranks[b], [a, b], [b, a])
            valid = (
                (roles[later] != _ANSWERS)
                & (roles[earlier] != _ASKS)
                & (ranks[a] != ranks[b])
            )
            # Sorting by (later, distance, earlier) puts each set's best candidates first.
            pairs = np.sort(
                (ranks[later] << 36 | distance << 28 | ranks[earlier])[valid]
            )
            pairs = pairs[is_run_start(pairs)]
            pairs = pairs[index_in_run(pairs >> 36) < tries]
            yield pa.record_batch(
                {
                    "later": set_ids.take(pairs >> 36).to_struct_array(),
                    "earlier": set_ids.take(pairs & 0xFFFFFFF).to_struct_array(),
                    "differ": (pairs >> 28) & 0xFF,
                }
            )


@dataclass(frozen=True)
class PrefixJoin:
    """Prefix-filter join at a Jaccard `threshold`, with about `cell_size` sets per token cell."""

    threshold: float
    cell_size: int

    def summarizer(self) -> Callable[[np.ndarray, np.ndarray, np.ndarray], dict]:
        """Return an executor-side function mapping non-empty sets to `SUMMARY_SCHEMA` columns.

        It takes the token hashes, their rarity levels, and the number of tokens in each set.
        Tokens that occur only once can't be shared, and are `skipped` at the start of the prefix.
        A token is encoded as negative if it is so frequent that its sets might overflow one cell.
        A prefix containing such a token is extended to cover the longest signature.
        """
        return partial(_summarize, self.threshold, self.cell_size)

    def _cells_for(self, count: str) -> Column:
        return ceil(expr(f"greatest({count}, 1)") / self.cell_size)

    def _grids(self, postings: DataFrame) -> DataFrame:
        """Size each probed token's grid, flagging it `dearer` if longer signatures cost less.

        A token with no index-side postings is assumed to need only one grid column (`lanes`).
        """
        token_stats = postings.groupBy("token").agg(
            row_count("weight"),
            expr(f"count_if(role = {_ASKS}) AS asked"),
            expr("sum(left - needed + 1) AS longer"),
        )
        shape = {
            "bands": self._cells_for("asked"),
            "lanes": self._cells_for("weight - asked"),
        }
        replication_cost = "asked * lanes + (weight - asked) * bands"
        is_costlier = expr(
            f"lanes > 1 AND {replication_cost} > {_LENGTHENING_COST} * longer"
        )
        grids = (
            token_stats.filter("asked > 0")
            .withColumns(shape)
            .withColumn("dearer", is_costlier)
        )
        return materialize(grids.drop("asked", "longer"))

    def _best(self, cells: DataFrame, tries: int) -> DataFrame:
        """Return the top `earlier` candidates and their `rank` for each probe set (`later`)."""
        id_type = "struct<owner: bigint, place: bigint>"
        pairs = (
            cells.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(
                partial(_top_candidates_per_cell, self.threshold, tries),
                f"later {id_type}, earlier {id_type}, differ bigint",
            )
        )
        top_pairs = top_n_per_group(
            pairs.distinct(), ["later"], ["differ", "earlier"], tries
        )
        return top_pairs.withColumnRenamed("place", "rank")

    def first_candidates(
        self, sets: DataFrame, tries: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each set's top candidates, and the sets (`later`) whose search was incomplete.

        Hot tokens are salted across several cells, and sets are compared only within their cell.
        This resolves most of a large near-duplicate group at linear cost.
        """
        postings = _build_postings(sets, self.threshold, _BOTH)
        frequent = postings.filter("token < 0")
        token_counts = frequent.groupBy("token").agg(row_count("weight"))
        hot_tokens = token_counts.withColumn("lanes", self._cells_for("weight")).filter(
            "lanes > 1"
        )
        joined = skew_aware_left_join(frequent, hot_tokens, ["token"])
        combined = postings.filter("token >= 0").unionByName(
            joined, allowMissingColumns=True
        )
        incomplete = joined.filter("lanes > 1").select(struct(*NAME).alias("later"))
        return (
            self._best(_assign_cells(combined, "pmod(lot, coalesce(lanes, 1))"), tries),
            incomplete,
        )

    def meeting_cells(self, sets: DataFrame, probe_sets: DataFrame) -> DataFrame:
        """Assign postings to cells so that each probe set shares a cell with every similar set.

        A hot token's cells form a grid, with probe sets on one axis and all its sets on the other.
        Replication grows with the product of the two counts, so the token is replaced by longer
        signatures wherever that is cheaper.
        """
        probe_postings = _build_postings(probe_sets, self.threshold, _ASKS)
        postings = probe_postings.union(_build_postings(sets, self.threshold, _ANSWERS))
        grid_input = postings.filter(f"role = {_ASKS} OR token < 0")
        cells = []
        for length in range(1, _MAX_SIGNATURE_LENGTH + 1):
            grids = self._grids(grid_input)
            joined = skew_aware_left_join(postings, grids, ["token"]).filter(
                "bands IS NOT NULL"
            )
            if length == _MAX_SIGNATURE_LENGTH or grids.filter("dearer").isEmpty():
                break
            cells.append(_assign_cells(joined.filter("NOT dearer"), _GRID_TILES))
            hot_postings = joined.filter("dearer").select(*postings.columns)
            grid_input = postings = spool(_lengthened(hot_postings, length))
        return reduce(DataFrame.union, cells, _assign_cells(joined, _GRID_TILES))

    def further_candidates(
        self, sets: DataFrame, probe_sets: DataFrame, tries: int
    ) -> DataFrame:
        """Return the top candidates for `probe_sets`, searching across all sets."""
        return self._best(self.meeting_cells(sets, probe_sets), tries)
