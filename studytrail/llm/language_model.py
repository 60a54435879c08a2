"""Document scoring with a hidden Markov language model trained on the corpus itself.

Exact token counts are kept in a distributed table. Tokens frequent enough to be informative about
the hidden state get their own symbol. The rest share one rare-token symbol and split its
probability by their counts, so the model is a distribution over the whole vocabulary.

Tokenization lowercases ASCII letters, splits on ASCII whitespace and appends one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    split,
)

from studytrail.llm.batches import to_list_array, concat_ranges, slice_by_size
from studytrail.llm.corpus import coalesce_empty
from studytrail.llm.hmm import (
    add_expected_counts,
    initialize_model,
    log10_likelihoods,
    reestimate,
)
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import spool

register_pickle_by_value(__name__)

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = ""
_PSEUDO_COUNT = 0.5
_BYTES_PER_SYMBOL = 48
_TEXT_BYTES_PER_BATCH = 10 << 20
_TOKENS_PER_BATCH = 200_000
_TOKENS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class HmmSettings:
    """Model size and training hyperparameters.

    A symbol needs `min_count` occurrences and a relative frequency above 1 / `max_symbols`, which
    bounds the model size for any corpus. Training reads all tokens in chunks of `piece_tokens` to
    bound memory use in the backward pass; scoring treats each document as one sequence.
    """

    states: int = 8
    iterations: int = 4
    min_count: int = 5
    max_symbols: int = 1_000_000
    piece_tokens: int = 512
    seed: int = 1


@dataclass(frozen=True)
class _Vocabulary:
    """Symbols and their counts, the rare-token table, and total and distinct token counts."""

    symbols: pa.Array
    symbol_counts: np.ndarray
    rare: DataFrame
    tokens: int
    distinct: int

    @property
    def pseudo_counts(self) -> np.ndarray:
        """Pseudo-count per symbol. The last entry covers all rare tokens and the unknown token."""
        n_rare_types = self.distinct - np.count_nonzero(self.symbol_counts) + 1
        return np.append(np.ones(len(self.symbols)), n_rare_types) * _PSEUDO_COUNT

    @property
    def smoothed_counts(self) -> np.ndarray:
        n_rare_tokens = self.tokens - self.symbol_counts.sum()
        return np.append(self.symbol_counts, n_rare_tokens) + self.pseudo_counts


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            # Append a space so that splitting yields exactly one empty string, the end token.
            padded = pc.binary_join_element_wise(
                pc.ascii_lower(batch["text"][rows]), _END_TOKEN, " "
            )
            yield batch[rows], pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(padded)
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            tokens.flatten().value_counts().flatten(), ["token", "count"]
        )


def _build_vocabulary(texts: DataFrame, settings: HmmSettings) -> _Vocabulary:
    counts = spool(
        texts.mapInArrow(_count_tokens, "token string, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(
        expr("coalesce(sum(count), 0)"), count("*")
    ).first()
    min_count = max(settings.min_count, n_tokens // settings.max_symbols + 1)
    # Scale the threshold by length for long tokens, which also bounds the symbols' total bytes.
    threshold_sql = (
        f"{min_count} * greatest(1, octet_length(token) / {_BYTES_PER_SYMBOL})"
    )
    is_symbol = expr(f"token = '{_END_TOKEN}' OR count >= {threshold_sql}")
    symbols = counts.filter(is_symbol).toArrow()
    if len(symbols) == 0:
        symbols = pa.table({"token": [_END_TOKEN], "count": [0]})
    symbols = symbols.sort_by([("count", "descending"), ("token", "ascending")])
    symbol_tokens = symbols["token"].combine_chunks()
    symbol_counts = symbols["count"].to_numpy()
    return _Vocabulary(
        symbol_tokens, symbol_counts, counts.filter(~is_symbol), n_tokens, n_distinct
    )


def _encode(
    symbols: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as packed 32-bit symbol ids plus a space-separated string of rare tokens."""
    for batch, tokens in _tokenize_batches(batches):
        flat = tokens.flatten()
        offsets = tokens.offsets.to_numpy()
        symbol_ids = (
            pc.index_in(flat, symbols.value).fill_null(len(symbols.value)).to_numpy()
        )
        rare_idx = np.flatnonzero(symbol_ids == len(symbols.value))
        rare_tokens = to_list_array(
            flat.take(rare_idx), np.diff(np.searchsorted(rare_idx, offsets))
        )
        buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(symbol_ids)]
        packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["held_out"],
                packed,
                pc.binary_join(rare_tokens, " "),
            ],
            ["doc_id", "held_out", "symbols", "rare"],
        )


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all sequences and the length of each sequence."""
    _, offsets, data = packed.buffers()
    bounds = (
        np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset).astype(int)
        // 4
    )
    return np.frombuffer(data, np.int32, bounds[-1])[bounds[0] :], np.diff(bounds)


def _expected_counts(
    model: Broadcast, piece_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the partition's Baum-Welch expected counts, emitting only the nonzero rows."""
    counts = np.zeros_like(model.value)
    for batch in filter(len, batches):
        symbols, lengths = _unpack(batch["symbols"])
        n_chunks = -(-lengths // piece_tokens)
        chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * piece_tokens
        lengths = np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, piece_tokens)
        for chunk_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
            add_expected_counts(counts, model.value, symbols, lengths[chunk_slice])
            symbols = symbols[lengths[chunk_slice].sum() :]
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    names = ["row", *(f"s{state}" for state in range(counts.shape[1]))]
    yield pa.record_batch(
        [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T)], names
    )


def _train(
    sequences: DataFrame, vocabulary: _Vocabulary, settings: HmmSettings
) -> np.ndarray:
    sc = sequences.sparkSession.sparkContext
    # Each task emits a model-sized table, so its input should be much larger to amortize the cost.
    n_tasks = max(sc.defaultParallelism, vocabulary.tokens // _TOKENS_PER_TASK + 1)
    state_columns = [f"s{state}" for state in range(settings.states)]
    schema = ", ".join(["row bigint", *(f"{state} double" for state in state_columns)])

    model = initialize_model(vocabulary.smoothed_counts, settings.states, settings.seed)
    for _ in range(settings.iterations):
        broadcast_model = sc.broadcast(model)
        sums = (
            sequences.coalesce(n_tasks)
            .mapInArrow(
                partial(_expected_counts, broadcast_model, settings.piece_tokens),
                schema,
            )
            .groupBy("row")
            .sum(*state_columns)
            .toArrow()
        )
        broadcast_model.unpersist()
        counts = np.zeros_like(model)
        counts[sums["row"].to_numpy()] = np.column_stack(
            [c.to_numpy() for c in sums.columns[1:]]
        )
        model = reestimate(counts, vocabulary.pseudo_counts)
    return model


def _score_symbols(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each sequence's log10 likelihood and unigram statistics for its frequent tokens."""
    model, counts = shared.value
    log_counts = np.append(np.log10(counts + _PSEUDO_COUNT), 0)
    is_known = np.append(counts > 0, False)
    for batch in filter(len, batches):
        symbols, lengths = _unpack(batch["symbols"])
        starts = np.cumsum(lengths) - lengths
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("row", "doc_id", "held_out")},
                "n_tokens": lengths,
                "n_known": np.add.reduceat(is_known[symbols], starts, dtype=np.int64),
                "log_counts": np.add.reduceat(log_counts[symbols], starts),
                "likelihood": log10_likelihoods(model, symbols, lengths),
            }
        )


def _score_rare_tokens(encoded: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Aggregate rare-token statistics per document.

    The join has no hot keys because frequent tokens are encoded as symbols.
    """
    return (
        encoded.filter("rare != ''")
        .select("row", explode(split("rare", " ")).alias("token"))
        .join(rare_counts, "token", "left")
        .groupBy("row")
        .agg(
            expr("count(*) AS n_rare"),
            expr("count(count) AS n_known_rare"),
            expr(
                f"sum(log10(coalesce(count, 0) + {_PSEUDO_COUNT}D)) AS rare_log_counts"
            ),
        )
    )


def score_with_hmm(
    documents: DataFrame, held_out: Column, settings: HmmSettings = HmmSettings()
) -> DataFrame:
    """Train on the documents (`doc_id`, `text`) that aren't `held_out`, then score every document.

    `score` is the model's log10 probability of the whole text, and `perplexity` is its per-token
    perplexity. `base_score` is the log10 probability under a unigram model with add-0.5 smoothing
    (including the unknown token), which is equivalent to a single-state HMM. The other columns are
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`.

    Null text is treated as empty and has only the end token. A null `held_out` is treated as false.
    Rows with a null or duplicate `doc_id` are each counted and scored separately. With no training
    data, all tokens are unknown and scores stay finite. Other input columns are ignored, and empty
    input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce_empty("text").alias("text"),
    )
    vocabulary = _build_vocabulary(
        texts.filter("NOT held_out").select("text"), settings
    )
    encoded = spool(
        texts.mapInArrow(
            partial(_encode, sc.broadcast(vocabulary.symbols)),
            "doc_id bigint, held_out boolean, symbols binary, rare string",
        ).withColumn("row", monotonically_increasing_id()),
        compression="zstd",
    )
    model = _train(
        encoded.filter("NOT held_out").select("symbols"), vocabulary, settings
    )

    scored = encoded.drop("rare").mapInArrow(
        partial(_score_symbols, sc.broadcast((model, vocabulary.symbol_counts))),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
        "log_counts double, likelihood double",
    )
    log_total = log10(vocabulary.tokens + _PSEUDO_COUNT * (vocabulary.distinct + 1))
    log_rare_total = log10(vocabulary.smoothed_counts[-1])
    return (
        scored.join(_score_rare_tokens(encoded, vocabulary.rare), "row", "left")
        .fillna(0, ["n_rare", "n_known_rare", "rare_log_counts"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known + n_known_rare AS n_known",
            f"{vocabulary.tokens}L AS train_tokens",
            f"log_counts + rare_log_counts - n_tokens * {log_total!r}D AS base_score",
            f"likelihood + rare_log_counts - n_rare * {log_rare_total!r}D AS score",
        )
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )
