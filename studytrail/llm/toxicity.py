"""Toxicity scoring with a factorization machine over hashed bag-of-words features.

A linear model can't express that an insult and the name of a group are harmless separately but
hateful together. A factorization machine learns these pairwise interactions as well as per-word
weights.

Each word is hashed to a term: an index into a fixed-size table of weights and factors. Spark counts
terms across all labelled documents to set their regularization penalties. The model is then fitted
on a bounded sample of those documents and applied to the corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, xxhash64

from studytrail.llm.batches import is_run_start
from studytrail.llm.corpus import to_utf8_bytes
from studytrail.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from studytrail.llm.words import tokenize_in_chunks
from studytrail.operators.joins import broadcast_if_fits
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.5

_TERM_BITS = 20

# Critical value at p = 0.001 for the G-test of independence between a term and the label.
_SIGNIFICANCE_THRESHOLD = 10.8

# Sentinel term added to every document, so its counts are the totals.
_ALL_DOCUMENTS_TERM = -1

# Big-endian, so that packed term lists sort in the same order as unpacked ones.
_PACKED_TERM = np.dtype(">i4")

# Collect the sample in this many partitions, since each is copied several times in transfer.
_SAMPLE_PARTS = 32


def _distinct_terms(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice of `texts` and its distinct (row, term) pairs as two arrays."""
    for chunk, words in tokenize_in_chunks(texts.to_pylist()):
        terms = (words.hashes() >> (64 - _TERM_BITS)).view(np.int64)
        pairs = (
            np.repeat(np.arange(len(words.counts)) << _TERM_BITS, words.counts) | terms
        )
        pairs.sort()
        pairs = pairs.compress(is_run_start(pairs))
        yield chunk, pairs >> _TERM_BITS, pairs & ((1 << _TERM_BITS) - 1)


def _pack_terms(texts: pa.Array) -> pa.Array:
    packed = []
    for chunk, rows, terms in _distinct_terms(texts):
        offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
        terms = terms.astype(_PACKED_TERM)
        packed += [terms[start:stop].tobytes() for start, stop in pairwise(offsets)]
    return pa.array(packed, pa.binary())


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one feature per hashed term."""

    machine: FactorizationMachine

    def score(self, text: str = "text") -> Column:
        """Return the probability that a text is toxic. Null or wordless text uses only the bias."""
        # Broadcast only the arrays, since executors would have to import a broadcast class.
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            vars(self.machine)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            model = FactorizationMachine(**broadcast_params.value)
            scores = [
                model.probabilities(rows, terms, chunk.stop - chunk.start)
                for chunk, rows, terms in _distinct_terms(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(score_texts, "double").asNondeterministic()(
            to_utf8_bytes(text)
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency per batch, overall and among toxic documents."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        keys = [
            terms * 2 + labels[chunk][rows]
            for chunk, rows, terms in _distinct_terms(batch["text"])
        ]
        keys = np.sort(np.concatenate([_ALL_DOCUMENTS_TERM * 2 + labels, *keys]))
        starts = np.flatnonzero(is_run_start(keys >> 1))
        yield pa.record_batch(
            {
                "term": keys[starts] >> 1,
                "documents": np.diff(starts, append=len(keys)),
                "toxic": np.add.reduceat(keys & 1, starts),
            }
        )


def _log_loss(n_toxic: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    """Return a group's total log loss when its toxic rate is predicted for every document."""
    total, positive, negative = (
        count * np.log(np.maximum(count, 1))
        for count in (n_docs, n_toxic, n_docs - n_toxic)
    )
    return total - positive - negative


def _term_penalty_weights(labelled: DataFrame) -> np.ndarray:
    """Return per-term penalty weights: near 0 if the G-test is significant, otherwise near 1."""
    counts = (
        labelled.mapInArrow(_count_terms, "term bigint, documents bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    totals = counts.filter(pc.equal(counts["term"], _ALL_DOCUMENTS_TERM))
    total_toxic, total_docs = (
        totals[name].to_numpy().sum() for name in ("toxic", "documents")
    )
    penalties = np.ones((1 << _TERM_BITS) + 1)
    for batch in counts.to_batches():
        terms, n_docs, n_toxic = (column.to_numpy() for column in batch.columns)
        g_statistic = 2 * (
            _log_loss(total_toxic, total_docs)
            - _log_loss(n_toxic, n_docs)
            - _log_loss(total_toxic - n_toxic, total_docs - n_docs)
        )
        penalties[terms] = 0.5 + 0.5 * np.tanh(
            0.5 * (_SIGNIFICANCE_THRESHOLD - g_statistic)
        )
    return penalties[:_ALL_DOCUMENTS_TERM]


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the concatenated terms, example sizes and labels, ordered by sampling hash `lot`."""
    ordered = sample.repartitionByRange(_SAMPLE_PARTS, "lot").sortWithinPartitions(
        "lot", "has"
    )
    packed, sizes, labels = bytearray(), [], []
    for example in ordered.toLocalIterator():
        packed += example.has
        sizes.append(len(example.has) // _PACKED_TERM.itemsize)
        labels.append(example.toxic)
    return (
        np.frombuffer(packed, _PACKED_TERM),
        np.array(sizes, int),
        np.array(labels, int),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents (`doc_id`, `text`) that have a row in `labels` (`doc_id`, `toxic`).

    Training uses a seeded sample of at most `max_examples` untruncated documents. Labels with a
    null id or value are ignored, and conflicting labels for an id resolve to toxic. Duplicate
    documents are counted each time. Other columns are ignored. With no labelled documents, the
    model scores every text 0.25.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bigint(bool_or(boolean(toxic))) AS toxic"))
    )
    labelled = documents.select("doc_id", to_utf8_bytes("text")).join(
        broadcast_if_fits(doc_labels), "doc_id"
    )
    sort_key = xxhash64("doc_id", lit(training.seed))
    sample_ids = (
        labelled.select("doc_id", "toxic")
        .orderBy(sort_key)
        .limit(max_examples)
        .distinct()
    )
    terms = arrow_udf(_pack_terms, "binary")("text")
    sample = (
        documents.select("doc_id", to_utf8_bytes("text"))
        .join(broadcast(sample_ids), "doc_id")
        .select(sort_key.alias("lot"), "toxic", terms.alias("has"))
        .orderBy("lot", "has")
        .limit(max_examples)
    )
    penalties = _term_penalty_weights(labelled)
    return ToxicityModel(
        fit_factorization_machine(*_collect_examples(sample), penalties, training)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, else 0).

    Each row is scored independently on its full `text`, so null or duplicate ids have no effect.
    """
    scored = documents.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below 0.5, with all columns unchanged."""
    return documents.filter(model.score() < THRESHOLD)
