from collections import Counter
from itertools import pairwise, product
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from studytrail.llm import hmm, queries
from studytrail.llm.language_model import HmmSettings, score_with_hmm
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    whitespace_tokenize,
    with_clashing_columns,
)

SEQUENCES = [[0, 3], [2, 2, 1, 0, 3], [1], [3, 0, 0, 2]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))


def random_model(n_states=3, n_symbols=4):
    counts = np.random.default_rng(0).exponential(
        10, (1 + n_states + n_symbols, n_states)
    )
    return hmm.reestimate(counts, np.ones(n_symbols))


def enumerate_state_paths(model, sequence):
    """Yield the model parameter indices and joint probability of each state path."""
    n_states = model.shape[1]
    for path in product(range(n_states), repeat=len(sequence)):
        indices = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
        indices += [
            (1 + n_states + symbol, state) for symbol, state in zip(sequence, path)
        ]
        yield indices, np.prod([model[index] for index in indices])


def test_forward_backward_matches_brute_force():
    model, likelihoods = random_model(), []
    expected = np.zeros_like(model)
    actual = np.zeros_like(model)
    for sequence in SEQUENCES:
        likelihoods.append(
            sum(
                probability for _, probability in enumerate_state_paths(model, sequence)
            )
        )
        for indices, probability in enumerate_state_paths(model, sequence):
            for index in indices:
                expected[index] += probability / likelihoods[-1]
    hmm.add_expected_counts(actual, model, *FLAT_SEQUENCES)
    assert hmm.log10_likelihoods(model, *FLAT_SEQUENCES) == pytest.approx(
        np.log10(likelihoods)
    )
    assert actual == pytest.approx(expected)


def test_single_state_hmm_and_baseline_match_smoothed_unigram_model(spark):
    rows = [
        (n, random_text(n, 30, 20).upper() + "\n" + random_text(n, 10))
        for n in range(150)
    ]
    rows += edge_case_documents()
    tokenized_docs = [
        (doc_id, whitespace_tokenize(text) + [None]) for doc_id, text in rows
    ]
    counts = Counter(
        t for doc_id, tokens in tokenized_docs if (doc_id or 0) % 3 != 1 for t in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id or 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            *[sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)]
            * 2,
        )
        for doc_id, tokens in tokenized_docs
    ]

    docs = with_clashing_columns(documents(spark, rows))
    scores = score_with_hmm(
        docs, col("doc_id") % 3 == 1, HmmSettings(states=1, iterations=1)
    )
    actual = scores.drop("held_out", "perplexity").fillna(0, ["doc_id"]).collect()
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )


def test_training_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n, random_text(n, 700, 10 + 30 * (n % 2))) for n in range(30)]
    )
    single_partition_df, multi_partition_df = (
        score_with_hmm(df, lit(False), HmmSettings(states=3, iterations=2)).orderBy(
            "doc_id"
        )
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert [row.score for row in single_partition_df.collect()] == pytest.approx(
        [r.score for r in multi_partition_df.collect()]
    )


def test_empty_training_set(spark):
    settings = HmmSettings(iterations=1)
    assert score_with_hmm(documents(spark, []), lit(False), settings).collect() == []
    row = score_with_hmm(documents(spark, [(1, "a b")]), lit(True), settings).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and isfinite(row.score)


def test_hmm_outperforms_baseline_on_held_out_sample_documents(spark, sample_dirs):
    held_out_rows = (
        queries.language_model_scores(spark, sample_dirs["sf0.01"])
        .filter("held_out")
        .collect()
    )
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.2
