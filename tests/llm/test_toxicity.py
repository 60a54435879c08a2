import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from studytrail.llm import queries
from studytrail.llm.corpus import read_corpus_table
from studytrail.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from studytrail.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def paired_examples(count: int) -> list[tuple]:
    """Generate texts with one placeholder insult and one group, labeled toxic only if they match.

    Each word is equally likely in toxic and clean texts, so only the interaction is predictive.
    """
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    return [
        (
            n,
            f"{random_text(n, 12, 80)} Insult{insult}, group{group}!",
            int(insult == group),
        )
        for n, (insult, group) in enumerate(pairs)
    ]


def test_factorization_machine_scores_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(0, 0.5, (6, 3)))
    examples = [[0, 2, 5], [], [4], [1, 2, 3, 4]]
    log_odds = [
        model.bias
        + model.weights[features].sum()
        + sum(model.factors[a] @ model.factors[b] for a, b in combinations(features, 2))
        for features in examples
    ]
    row_indices = np.repeat(range(4), list(map(len, examples)))
    actual = model.probabilities(row_indices, np.array(sum(examples, [])), 4)
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))


def test_fit_peak_memory_is_below_half_the_input_size():
    num_examples = 40_000
    features_per_example = 200
    num_features = 1000
    features = (
        np.arange(num_examples * features_per_example, dtype=np.int32) % num_features
    )
    sizes = np.full(num_examples, features_per_example)
    labels = np.arange(num_examples) % 2
    tracemalloc.start()
    try:
        fit_factorization_machine(
            features, sizes, labels, np.ones(num_features), TrainingConfig(steps=3)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < features.nbytes / 2


def test_learns_interactions_that_linear_model_misses(spark):
    examples = paired_examples(900)
    docs = documents(spark, [example[:2] for example in examples])
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, toxic) for n, _, toxic in examples[:700]]
    )

    def held_out_accuracy(rank):
        model = fit_toxicity(
            docs, labels, max_examples=600, training=TrainingConfig(rank=rank)
        )
        scored = score_toxicity(docs.filter("doc_id >= 700"), model).collect()
        return np.mean([row.predicted == examples[row.doc_id][2] for row in scored])

    assert held_out_accuracy(rank=8) >= 0.97
    assert held_out_accuracy(rank=0) <= 0.65


def test_learns_interaction_between_rare_words(spark):
    # Synthetic texts. Each placeholder is rarer than 400 other words and is not predictive on its
    # own, since half of the texts are toxic with or without it.
    def make_example(n):
        insult, group = n // 10 % 2, n // 20 % 2
        if n % 10 == 0:
            return (
                n,
                f"{random_text(n, 60, 400)} insult{insult} group{group}",
                int(insult == group),
            )
        return n, random_text(n, 60, 400) + " slur" * insult, insult

    examples = [make_example(n) for n in range(4000)]
    docs = documents(spark, [example[:2] for example in examples])
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, toxic) for n, _, toxic in examples[:3000]]
    )
    held_out = docs.filter("doc_id >= 3000 AND doc_id % 10 = 0")
    scored = score_toxicity(held_out, fit_toxicity(docs, labels)).collect()
    assert np.mean([row.predicted == examples[row.doc_id][2] for row in scored]) >= 0.97


def test_edge_case_documents_are_scored_on_full_text(spark):
    # "slur" is a placeholder for a toxic word.
    training_rows = [
        (n, random_text(n, 40) + " slur" * (n % 5 == 0)) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    rows = [*training_rows, *edge_case_documents(), (8000, "calm " * 300_000 + "SLUR.")]
    docs = with_clashing_columns(documents(spark, rows))
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))

    scored = (
        score_toxicity(docs, model).select("doc_id", "score", "predicted").collect()
    )
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scores[9001] == scores[9002] == scores[9003]
    assert {row.doc_id for row in scored if row.predicted} == {*range(0, 300, 5), 8000}

    non_toxic_docs = drop_toxic(docs, model)
    assert (
        non_toxic_docs.columns == docs.columns
        and non_toxic_docs.count() == len(rows) - 61
    )


def test_handles_empty_training_set(spark):
    empty_docs = documents(spark, [])
    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    model = fit_toxicity(empty_docs, empty_labels)
    assert score_toxicity(empty_docs, model).collect() == []
    scored = score_toxicity(documents(spark, [(1, "a b")]), model)
    assert scored.first().score == pytest.approx(0.25)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dirs):
    scores = queries.toxicity_scores(spark, sample_dirs["sf0.1"])
    labels = read_corpus_table(spark, sample_dirs["sf0.1"], "labels")
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) <= 0.01
