import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from studytrail.llm.mixing import assign_cyclic_weights, plan_mixture
from tests.llm.support import (
    documents,
    edge_case_documents,
    whitespace_tokenize,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order(spark):
    docs = documents(
        spark, [(1, "", source) for source in ["é", None, "b", "B", "", "b"]]
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    assert collect_sorted(weights) == [("", 1), ("B", 2), ("b", 3), ("é", 1), (None, 2)]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 120,
        "big": 600,
        None: 250,
        "unweighted": 20,
        "blank": 0,
    }
    rows = [
        (n, "w " * (size // 10), source)
        for source, size in sizes.items()
        for n in range(10)
    ]
    weights = [
        ("tiny", 3),
        ("small", 2),
        ("big", 1),
        ("big", 1),
        (None, 1),
        ("blank", 1),
        ("x", 9),
    ]
    allocations = (
        plan_mixture(documents(spark, rows), make_df(spark, WEIGHTS_SCHEMA, weights))
        .shares()
        .collect()
    )
    # "small" exceeds its cap only after the excess from "tiny" and "blank" is redistributed.
    assert {row.source: row.target for row in allocations} == pytest.approx(
        {
            "tiny": 30,
            "small": 360,
            "big": 610 * 2 / 3,
            None: 610 / 3,
            "unweighted": 0,
            "blank": 0,
        }
    )
    assert {row.source: row.source_size for row in allocations} == sizes
    assert {row.copies for row in allocations if row.source in ("tiny", "small")} == {3}
    assert {
        row.copies for row in allocations if row.source in ("unweighted", "blank")
    } == {0}


def test_threshold_sampling_matches_full_sort_and_is_monotonic_in_budget(
    spark, nothing_broadcast
):
    rows = [
        (n, "w " * (1 + n % 13), "hot" if n % 2 else f"s{n % 6}") for n in range(24_000)
    ]
    docs = documents(spark, rows)
    mixture = plan_mixture(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), budgets=(0.1, 0.5, 1)
    )
    sampling_keys = dict(mixture.sized.select("doc_id", "draw").collect())

    groups = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in sorted(
        mixture.shares().collect(), key=lambda r: (sampling_keys[r.doc_id], r.budget)
    ):
        groups[row.source, row.target].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    assert len(groups) == 12 and all(
        copies == sorted(copies) for copies in copies_by_doc.values()
    )
    for (_, target), group in groups.items():
        cumulative_sizes = list(accumulate((row.size for row in group * 3), initial=0))
        n_selected = min(
            range(len(cumulative_sizes)),
            key=lambda n: abs(cumulative_sizes[n] - target),
        )
        expected = [len(range(n, n_selected, len(group))) for n in range(len(group))]
        assert [row.copies for row in group] == expected


def test_take_replicates_full_rows_without_udfs_or_sorting(spark):
    rows = [(n, f"a b {n}", "few") for n in range(5)] + [
        (*row, None) for row in edge_case_documents()
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mixture = plan_mixture(docs, assign_cyclic_weights(docs, (1,)))
    allocations = mixture.shares().collect()
    mixed_df = mixture.take(docs.repartition(2))
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, len(whitespace_tokenize(text))) for doc_id, text, _ in rows
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert Counter(collect_sorted(mixed_df, "doc_id", "epoch")) == Counter(
        (row.doc_id, epoch + 1) for row in allocations for epoch in range(row.copies)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Sort", mixed_df._jdf.queryExecution().simpleString()
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        plan_mixture(docs, assign_cyclic_weights(docs, (1, 2))).shares().collect() == []
    )
