import hashlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from studytrail.llm import queries
from studytrail.llm.exact_dedup import (
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from studytrail.llm.quotient_filter import CountingQuotientFilter
from tests.llm.support import (
    documents,
    edge_case_documents,
    sql_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted


def build_quotient_filter(values, bits):
    return CountingQuotientFilter.of(
        np.array(values, np.int64), np.ones(len(values), int), bits
    )


@given(st.data(), st.sampled_from([0, 1, 4, 9, 42, 63]))
def test_filter_merge_is_lossless(data, bits):
    partitions = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1)), min_size=1, max_size=4)
    )
    deserialized = [
        CountingQuotientFilter.from_bytes(build_quotient_filter(p, bits).to_bytes())
        for p in partitions
    ]
    entries = CountingQuotientFilter.merge(deserialized).entries()
    assert list(zip(*entries)) == sorted(Counter(sum(partitions, [])).items())


def test_slot_layout_shifts_runs_and_stores_counters_after_remainders():
    quotient_filter = build_quotient_filter(
        [0o15, 0o12, 0o12, 0o12, 0o27, 0o61], bits=6
    )
    assert quotient_filter.slots.tolist() == [0, 2, 3, 5, 7, 0, 1, 0]
    assert np.flatnonzero(quotient_filter.occupied).tolist() == [1, 2, 6]
    assert np.flatnonzero(quotient_filter.ends_run).tolist() == [3, 4, 6]
    assert np.flatnonzero(quotient_filter.is_counter).tolist() == [2]


def test_returns_only_duplicate_fingerprints(spark):
    values = [*range(0, 2**40, 2**32), *[77] * 300, 2**32]
    df = make_df(spark, "fingerprint bigint", zip(values)).repartition(4)
    assert collect_sorted(find_duplicate_fingerprints(df, 40)) == [
        (77, 300),
        (2**32, 2),
    ]


def assert_matches_group_by(spark, **settings):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(400)]
    rows += [(500, "Hot"), (501, "hot "), (None, "hot"), *edge_case_documents()]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, rows)), **settings
    )
    assert_same_rows(result_df.collect(), expected)


def test_duplicate_groups_match_brute_force(spark):
    assert_matches_group_by(spark)


def test_fingerprint_collisions_are_resolved_by_content(spark, nothing_broadcast):
    assert_matches_group_by(spark, fingerprint_bits=7)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_equivalent_sql(spark, sample_dirs):
    actual = queries.identical_documents(spark, sample_dirs["sf0.01"]).collect()
    assert_same_rows(
        actual, sql_rows(queries.identical_documents, sample_dirs["sf0.01"])
    )
