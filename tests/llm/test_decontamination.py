import math
import random

from studytrail.llm import decontamination, queries
from studytrail.llm.decontamination import OverlapRule, find_contamination
from tests.llm.support import (
    documents,
    edge_case_documents,
    plain_words,
    random_text,
    sql_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_window_matches(rows, items, rule):
    windows = [
        (item_id, words[start : start + rule.window_words])
        for item_id, text in items
        if (words := plain_words(text))
        for start in range(max(1, len(words) - rule.window_words + 1))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = plain_words(text), set(), set()
        for item_id, window in (
            entry for entry in windows if set(entry[1]) & set(words)
        ):
            width = min(rule.shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                doc_window = words[start : start + len(window)]
                n_matches = sum(
                    doc_window[o : o + width] == window[o : o + width] for o in offsets
                )
                if n_matches >= math.ceil(rule.containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        contaminated = bool(hit_positions) and rule.words_per_hit * len(
            hit_positions
        ) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), contaminated


def assert_matches_brute_force(spark, rule):
    rng = random.Random(4)

    def generate_text(word_limit):
        return " ".join(rng.choices(["a", "B,", "é"], k=rng.randrange(word_limit)))

    items = [(n, generate_text(14) + " a b é a") for n in range(25)]
    items += [(30, "Solo"), (31, "two words"), (None, "no id here")]
    items += [(32, None), (33, "?!"), items[0]]
    rows = [(n, generate_text(60)) for n in range(120)] + edge_case_documents()
    rows += [
        (200, "x solo"),
        (201, "two"),
        (202, "words: two-words"),
        (None, "no id here"),
    ] * 2
    docs = documents(spark, rows)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    result_df = find_contamination(
        with_clashing_columns(docs), with_clashing_columns(benchmark), rule
    )
    assert_same_rows(
        result_df.drop("spans", "doc").collect(),
        brute_force_window_matches(rows, items, rule),
    )


def test_exact_window_overlap_matches_brute_force(spark):
    assert_matches_brute_force(spark, OverlapRule(window_words=7))


def test_partial_containment_without_broadcasts(spark, nothing_broadcast, monkeypatch):
    monkeypatch.setattr(decontamination, "PROBES_PER_LANE", 40)
    assert_matches_brute_force(
        spark, OverlapRule(window_words=11, shingle_words=2, containment=0.75)
    )


def test_spans_and_five_percent_contamination_threshold(spark):
    item_words = [f"q{n}" for n in range(20)]
    rows = [
        (1, " ".join([random_text(1, 247), *item_words[:13]])),
        (2, " ".join([random_text(2, 248), *item_words[:13]])),
        (3, " ".join(item_words[:12])),
        (4, " ".join([*item_words[2:17], "gap", *item_words[7:], *item_words[:13]])),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, [(5, " ".join(item_words))]),
    )
    assert collect_sorted(result_df, "doc_id", "n_hit", "spans", "contaminated") == [
        (1, 13, [(247, 260)], True),
        (2, 13, [(248, 261)], False),
        (3, 0, [], False),
        (4, 41, [(0, 15), (16, 42)], True),
    ]


def test_empty_tables(spark):
    one_row, no_rows = [(1, "a b")], []
    assert (
        find_contamination(
            documents(spark, no_rows), make_df(spark, ITEMS_SCHEMA, one_row)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, one_row), make_df(spark, ITEMS_SCHEMA, no_rows)
    )
    assert collect_sorted(result_df.drop("doc")) == [(1, 2, 0, [], [], False)]


def test_query_matches_equivalent_sql(spark, sample_dirs):
    actual = queries.benchmark_overlap(spark, sample_dirs["sf0.001"]).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(
        actual, sql_rows(queries.benchmark_overlap, sample_dirs["sf0.001"])
    )
