import random

import pytest

from studytrail.llm import line_dedup, queries, set_join
from studytrail.llm.corpus import read_corpus_table
from studytrail.llm.line_dedup import dedupe_lines
from tests.llm.support import (
    documents,
    edge_case_documents,
    plain_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted


def brute_force_line_dedup(rows, threshold):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, words in enumerate(map(frozenset, map(plain_words, lines))):
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if words and any(
                overlap / (total - overlap) >= threshold for overlap, total in overlaps
            ):
                removed.append(line_no)
            seen.add(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed), removed


def near_duplicate_line_documents() -> list[tuple]:
    """Generate documents by mutating a few base lines, so many pairs fall near any threshold."""
    rng = random.Random(10)
    base_lines = [
        random_text(size, size, 30 * size).split()
        for size in (1, 3, 5, 9, 10, 20, 45, 165, 400)
    ]

    def generate_near_duplicate():
        base_words = rng.choice(base_lines)
        sampled_words = rng.sample(
            base_words, len(base_words) - rng.randrange(len(base_words) // 5 + 2)
        )
        added_text = random_text(
            rng.random(), rng.randrange(len(base_words) // 6 + 2), 90
        )
        return " ".join(sampled_words + added_text.split())

    return [
        (n, "\n".join(generate_near_duplicate() for _ in range(6)))
        for n in rng.sample(range(-50, 900), 90)
    ]


def test_removed_lines_match_brute_force(spark):
    rows = near_duplicate_line_documents()
    assert_same_rows(
        dedupe_lines(documents(spark, rows)).collect(),
        brute_force_line_dedup(rows, 0.8),
    )


def test_skewed_tokens_and_failed_initial_probes_preserve_recall(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FIRST_TRIES", 1)
    rows = near_duplicate_line_documents()
    result_df = dedupe_lines(documents(spark, rows), threshold=0.7, lines_per_cell=4)
    assert_same_rows(result_df.collect(), brute_force_line_dedup(rows, 0.7))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_word_pair_and_triple_join_keys_preserve_recall(spark, monkeypatch, threshold):
    extend_keys = set_join._lengthened
    key_lengths = set()

    def extend_keys_spy(postings, length):
        key_lengths.add(length + 1)
        return extend_keys(postings, length)

    monkeypatch.setattr(set_join, "_lengthened", extend_keys_spy)
    monkeypatch.setattr(set_join, "_LENGTHENING_COST", 1)
    rows = [(n, random_text(n, 1 + n % 12, 16) + "!" * (n % 7)) for n in range(900)]
    result_df = dedupe_lines(documents(spark, rows), threshold, lines_per_cell=3)
    assert_same_rows(result_df.collect(), brute_force_line_dedup(rows, threshold))
    assert key_lengths == {2, 3}


def test_threshold_boundary_chained_matches_and_edge_cases(spark):
    rows = [
        (2, "a b c d e f\n\n---\na b c\n---\nD, C; B A A!\n"),
        (1, "a b c d\r\na b c d e"),
        (None, "own line\na b c"),
        (3, "\n".join(["again"] * 50_000)),
    ]
    result_df = dedupe_lines(
        with_clashing_columns(documents(spark, rows + edge_case_documents()))
    )
    assert_same_rows(
        collect_sorted(result_df, "doc_id", "text", "n_removed"),
        [
            (1, "a b c d\r", 1),
            (2, "\n---\na b c\n---\n", 2),
            (3, "again", 49_999),
            (None, "own line", 1),
            *((*row, 0) for row in edge_case_documents()),
        ],
    )


def test_empty_input_and_invalid_threshold(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        dedupe_lines(documents(spark, []), threshold=0)


def test_sample_documents_match_brute_force(spark, sample_dirs):
    docs = read_corpus_table(spark, sample_dirs["sf0.001"], "documents")
    actual = queries.deduplicated_lines(spark, sample_dirs["sf0.001"]).collect()
    assert_same_rows(
        actual, brute_force_line_dedup(collect_sorted(docs, "doc_id", "text"), 0.8)
    )
