import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest
import xxhash

from studytrail.llm import queries, simhash
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    whitespace_tokenize,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def reference_simhash(text) -> int:
    words = whitespace_tokenize(text)
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def brute_force_components(fingerprints, radius) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


@pytest.mark.parametrize(
    ("radius", "per_cell"), [(4, 30_000), (3, 10**6), (2, 500), (0, 10)]
)
def test_ball_hashing_components_match_brute_force(spark, radius, per_cell):
    rng, fingerprints = random.Random(radius), set()
    clusters = [(rng.getrandbits(64), size) for size in (5, 9, 150)]
    for centre, size in [(0, 8), (2**64 - 1, 8), *clusters]:
        bit_flips = [rng.sample(range(64), rng.randrange(7)) for _ in range(size)]
        fingerprints.update(
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        )

    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    half_radius = (radius + 1) // 2
    variants_df = simhash._partition_variants(fingerprints_df, half_radius, per_cell)
    cell_sizes = Counter()
    for row in variants_df.collect():
        cell_sizes[row.depth, row.cell] += sum(
            comb(64 - row.depth, n) for n in range(row.spare + 1)
        )
    assert max(cell_sizes.values()) <= per_cell
    assert cell_sizes.total() == len(fingerprints) * sum(
        comb(64, n) for n in range(half_radius + 1)
    )

    edges = simhash._build_edges(variants_df, radius).collect()
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, radius
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path, nothing_broadcast):
    words = random_text(0, 700).split()
    rows = [(500 - n, " ".join(words[n : n + 500])) for n in range(0, 200, 4)]
    rows += [(n, "One  two\tTHREE" if n % 2 else "one two three") for n in range(40)]
    rows += [(41, "a b c d e"), (42, "a a a a a a b"), *edge_case_documents()]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        [fingerprint for _, fingerprint in fingerprints], 4
    )
    assert max(map(len, components.values())) > 5
    expected = []
    for doc_id, fingerprint in fingerprints:
        group = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        min_doc_id = min(set(group) - {None}, default=None)
        expected.append((doc_id, f"{fingerprint:016x}", min_doc_id, len(group)))
    assert_same_rows(
        queries.simhash_components(spark, str(tmp_path)).collect(), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
