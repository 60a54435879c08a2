"""Edge-case tests for identity resolution. All names are synthetic."""

import random
from functools import cache

from studytrail.operators import identity, linkage
from tests.support import collect_sorted, sessions


def test_canonical_id_ignores_nulls_and_breaks_ties_by_smallest_id(spark):
    sessions_df = sessions(
        spark,
        *(
            {"student_id": student_id}
            for student_id in ("P00002", "P00001", None, None)
        ),
    )
    ids_df = identity.resolve_canonical_ids(
        identity.count_identity_variants(sessions_df)
    )
    assert collect_sorted(ids_df, "student_id", "votes", "rewritten", "filled") == [
        ("P00001", 1, 1, 2)
    ]


def test_canonical_name_prefers_kanji_over_more_frequent_spellings(spark):
    sessions_df = sessions(
        spark, *({"student_name": name} for name in [*["がくせい"] * 5, None, "学生"])
    )
    names_df = identity.resolve_canonical_names(
        identity.count_identity_variants(sessions_df)
    )
    assert collect_sorted(names_df, "student_name", "votes", "kanji_overruled") == [
        ("学生", 1, True)
    ]


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_edit_distance_is_measured_in_code_points(spark):
    rng, rows, expected = random.Random(2), [], []
    for index in range(3000):
        main_name, variant = (
            "".join(rng.choices("aAéあい𠮷𠮸", k=rng.randint(1, 5))) for _ in range(2)
        )
        student_id = f"{index:06}"
        rows += [
            {"student_id": student_id, "student_name": name}
            for name in (main_name, main_name, variant)
        ]
        if edits(main_name, variant) in (1, 2):
            expected.append(
                (student_id, variant, main_name, edits(main_name, variant), 1, 2)
            )
    assert (
        collect_sorted(linkage.find_mistyped_name_candidates(sessions(spark, *rows)))
        == expected
    )
