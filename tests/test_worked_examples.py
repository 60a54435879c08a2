"""Small synthetic cases with hand-computed results, covering ties, nulls and boundary values.

2 February 2026 is a Monday. The default session is 5 of 10 correct in algebra by P00001 学生 甲
on 9 February at 09:00. Daily rows with a null name are used to set the school average.
"""

from datetime import date, datetime

import pytest

from studytrail.queries import catalogue
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_session_rows


def feb_date(day: int) -> date:
    return date(2026, 2, day)


def with_date(day: int, **overrides) -> dict:
    return {"date_raw": f"2026/2/{day}", **overrides}


def with_student(
    name: str | None, student_id: str | None = "P00001", **overrides
) -> dict:
    return {"student_name": name, "student_id": student_id, **overrides}


def sessions(*overrides: dict) -> dict:
    return {"practice_sessions": make_session_rows(*overrides)}


def daily(*rows: tuple) -> dict:
    """Build daily_records input from (name, day in February, field, correct, questions) tuples."""
    records = [
        ("P00001", name, feb_date(day), field, q, c) for name, day, field, c, q in rows
    ]
    return {"daily_records": records}


REPORT_PERIODS_CONFIG = {
    "report_periods": [
        ("week0", "0", feb_date(2), feb_date(6)),
        ("week1", "1", feb_date(9), feb_date(13)),
    ]
}

CASES = {
    # A gap of exactly -10 is weak, x wins the tie with y, and 0 questions is not a follow-up.
    "advice_follow_up": (
        daily(
            *[(name, 2, "x", 4, 10) for name in "甲乙丙"],
            *[(None, 2, "x", 8, 10), ("甲", 2, "y", 4, 10), (None, 2, "y", 6, 10)],
            *[("甲", 9, "x", 6, 10), ("乙", 15, "x", 4, 10), ("丙", 9, "x", 0, 0)],
        ),
        [(feb_date(2), "x", 3, 2, 1, 20), (feb_date(9), "x", 2, 0, 0, 0)],
    ),
    "approx_heavy_accounts": (
        sessions(
            *[with_student("甲", "A")] * 992,
            *[with_student("甲", "B")] * 5,
            *[with_student("甲", "C")] * 3,
            with_student("甲", None),
        ),
        [("week1", "A", 992, 1000), ("week1", "B", 5, 1000)],
    ),
    # The tie in folder 1 resolves to A. Folder 2 has a null ID and does not interrupt A's run.
    "canonical_id_history": (
        sessions(
            *[
                with_student("甲", i, period_folder=p)
                for p, i in zip("112345", [*"BA", None, *"ABA"])
            ]
        ),
        [
            ("甲", 1, "A", "1", "3", 2, False),
            ("甲", 2, "B", "4", "4", 1, False),
            ("甲", 3, "A", "5", "5", 1, True),
        ],
    ),
    "cleaning_audit": (
        sessions(
            {},
            {"questions": "10.0"},
            {"time_raw": "10:00"},
            with_student(" 乙"),
            with_date(30),
        )
        | {"excluded_students": [("乙", None)]},
        [
            ("week1", 1, "loaded", 5, 0, 50),
            ("week1", 2, "deduplicated", 4, 1, 40),
            ("week1", 3, "filtered", 3, 1, 30),
            ("week1", 4, "keyed", 2, 1, 20),
            ("week1", 5, "rolled_up", 1, 1, 20),
        ],
    ),
    # Period end dates (Fridays) are inclusive, and Saturday the 7th falls outside all periods.
    "cohort_retention": (
        daily(("甲", 6, "x", 1, 1))
        | sessions(
            with_student("甲", "P0000199"),
            *[with_date(d, student_id=i) for d, i in zip((2, 7, 13), "BCC")],
        )
        | REPORT_PERIODS_CONFIG,
        [
            ("week0", "week0", 2, 2, 1),
            ("week0", "week1", 2, 1, 0.5),
            ("week1", "week1", 1, 1, 1),
        ],
    ),
    "column_quality_profile": (
        sessions({"field": "　"}, {"field": "b", "correct": None}),
        [
            ("week1", "student_id", 0, 0, 1, 6, "P00001", 2),
            ("week1", "student_name", 0, 0, 1, 4, "学生 甲", 2),
            ("week1", "date_raw", 0, 0, 1, 8, "2026/2/9", 2),
            ("week1", "time_raw", 0, 0, 1, 5, "09:00", 2),
            ("week1", "field", 0, 1, 2, 1, "b", 1),
            ("week1", "questions", 0, 0, 1, 2, "10", 2),
            ("week1", "correct", 1, 0, 1, 1, "5", 1),
            ("week1", "note", 2, 0, 0, None, None, 0),
        ],
    ),
    "disguised_duplicates": (
        sessions(
            {},
            {},
            with_student("学生 甲", None, time_raw="9:00:00"),
            with_student("学生_甲"),
            {"correct": "6"},
        ),
        [("学生甲", datetime(2026, 2, 9, 9), "algebra", 10, 5, 3, 2, 2)],
    ),
    "exclusion_list_audit": (
        sessions(
            {},
            with_student("学生　甲"),
            with_student("学生甲"),
            with_student("学生_甲"),
        )
        | {
            "excluded_students": [
                (n, None) for n in ("学生 甲", "学生 甲", " 学生 甲", "誰", None)
            ]
        },
        [("学生 甲", 2, 2, 2, 2), (" 学生 甲", 1, 0, 2, 2), ("誰", 1, 0, 0, 0)],
    ),
    # The 2nd is inside the 7-day rolling window for the 8th, but not for the 9th.
    "field_daily_trend": (
        sessions(
            with_date(2, student_id="P00002", correct="10"), with_date(8), with_date(9)
        ),
        [
            ("algebra", feb_date(2), 10, 100.0, 1, 10, 100.0, 1),
            ("algebra", feb_date(8), 10, 50.0, 1, 20, 75.0, 2),
            ("algebra", feb_date(9), 10, 50.0, 1, 20, 50.0, 1),
        ],
    ),
    "field_highlights": (
        daily(
            *[
                (name, 2, field, c, 10)
                for field in "dcba"
                for name, c in (("甲", 4), (None, 6))
            ],
            *[("乙", 2, "e", 15, 20), (None, 2, "e", 13, 20)],
        ),
        [
            *[
                ("甲", "weak", rank, field, 40.0, -10.0)
                for rank, field in enumerate("abc", 1)
            ],
            ("甲", "strong", 1, "該当なし", None, None),
            ("乙", "strong", 1, "e", 75.0, 5.0),
            ("乙", "weak", 1, "該当なし", None, None),
        ],
    ),
    "field_percentile_ranks": (
        daily(
            *[("甲", 2, "x", 9, 10), ("乙", 2, "x", 5, 10), ("丙", 2, "x", 10, 20)],
            *[("丁", 2, "x", 1, 16), ("戊", 2, "x", 9, 9)],
        ),
        [
            ("x", "甲", 10, 90.0, 4, 1, 100.0),
            ("x", "乙", 10, 50.0, 4, 2, 75.0),
            ("x", "丙", 20, 50.0, 4, 2, 75.0),
            ("x", "丁", 16, 6.2, 4, 4, 25.0),
        ],
    ),
    "field_support_needs": (
        daily(
            *[
                (name, 2, field, c, 10)
                for field in "xy"
                for name, c in (("甲", 4), ("乙", 6))
            ]
        ),
        [
            ("x", "要注意", 1, 1, 0, 1, -10.0),
            ("y", "要注意", 1, 1, 0, 0, -10.0),
            ("x", "良好", 1, 0, 1, 0, None),
            ("y", "良好", 1, 0, 1, 0, None),
        ],
    ),
    "id_prefix_collisions": (
        sessions(
            *[with_student("甲", "P0000101")] * 2,
            with_student("乙", "P0000102"),
            with_student("甲", "P0000103"),
        ),
        [("P00001", "P0000101", "甲", 2, 2), ("P00001", "P0000102", "乙", 1, 2)],
    ),
    "identity_rule_reconciliation": (
        sessions(
            with_student("甲", "B"),
            with_student("甲", "A"),
            with_student("甲", None),
            with_student(None, "C"),
        ),
        [("A", 2, 0, 10, 30), ("B", 0, 1, 10, 0), ("C", 0, 1, 10, 0)],
    ),
    # The upload delays are 8, 7, 3 and 2 days.
    "late_session_report": (
        sessions(
            with_date(8),
            with_date(9),
            with_date(13),
            with_date(14),
            with_date(30),
            {"period_folder": "other", "upload_id": 9},
        )
        | {"uploads": [(1, "a.csv", datetime(2026, 2, 16, 23))]}
        | REPORT_PERIODS_CONFIG,
        [("week1", 5, 1, 1, 2, 1, 1, 5.0), ("other", 1, 0, None, None, None, 0, None)],
    ),
    "level_transitions": (
        daily(
            *[("甲", 2, "x", 7, 10), ("乙", 8, "x", 7, 10)],
            *[("甲", 9, "x", 5, 10), ("丙", 9, "x", 0, 0)],
        ),
        [
            (feb_date(9), "優秀", "良好", 1, 0.5),
            (feb_date(9), "優秀", "absent", 1, 0.5),
            (feb_date(9), "absent", "要改善", 1, 1.0),
        ],
    ),
    "namesake_candidates": (
        sessions(
            {},
            with_date(10),
            with_student("学生甲", "P00002"),
            with_date(30, student_id="P00002"),
        ),
        [("P00001", "学生甲", 2, 2, 1), ("P00002", "学生甲", 2, 2, 1)],
    ),
    # The inactive week of the 16th does not end the streak, and y's two weeks are below the minimum.
    "persistent_weak_fields": (
        daily(
            *[
                (name, day, field, correct, 10)
                for day, field in zip((2, 9, 23, 2, 9), "xxxyy")
                for name, correct in (("甲", 4), (None, 6))
            ]
        ),
        [("甲", "x", feb_date(2), feb_date(23), 3, 30, True)],
    ),
    "refresh_changed_feedback": (
        daily(("甲", 9, "algebra", 7, 10))
        | sessions(with_student("_甲"), with_student("乙", correct="3"), with_date(10)),
        [("甲", "優秀", "良好", None, None), ("乙", None, "要改善", None, "algebra")],
    ),
    "shared_account_impact": (
        daily(
            *[(name, 2, "x", 5, 10) for name in "abcdefghi"],
            ("shared", 2, "x", 910, 910),
        ),
        [("x", 1000, 910, 95.5, 50.0, 9, 9)],
    ),
    # 1e1 is a duplicate of 10. 10.5 is not, although it is also counted as 10 questions.
    "stream_dedupe_sessions": (
        sessions({}, {"questions": "1e1"}, {"questions": "10.5"}),
        [("P00001", "学生 甲", "2026/2/9", "09:00", "algebra", 10, 5, None)] * 2,
    ),
    "stream_hourly_activity": (
        sessions({}, {"line_no": 1}, {"time_raw": "9:30"}, {"time_raw": "24:00"}),
        [
            (datetime(2026, 2, 9, 8, 30), "algebra", 1, 10, 5, 50.0),
            (datetime(2026, 2, 9, 9, 0), "algebra", 2, 20, 10, 50.0),
            (datetime(2026, 2, 9, 9, 30), "algebra", 1, 10, 5, 50.0),
        ],
    ),
    "stream_student_standing": (
        sessions(
            with_student("Ko"),
            with_student("Ko"),
            with_date(10, student_id="P0000199", questions="20", correct="4"),
        ),
        [("P00001", "学生甲", 3, 40, 14, 35.0, "要注意", feb_date(10))],
    ),
    # Friday to Monday counts as a streak and wins the tie with Wednesday to Thursday.
    "study_streaks": (
        sessions(
            with_date(6),
            with_date(7),
            with_date(9),
            with_date(10, questions="0"),
            with_date(11),
            with_date(12),
        ),
        [("P00001", 4, 2, 2, feb_date(6), feb_date(9))],
    ),
    "volume_milestones": (
        daily(
            ("甲", 2, "x", 59, 100), ("甲", 3, None, 61, 100), ("甲", 4, "x", 59, 100)
        ),
        [("甲", 60, feb_date(3), 2, 200), ("甲", 120, feb_date(3), 2, 200)],
    ),
    "weak_field_combinations": (
        daily(
            *[
                (n, 2, field, c, 10)
                for field in "yx"
                for n, c in zip("甲乙丙丁", (4, 4, 4, 8))
            ]
        ),
        [(["x", "y"], 2, 3, 0.75)],
    ),
    "weekly_progress": (
        daily(("甲", 8, "x", 1, 16), ("甲", 16, None, 22, 64)),
        [
            ("甲", feb_date(2), 16, 1, 6.2, None, None, 1, 6.2),
            ("甲", feb_date(16), 64, 22, 34.4, feb_date(2), 28.2, 23, 28.7),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(
        catalogue()[name](spark, write_tables(tmp_path, tables)).collect(), expected
    )
