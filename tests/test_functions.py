"""Test column expressions on hand-picked edge cases and against Python on generated text."""

import csv
import html
import io
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from studytrail.functions import counts, dates, filenames, names, scores, text
from tests import brute_force
from tests.support import make_df

# Each Hypothesis example runs a Spark job, so use few examples and batch many values into each.
FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def batches(strategy):
    return st.lists(st.none() | strategy, min_size=40, max_size=80)


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("x")).collect()]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_name_and_id_normalization(spark):
    assert_cases(
        spark, names.tidy_name, {" A＿B　 C_": "A＿B C_", "　": "", None: None}
    )
    assert_cases(spark, names.solid_name, {" A＿B　 C_": "A＿BC_"})
    assert_cases(spark, names.bare_name, {" A＿B　 C_": "ABC"})
    assert_cases(
        spark,
        names.short_id,
        {"P0000116": "P00001", "P007": "P007", "𠮷" * 7: "𠮷" * 6},
    )
    assert_cases(
        spark,
        names.has_kanji,
        {"かな": False, "々": False, "𠮷": False, "a一": True, "龯": True},
    )


def test_whitespace_matches_python_isspace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    (actual,) = evaluate(spark, names.solid_name, ["".join(characters)])
    assert actual == "".join(
        character for character in characters if not character.isspace()
    )


@FEW_EXAMPLES
@given(batches(st.text("a学_＿ 　\t\n\x1c\x85\xa0​", max_size=8)))
def test_name_normalization_is_idempotent(spark, values):
    normalizers = {
        names.tidy_name: brute_force.tidy,
        names.solid_name: brute_force.solid,
        names.bare_name: brute_force.bare,
    }
    for column_fn, reference_fn in normalizers.items():
        normalized = evaluate(spark, column_fn, values)
        assert (
            normalized
            == list(map(reference_fn, values))
            == evaluate(spark, column_fn, normalized)
        )


def test_parses_counts_and_flags_invalid_values(spark):
    valid = {
        "7": 7,
        "1e2": 100,
        "3.5": 3,
        "-1.9": -1,
        " +4 ": 4,
        "999999999.9": 999999999,
    }
    invalid = dict.fromkeys(
        ["", "abc", "5d", "NaN", "Infinity", "1e9", "１０", "0x1p3", "7\n"], 0
    )
    assert_cases(spark, counts.to_count, {**valid, **invalid, None: 0})
    assert_cases(
        spark,
        counts.is_junk,
        {value: value in invalid for value in [*valid, *invalid, None]},
    )


@FEW_EXAMPLES
@given(batches(st.text("0119.+-eE d", max_size=5)))
def test_count_values_match_python(spark, values):
    assert evaluate(spark, counts.count_value, values) == list(
        map(brute_force.number, values)
    )


def test_date_parsing_matches_python_for_all_years_and_month_ends(spark):
    values = [f"{year:04}/2/29" for year in range(1600, 2300)]
    values += [f"{year:04}-01-1" for year in range(0, 10000)]
    values += [f"2026/{month}/{day} 9:00" for month in range(14) for day in range(33)]
    assert evaluate(spark, dates.to_day, values) == list(map(brute_force.day, values))


def test_slash_date_parsing_and_week_start(spark):
    assert_cases(
        spark,
        dates.to_slash_day,
        {"2026/2/9": date(2026, 2, 9), "2026-2-9": None, "2026/2/9 9:00": None},
    )
    week_starts = {
        date(2026, 2, 9): date(2026, 2, 9),
        date(2026, 2, 8): date(2026, 2, 2),
    }
    assert_cases(spark, dates.week_start, week_starts, "date")


def test_parse_timestamp_uses_time_column_and_ignores_dst(spark):
    cases = {
        "0:30": datetime(2026, 9, 6, 0, 30),
        "09:05:07": datetime(2026, 9, 6, 9, 5, 7),
    }
    cases |= dict.fromkeys(["24:00", "9:60", "9:5", "9", " 9:00", None])
    assert_cases(
        spark, lambda time: dates.parse_timestamp(lit("2026/9/6 12:00"), time), cases
    )


@pytest.mark.parametrize(
    ("correct", "questions", "to_a_tenth", "whole", "or_zero"),
    [
        (1, 16, 6.2, 6, 6.25),
        (3, 16, 18.8, 19, 18.75),
        (23, 80, 28.7, 29, 23 / 80 * 100),
        (17, 2000, 0.8, 1, 17 / 2000 * 100),
        (1, 8, 12.5, 12, 12.5),
        (3, 8, 37.5, 38, 37.5),
        (3, 0, None, 0, 0.0),
        (1, -2, -50.0, -50, 0.0),
    ],
)
def test_accuracy_rounds_half_to_even(
    spark, correct, questions, to_a_tenth, whole, or_zero
):
    df = make_df(spark, "correct bigint, questions bigint", [(correct, questions)])
    expressions = [
        scores.round_to_tenth(scores.accuracy()),
        scores.rounded_accuracy(),
        scores.accuracy_or_zero(),
    ]
    assert tuple(df.select(*expressions).first()) == (to_a_tenth, whole, or_zero)


def test_thresholds_are_inclusive_and_unrounded(spark):
    levels = {70: "優秀", 69.96: "良好", 50: "良好", 35: "要注意", 34.99: "要改善"}
    assert_cases(spark, scores.level, levels, "double")
    assert_cases(
        spark,
        scores.level_class,
        {70: "evaluation-excellent", 0: "evaluation-critical"},
        "double",
    )
    assert_cases(
        spark,
        scores.standing,
        {-10: "weak", -9.99: "neutral", 4.99: "neutral", 5: "strong"},
        "double",
    )


def test_number_formatting_matches_python(spark):
    values = [c / q * 100 for q in (16, 80, 400, 2000) for c in range(-q, q + 1)] + [
        -0.04,
        1e12 / 3,
    ]
    assert evaluate(spark, text.shown, values, "double") == [
        f"{value:.1f}" for value in values
    ]
    assert_cases(
        spark, text.gap_text, {0: "+0.0%", -0.04: "-0.0%", 5.25: "+5.2%"}, "double"
    )
    assert_cases(
        spark, text.thousands, {1234567: "1,234,567", -1000: "-1,000", 0: "0"}, "bigint"
    )


def test_template_placeholders_are_substituted_in_one_pass(spark):
    cases = {"{b}": "{b}, 2, {c}, {2}"}
    assert_cases(
        spark,
        lambda a: text.fill_template("{a}, {b}, {c}, {{b}}", {"a": a, "b": lit("2")}),
        cases,
    )


@FEW_EXAMPLES
@given(batches(st.text("a<>&;\"',\r\n\\ ", max_size=6)))
def test_html_and_csv_escaping_round_trips(spark, values):
    escaped = evaluate(spark, text.html_text, values)
    assert [value and html.unescape(value) for value in escaped] == values
    assert not set("<>\"'") & set("".join(filter(None, escaped)))
    line = ",".join(evaluate(spark, text.csv_cell, values))
    assert list(csv.reader(io.StringIO(line, newline=""))) == [
        [value or "" for value in values]
    ]


def test_markdown_escapes_only_markup(spark):
    cases = {
        "a|b\\": "a\\|b\\\\",
        "one\r\ntwo three": "one<br>two<br>three",
        "<b>*x*&amp;": "\\<b>\\*x\\*\\&amp;",
        "_a_b_": "\\_a_b\\_",
        "R&D <発展>": "R&D <発展>",
    }
    assert_cases(spark, text.markdown_text, cases)


@FEW_EXAMPLES
@given(st.sets(st.text("./\\／_~:\x00\n学𠮷", max_size=4), min_size=40))
def test_sanitized_file_names_are_safe_and_unique(spark, values):
    values = [*values, "𠮷" * 300, "𠮷" * 301]
    safe_names = evaluate(spark, filenames.safe_file_name, values)
    assert len(set(safe_names)) == len(values)
    for name in safe_names:
        assert (
            name[0] not in "._"
            and not set(name) & set("/\\:\x00\n")
            and len(name.encode()) < 230
        )


def test_long_valid_file_names_are_not_truncated(spark):
    names = ["P00001_" + "a" * 193, "a" * 245, "学" * 81]
    assert evaluate(spark, filenames.safe_file_name, names) == names
