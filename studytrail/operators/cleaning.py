"""Parse raw sessions, filter out excluded students and validate values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    inline,
    isnull,
    least,
    lit,
    when,
)

from studytrail.functions.counts import count_value, is_junk, to_count
from studytrail.functions.dates import is_bad_date, to_day
from studytrail.functions.names import (
    bare_name,
    has_kanji,
    short_id,
    solid_name,
    tidy_name,
)
from studytrail.operators.joins import anti_join_keys
from studytrail.schema import COUNT_COLUMNS, LINE_KEY


class InvalidInputError(ValueError):
    """Raised in strict mode for input that lenient mode would skip, drop or count as 0."""


def with_counts(sessions: DataFrame) -> DataFrame:
    """Parse the raw `questions` and `correct` strings into numeric counts."""
    return sessions.withColumns({name: to_count(name) for name in COUNT_COLUMNS})


def with_date_and_counts(sessions: DataFrame) -> DataFrame:
    """Parse the counts and add `study_date`, which is null for missing or invalid dates."""
    return with_counts(sessions).withColumn("study_date", to_day())


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Return typed sessions with all normalized forms of the name and ID. No rows are dropped."""
    return with_date_and_counts(sessions).select(
        *LINE_KEY,
        "period_folder",
        short_id().alias("short_id"),
        tidy_name().alias("tidy_name"),
        solid_name().alias("solid_name"),
        bare_name().alias("bare_name"),
        has_kanji().alias("has_kanji"),
        "study_date",
        "field",
        *COUNT_COLUMNS,
    )


def drop_excluded(
    df: DataFrame,
    excluded: DataFrame | None,
    name_col: str = "student_name",
    materialize_input: bool = False,
) -> DataFrame:
    """Drop rows whose tidy name in `name_col` exactly matches an exclusion list entry.

    Entries are not normalized, and rows with a null name are kept. See `with_membership_flag` for
    `materialize_input`.
    """
    if excluded is None:
        return df
    return anti_join_keys(
        df, name_col, excluded.select("student_name"), materialize_input
    )


def drop_excluded_totals(totals: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Like `drop_excluded`, for data with few rows per tidy name, where a plain join won't skew."""
    if excluded is None:
        return totals
    return (
        with_excluded_flag(totals, excluded)
        .filter("NOT is_excluded")
        .select(*totals.columns)
    )


def with_excluded_flag(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add `is_excluded` to rows that are already aggregated by tidy `student_name`."""
    excluded_names = excluded.selectExpr(
        "student_name", "true AS is_excluded"
    ).distinct()
    return df.join(excluded_names, "student_name", "left").fillna(
        False, ["is_excluded"]
    )


def quarantine_reasons() -> Column:
    """Return the validation rules a raw session fails, comma-separated, or an empty string."""
    questions, correct = (count_value(name).cast("bigint") for name in COUNT_COLUMNS)
    rules = {
        "no_id": isnull("student_id"),
        "no_name": coalesce(bare_name(), lit("")) == "",
        "no_field": isnull("field"),
        "no_date": isnull("date_raw"),
        "bad_date": is_bad_date(),
        "junk_count": is_junk("questions") | is_junk("correct"),
        "negative_count": least(questions, correct) < 0,
        "correct_over_questions": correct > questions,
    }
    return concat_ws(",", *[when(failed, reason) for reason, failed in rules.items()])


def find_invalid_values(
    records: DataFrame,
    lineage_cols: Sequence[str],
    columns: Sequence[str] = ("date_raw", *COUNT_COLUMNS),
) -> DataFrame:
    """Return `lineage_cols`, `column_name` and `value` for each unparsable date or count."""
    checks = {"date_raw": is_bad_date, "questions": is_junk, "correct": is_junk}
    violations = [
        when(
            checks[name](name),
            expr(f"struct('{name}' AS column_name, {name} AS value)"),
        )
        for name in columns
    ]
    return records.select(*lineage_cols, inline(array(*violations))).filter(
        "value IS NOT NULL"
    )


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `InvalidInputError` with an example row if `violations` is not empty."""
    example = violations.first()
    if example is not None:
        details = ", ".join(
            f"{name}={value!r}" for name, value in example.asDict().items()
        )
        raise InvalidInputError(f"{message}: {details}")
