"""Aggregations of sessions into the daily table and per-student totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from studytrail.functions import all_not_null
from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.scores import accuracy, round_to_tenth, rounded_accuracy
from studytrail.operators.cleaning import with_date_and_counts
from studytrail.operators.copies import distinct_sessions
from studytrail.operators.identity import (
    normalize_by_bare_name,
    normalize_by_short_id,
    resolve_canonical_ids,
    resolve_canonical_names,
    canonical_name_agg,
    count_identity_variants,
)
from studytrail.schema import COUNT_COLUMNS
from studytrail.storage.scratch import materialize

NAME_DAY_FIELD = ("student_name", "study_date", "field")
ID_DAY_FIELD = ("student_id", "study_date", "field")
WEAKEST_FIRST = ("accuracy_pct", "student_id")

_DAILY_COLUMNS = ("student_id", "student_name", "study_date", "field", *COUNT_COLUMNS)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate counts, `sessions` and `also` by key, dropping groups with a null in `keys`."""
    # Filtering on the count keeps Spark from parsing each key twice, to filter and to group.
    valid_session_count = count_if(all_not_null(*keys)).alias("sessions")
    totals = df.groupBy(*group_cols, *keys).agg(
        *sum_columns(*COUNT_COLUMNS), valid_session_count, *also
    )
    return totals.filter("sessions > 0")


def daily_rollup_by_name(
    sessions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the daily table with one row per bare name, day and field.

    Sessions are not deduplicated, and those with a null day or field still count towards the
    canonical ID. Accuracy is rounded to one decimal and is null for 0 questions.
    """
    normalized = with_date_and_counts(normalize_by_bare_name(sessions))
    canonical_ids = resolve_canonical_ids(
        count_identity_variants(normalized, group_cols), group_cols
    ).drop("sessions")
    return (
        sum_by(normalized, NAME_DAY_FIELD, group_cols)
        .join(canonical_ids, [*group_cols, "student_name"])
        .select(
            *group_cols,
            *_DAILY_COLUMNS,
            round_to_tenth(accuracy()).alias("accuracy_pct"),
            "sessions",
        )
    )


def daily_rollup_by_id(sessions: DataFrame) -> DataFrame:
    """Build the daily table with one row per short ID, day and field.

    Sessions are not deduplicated, and those with a null day or field still count towards the
    canonical name. Accuracy is rounded to a whole number and is 0 for 0 questions.
    """
    normalized = with_date_and_counts(normalize_by_short_id(sessions))
    return (
        sum_by(normalized, ID_DAY_FIELD)
        .join(
            resolve_canonical_names(count_identity_variants(normalized)), "student_id"
        )
        .select(*_DAILY_COLUMNS, rounded_accuracy().alias("accuracy_pct"))
    )


def student_totals(daily: DataFrame) -> DataFrame:
    """Compute each student's totals and whole-number accuracy from a daily table keyed by ID."""
    totals = daily.groupBy("student_id", "student_name").agg(
        *sum_columns(*COUNT_COLUMNS)
    )
    return totals.withColumn("accuracy_pct", rounded_accuracy())


def student_totals_by_id(sessions: DataFrame) -> DataFrame:
    """Compute `student_totals` directly from raw sessions, avoiding the daily rollup's shuffle."""
    variant_totals = (
        with_date_and_counts(normalize_by_short_id(sessions))
        .withColumn("counted", expr("study_date IS NOT NULL AND field IS NOT NULL"))
        .groupBy("student_id", "student_name")
        .agg(
            row_count("sessions"),
            *[
                expr(f"sum({name}) FILTER (WHERE counted) AS {name}")
                for name in COUNT_COLUMNS
            ],
        )
    )
    return (
        variant_totals.groupBy("student_id")
        .agg(
            canonical_name_agg()["value"].alias("student_name"),
            *[expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS],
        )
        .filter("questions IS NOT NULL")
        .withColumn("accuracy_pct", rounded_accuracy())
    )


def student_field_totals(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum counts by student ID, name and field."""
    return sum_by(df, ["student_id", "student_name", "field"], group_cols).drop(
        "sessions"
    )


def field_totals_by_exact_name(sessions: DataFrame) -> DataFrame:
    """Sum deduplicated sessions by exact name and field, and add each name's canonical ID.

    IDs are joined after aggregation to avoid a session-level join.
    """
    identity_cols = ["student_name", "student_id"]
    grouped = distinct_sessions(sessions).groupBy(*identity_cols, "field")
    totals = materialize(
        grouped.agg(*sum_columns(*COUNT_COLUMNS), row_count("sessions"))
    )
    canonical_ids = resolve_canonical_ids(
        totals.groupBy(*identity_cols).agg(*sum_columns("sessions"))
    )
    return (
        sum_by(totals, ["student_name", "field"])
        .join(canonical_ids.filter("student_id IS NOT NULL"), "student_name")
        .select("student_id", "student_name", "field", *COUNT_COLUMNS)
    )


def profile_dataset(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count a daily table's rows and distinct IDs, days and fields, and list the fields."""
    # Days and fields have low cardinality, so collect them as sets; only IDs need COUNT(DISTINCT).
    return (
        daily.groupBy(*group_cols)
        .agg(
            row_count("row_count"),
            expr("bigint(size(collect_set(study_date))) AS study_days"),
            expr("sort_array(collect_set(field)) AS field_list"),
            expr("count(DISTINCT student_id) AS students"),
        )
        .selectExpr(
            *group_cols,
            "row_count",
            "students",
            "study_days",
            "bigint(size(field_list)) AS field_count",
            "field_list",
        )
    )
