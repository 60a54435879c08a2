"""Identity resolution for sessions whose names and IDs conflict.

There are two rules. The name rule maps each name to its most frequent ID; the ID rule maps each
short ID to its most frequent name, preferring kanji. Ties go to the smallest value. Votes are
pre-aggregated per name and ID variant, so a shared account never causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    negative,
    struct,
    when,
)

from studytrail.functions.counts import row_count, sum_columns, to_count
from studytrail.functions.names import (
    bare_name,
    has_kanji,
    short_id,
    solid_name,
    tidy_name,
)
from studytrail.operators.joins import skew_aware_left_join
from studytrail.storage.scratch import materialize


def normalize_by_tidy_name(df: DataFrame) -> DataFrame:
    """Normalize to tidy names for summaries and reports, where inner spacing is significant."""
    return df.withColumn("student_name", tidy_name())


def normalize_by_bare_name(sessions: DataFrame) -> DataFrame:
    """Normalize to bare names for the name rule."""
    return sessions.withColumn("student_name", bare_name())


def normalize_by_short_id(sessions: DataFrame) -> DataFrame:
    """Normalize to short IDs and solid names for the ID rule, dropping sessions with a null ID."""
    identified = sessions.filter("student_id IS NOT NULL")
    return identified.withColumns(
        {"student_id": short_id(), "student_name": solid_name()}
    )


def count_identity_variants(
    sessions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `sessions` for each combination of name and ID, including nulls."""
    return sessions.groupBy(*group_cols, "student_name", "student_id").agg(
        row_count("sessions")
    )


def most_frequent(
    value_col: str, count_col: str = "sessions", preferred: Column | None = None
) -> Column:
    """Return an aggregate for the most frequent non-null `value` and its count, `votes`.

    Expects one row per candidate. Candidates matching `preferred` take precedence over all others.
    """
    precedence = [] if preferred is None else [~preferred]
    candidate = struct(
        *precedence,
        negative(count_col),
        expr(f"{value_col} AS value"),
        expr(f"{count_col} AS votes"),
    )
    return F.min(when(isnotnull(value_col), candidate))


def canonical_name_agg() -> Column:
    """Return an aggregate for the ID rule's name and its votes, given one row per name variant."""
    return most_frequent("student_name", preferred=has_kanji())


def resolve_canonical_ids(
    variants: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each name's canonical ID and the number of session IDs it rewrites or fills in."""
    return (
        variants.filter("student_name IS NOT NULL")
        .groupBy(*group_cols, "student_name")
        .agg(
            most_frequent("student_id").alias("winner"),
            *sum_columns("sessions"),
            expr("count(student_id) AS distinct_ids"),
            expr("sum(IF(student_id IS NULL, sessions, 0)) AS without_id"),
        )
        .selectExpr(
            *group_cols,
            "student_name",
            "winner.value AS student_id",
            "sessions",
            "coalesce(winner.votes, 0) AS votes",
            "distinct_ids",
            "coalesce(sessions - without_id - winner.votes, 0) AS rewritten",
            "IF(winner IS NULL, 0, without_id) AS filled",
        )
    )


def resolve_canonical_names(variants: DataFrame) -> DataFrame:
    """Return each ID's canonical name and whether preferring kanji overrode a more frequent one."""
    return (
        variants.groupBy("student_id")
        .agg(
            canonical_name_agg().alias("winner"),
            *sum_columns("sessions"),
            expr("count(student_name) AS spellings"),
            expr("max(sessions) FILTER (WHERE student_name IS NOT NULL) AS most_votes"),
        )
        .selectExpr(
            "student_id",
            "winner.value AS student_name",
            "sessions",
            "coalesce(winner.votes, 0) AS votes",
            "spellings",
            "coalesce(most_votes > winner.votes, false) AS kanji_overruled",
        )
    )


def apply_canonical_ids(
    sessions: DataFrame, ids: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace IDs with those from `resolve_canonical_ids`; a null name gets a null ID."""
    lookup = ids.selectExpr(
        *group_cols, "student_name", "student_id", "sessions AS weight"
    )
    resolved = skew_aware_left_join(
        sessions.drop("student_id"), lookup, [*group_cols, "student_name"]
    )
    return resolved.select(*sessions.columns)


def apply_canonical_names(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Replace names with those from `resolve_canonical_names`, joining on ID."""
    lookup = names.selectExpr("student_id", "student_name", "sessions AS weight")
    return skew_aware_left_join(
        sessions.drop("student_name"), lookup, ["student_id"]
    ).select(*sessions.columns)


def canonical_id_history(sessions: DataFrame) -> DataFrame:
    """Return each bare name's canonical ID history as ranges of consecutive period folders.

    Folders in which the name has no ID are skipped and do not break a range.
    """
    variants = count_identity_variants(
        normalize_by_bare_name(sessions), ["period_folder"]
    )
    period_ids = resolve_canonical_ids(
        variants.filter("student_id IS NOT NULL"), ["period_folder"]
    )
    window = Window.partitionBy("student_name").orderBy("period_folder")
    changed = ~equal_null("student_id", lag("student_id").over(window))
    return (
        period_ids.withColumns(
            {"changed": changed, "next": lead("period_folder").over(window)}
        )
        .withColumn("version_no", count_if("changed").over(window))
        .groupBy("student_name", "version_no", "student_id")
        .agg(
            expr("min(period_folder) AS first_folder"),
            expr("max(period_folder) AS last_folder"),
            row_count("folders"),
            expr("bool_or(next IS NULL) AS is_current"),
        )
    )


def reconcile_identity_rules(sessions: DataFrame) -> DataFrame:
    """Return the short IDs that gain or lose sessions when the name rule replaces the ID rule."""
    variants = materialize(
        normalize_by_bare_name(sessions)
        .groupBy("student_name", "student_id")
        .agg(row_count("sessions"), F.sum(to_count("questions")).alias("questions"))
    )
    resolved = apply_canonical_ids(
        variants.withColumn("by_id", short_id()), resolve_canonical_ids(variants)
    )
    assignments = resolved.withColumn("by_name", short_id()).selectExpr(
        "questions",
        "IF(by_id <=> by_name, 0, sessions) AS moved",
        "stack(2, by_id, 'id', by_name, 'name') AS (student_id, rule)",
    )
    return (
        assignments.filter("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(
            expr("sum(IF(rule = 'name', moved, 0)) AS sessions_gained"),
            expr("sum(IF(rule = 'id', moved, 0)) AS sessions_lost"),
            expr("sum(IF(rule = 'id', questions, 0)) AS questions_by_id"),
            expr("sum(IF(rule = 'name', questions, 0)) AS questions_by_name"),
        )
        .filter("sessions_gained > 0 OR sessions_lost > 0")
    )
