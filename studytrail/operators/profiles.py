"""Per-field comparison of each student's accuracy with the school average.

Students are keyed by `tidy_name`. Accuracy is unrounded and defaults to 0 when the question count
is not positive. A gap is a student's accuracy in a field minus the school average. Rows with a
null name count towards the school average, and rows with a null field towards a student's totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    sort_array,
    when,
)

from studytrail.functions import all_not_null
from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.filenames import report_file_key
from studytrail.functions.scores import (
    accuracy,
    accuracy_or_zero,
    is_strong,
    is_weak,
    level,
    round_to_tenth,
    standing,
)
from studytrail.functions.text import gap_text, format_percent
from studytrail.operators.cleaning import with_date_and_counts, drop_excluded_totals
from studytrail.operators.identity import (
    normalize_by_bare_name,
    normalize_by_tidy_name,
    resolve_canonical_ids,
    count_identity_variants,
)
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.ordering import row_number_in_group
from studytrail.policy import MIN_QUESTIONS
from studytrail.schema import COUNT_COLUMNS
from studytrail.storage.scratch import materialize

# Placeholder field name for a student with no strong fields or no weak fields.
NO_FIELD = "該当なし"


def totals_by_name(
    daily: DataFrame, keys: Sequence[str], excluded: DataFrame | None = None
) -> DataFrame:
    """Sum counts by tidy name and `keys`, keeping null keys and dropping excluded students."""
    totals = (
        normalize_by_tidy_name(daily)
        .groupBy("student_name", *keys)
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return drop_excluded_totals(totals, excluded)


def field_totals(
    daily: DataFrame, excluded: DataFrame | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum counts by tidy name and field, materialized because comparisons read the result twice."""
    return materialize(totals_by_name(daily, [*group_cols, "field"], excluded))


def compute_field_baseline(
    totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the school average accuracy for each field, weighted by question count."""
    fields = (
        totals.filter("field IS NOT NULL")
        .groupBy(*group_cols, "field")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return fields.withColumn("school_avg", accuracy_or_zero())


def compare_to_baseline(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add `score`, `school_avg` and `gap` to student field totals; null fields get a null gap."""
    baseline = compute_field_baseline(totals, group_cols).drop(*COUNT_COLUMNS)
    return (
        totals.filter("student_name IS NOT NULL")
        .join(broadcast_if_fits(baseline), [*group_cols, "field"], "left")
        .withColumn("score", accuracy_or_zero())
        .withColumn("gap", expr("score - school_avg"))
    )


def build_student_profiles(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `compare_to_baseline` into one nested row per student.

    All feedback is a projection of these rows. `field_scores` is sorted by field. `weak` and
    `strong` hold (field, score, gap) entries, sorted by ascending and descending gap respectively,
    with ties broken by field.
    """

    def collect_sorted(condition, struct_fields: str):
        return sort_array(
            collect_list(when(condition, expr(f"struct({struct_fields})")))
        )

    field_scores = collect_sorted(
        isnotnull("field"), "field, questions, correct, score, school_avg, gap"
    )
    return (
        scores.groupBy(*group_cols, "student_name")
        .agg(
            field_scores.alias("field_scores"),
            collect_sorted(is_weak(), "gap AS rank, field, score, gap").alias("weak"),
            collect_sorted(is_strong(), "-gap AS rank, field, score, gap").alias(
                "strong"
            ),
            *sum_columns(*COUNT_COLUMNS),
        )
        .withColumn("accuracy_pct", accuracy_or_zero())
        .withColumns(
            {
                "level": level(),
                "weak_count": expr("bigint(size(weak))"),
                "worst_field": expr("get(weak, 0).field"),
                "best_field": expr("get(strong, 0).field"),
            }
        )
    )


def with_identity(
    profiles: DataFrame, daily: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each student's most frequent `student_id` and the `file_key` that names their report."""
    join_keys = [*group_cols, "student_name"]
    canonical_ids = resolve_canonical_ids(
        count_identity_variants(normalize_by_tidy_name(daily), group_cols), group_cols
    )
    profiles_with_ids = profiles.join(
        canonical_ids.select(*join_keys, "student_id"), join_keys
    )
    return profiles_with_ids.withColumn(
        "file_key", report_file_key("student_name", "student_id")
    )


def build_field_scorecard(scores: DataFrame) -> DataFrame:
    """Rank each student's fields by descending score and format the metrics for reports."""
    return scores.filter("field IS NOT NULL").select(
        "student_name",
        "field",
        row_number_in_group(["student_name"], [desc("score"), "field"]).alias("place"),
        *COUNT_COLUMNS,
        "score",
        "school_avg",
        "gap",
        standing().alias("standing"),
        format_percent("score").alias("score_text"),
        gap_text("gap").alias("gap_text"),
    )


def field_highlights(profiles: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each student's top strong and weak fields; an empty list gets one placeholder row."""
    return (
        profiles.selectExpr(
            "student_name", "stack(2, 'strong', strong, 'weak', weak) AS (side, all)"
        )
        .selectExpr("*", f"posexplode_outer(slice(all, 1, {top_n})) AS (index, entry)")
        .selectExpr(
            "student_name",
            "side",
            "coalesce(index, 0) + 1L AS place",
            f"coalesce(entry.field, '{NO_FIELD}') AS field",
            "entry.score",
            "entry.gap",
        )
    )


def field_support_needs(profiles: DataFrame) -> DataFrame:
    """Count, by field and level, the students for whom the field is weak, strong or their worst."""
    return (
        profiles.selectExpr("level", "worst_field", "inline(field_scores)")
        .groupBy("field", "level")
        .agg(
            row_count("students"),
            count_if(is_weak()).alias("weak_students"),
            count_if(is_strong()).alias("strong_students"),
            expr("count_if(field = worst_field) AS worst_for"),
            avg(when(is_weak(), col("gap"))).alias("mean_weak_gap"),
        )
    )


def filter_by_min_questions(
    totals: DataFrame, minimum: int = MIN_QUESTIONS
) -> DataFrame:
    """Keep totals with a non-null name and field and at least `minimum` questions."""
    return totals.filter(
        f"student_name IS NOT NULL AND field IS NOT NULL AND questions >= {minimum}"
    )


def field_percentile_ranks(totals: DataFrame) -> DataFrame:
    """Compute per-field ranks and percentiles for students with at least `MIN_QUESTIONS` questions.

    Ties share a rank. Ranks come from a histogram of rounded accuracies, which avoids sorting the
    students in each field.
    """
    scores = filter_by_min_questions(totals).withColumn(
        "accuracy_pct", round_to_tenth(accuracy())
    )
    field_window = Window.partitionBy("field")
    histogram = (
        scores.groupBy("field", "accuracy_pct")
        .agg(row_count("tied"))
        .withColumns(
            {
                "students": F.sum("tied").over(field_window),
                "at_or_below": F.sum("tied").over(field_window.orderBy("accuracy_pct")),
            }
        )
    )
    return scores.join(
        broadcast_if_fits(histogram), ["field", "accuracy_pct"]
    ).selectExpr(
        "field",
        "student_name",
        "questions",
        "accuracy_pct",
        "students",
        "students - at_or_below + 1 AS place",
        "100 * at_or_below / students AS percentile_pct",
    )


def shared_account_impact(totals: DataFrame, outlier_factor: int = 5) -> DataFrame:
    """Measure how much suspected shared accounts bias each field's school average.

    An account is suspected if its question volume exceeds `outlier_factor` times the mean.
    `standings_changed` counts the other students who would move between weak, neutral and strong
    in the field if those accounts were excluded.
    """
    named_totals = totals.filter("student_name IS NOT NULL")
    volumes = materialize(
        named_totals.groupBy("student_name").agg(expr("sum(questions) AS volume"))
    )
    mean_volume = volumes.agg(avg("volume")).first()[0] or 0
    outliers = volumes.filter(col("volume") > outlier_factor * mean_volume)
    filtered_totals = drop_excluded_totals(totals, outliers)
    corrected_baseline = compute_field_baseline(filtered_totals).selectExpr(
        "field", "questions AS ordinary_questions", "school_avg AS corrected_avg"
    )
    baselines = broadcast_if_fits(
        compute_field_baseline(totals).join(corrected_baseline, "field").drop("correct")
    )
    scores = filtered_totals.filter("student_name IS NOT NULL").select(
        "field", accuracy_or_zero().alias("score")
    )
    standing_changed = standing(expr("score - school_avg")) != standing(
        expr("score - corrected_avg")
    )
    return (
        scores.join(baselines, "field")
        .withColumn("shared_questions", expr("questions - ordinary_questions"))
        .groupBy(
            "field", "questions", "shared_questions", "school_avg", "corrected_avg"
        )
        .agg(
            row_count("students"), count_if(standing_changed).alias("standings_changed")
        )
    )


def find_changed_assessments(
    daily: DataFrame, sessions: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Find students whose level or worst field changes when late-arriving sessions are included.

    A session is late if its date falls within the daily table's date range. Its name is normalized
    to the bare name, as it would have been during integration.
    """
    min_date, max_date = daily.selectExpr("min(study_date)", "max(study_date)").first()
    parsed_sessions = with_date_and_counts(
        normalize_by_bare_name(sessions.filter(all_not_null("student_name", "field")))
    )
    late_sessions = parsed_sessions.filter(
        col("study_date").between(min_date, max_date)
    )
    columns = ["student_name", "field", *COUNT_COLUMNS]
    snapshots = daily.selectExpr(*columns, "explode(array('old', 'new')) AS edition")
    totals = field_totals(
        snapshots.union(late_sessions.selectExpr(*columns, "'new'")),
        excluded,
        ["edition"],
    )
    assessment_aggs = [
        expr(
            f"max({col_name}) FILTER (WHERE edition = '{snapshot}') AS {snapshot}_{col_name}"
        )
        for col_name in ("level", "worst_field")
        for snapshot in ("old", "new")
    ]
    return (
        build_student_profiles(compare_to_baseline(totals, ["edition"]), ["edition"])
        .groupBy("student_name")
        .agg(*assessment_aggs)
        .filter("NOT (old_level <=> new_level AND old_worst_field <=> new_worst_field)")
    )
