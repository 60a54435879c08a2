"""Daily and weekly trends for students and fields.

Rows are pre-aggregated by student and day or week before any window function runs, so window
partition size is bounded by the number of calendar days, regardless of student activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from studytrail.functions import all_not_null
from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.dates import to_day, week_start
from studytrail.functions.names import short_id
from studytrail.functions.scores import (
    accuracy,
    accuracy_or_zero,
    is_weak,
    level,
    round_to_tenth,
)
from studytrail.operators.cleaning import with_date_and_counts
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.profiles import (
    compare_to_baseline,
    field_totals,
    totals_by_name,
)
from studytrail.policy import VOLUME_FLOORS
from studytrail.schema import COUNT_COLUMNS
from studytrail.storage.scratch import materialize

ABSENT = "absent"


def _with_week_start(daily: DataFrame) -> DataFrame:
    return daily.filter("study_date IS NOT NULL").withColumn("week_start", week_start())


def _weekly_student_totals(
    daily: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    return totals_by_name(
        _with_week_start(daily).filter("student_name IS NOT NULL"),
        ["week_start"],
        excluded,
    )


def weekly_progress(daily: DataFrame) -> DataFrame:
    """Compute weekly student accuracy, change since the previous active week and running totals."""
    student_window = Window.partitionBy("student_name").orderBy("week_start")
    running_questions, running_correct = (
        F.sum(name).over(student_window) for name in COUNT_COLUMNS
    )
    return (
        _weekly_student_totals(daily)
        .withColumn("accuracy_pct", round_to_tenth(accuracy_or_zero()))
        .withColumns(
            {
                "previous_week": lag("week_start").over(student_window),
                "change_pts": round_to_tenth(
                    col("accuracy_pct") - lag("accuracy_pct").over(student_window)
                ),
                "running_correct": running_correct,
                "running_pct": round_to_tenth(
                    accuracy_or_zero(running_correct, running_questions)
                ),
            }
        )
    )


def level_transitions(daily: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Count week-over-week student transitions between levels, treating absence as a level."""
    student_window = Window.partitionBy("student_name").orderBy("week_start")
    weekly_levels = (
        _weekly_student_totals(daily, excluded)
        .withColumn("level", level(accuracy_or_zero()))
        .withColumns(
            {
                "last_week": lag("week_start").over(student_window),
                "last_level": lag("level").over(student_window),
                "next_week": lead("week_start").over(student_window),
            }
        )
    )
    entry_sql = (
        f"week_start, IF(last_week = week_start - 7, last_level, '{ABSENT}'), level"
    )
    exit_sql = f"nullif(week_start + 7, next_week), level, '{ABSENT}'"
    transitions = materialize(
        weekly_levels.selectExpr(
            f"stack(2, {entry_sql}, {exit_sql}) AS (week_start, from_level, to_level)"
        )
        .groupBy("week_start", "from_level", "to_level")
        .agg(row_count("students"))
    )
    # Drop boundary artifacts: every active student enters in the first week or exits after the last.
    min_week, max_week = transitions.selectExpr(
        "min(week_start)", "max(week_start)"
    ).first()
    week = col("week_start")
    from_level_total = F.sum("students").over(
        Window.partitionBy("week_start", "from_level")
    )
    observed = transitions.filter((week > min_week) & (week < max_week))
    return observed.withColumn("share", col("students") / from_level_total)


def compute_weekly_gaps(daily: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Compute each student's gap to the school average by week and field, with a `weak` flag."""
    totals = field_totals(
        _with_week_start(daily).filter("field IS NOT NULL"), excluded, ["week_start"]
    )
    return compare_to_baseline(totals, ["week_start"]).withColumn("weak", is_weak())


def persistent_weak_fields(gaps: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find streaks of weak weeks per student and field; inactive weeks don't break a streak."""
    student_field_window = Window.partitionBy("student_name", "field").orderBy(
        "week_start"
    )
    return (
        gaps.withColumns(
            {
                "run": expr("count_if(NOT weak)").over(student_field_window),
                "next_week": lead("week_start").over(student_field_window),
            }
        )
        .filter("weak")
        .groupBy("student_name", "field", "run")
        .agg(
            expr("min(week_start) AS first_week"),
            expr("max(week_start) AS last_week"),
            row_count("weak_weeks"),
            *sum_columns("questions"),
            expr("bool_or(next_week IS NULL) AS ongoing"),
        )
        .filter(f"weak_weeks >= {min_weeks}")
        .drop("run")
    )


def advice_follow_up(gaps: DataFrame) -> DataFrame:
    """Count, by week and advised field, students who practised it the next week and recovered."""
    student_field_window = Window.partitionBy("student_name", "field").orderBy(
        "week_start"
    )
    gap_rank_window = Window.partitionBy("student_name", "week_start").orderBy(
        "gap", "field"
    )
    return (
        # Repartition by student so both windows share one shuffle.
        gaps.repartition("student_name")
        .withColumns(
            {
                "next": lead(struct("week_start", "questions", "weak")).over(
                    student_field_window
                ),
                "place": row_number().over(gap_rank_window),
            }
        )
        .filter("weak AND place = 1")
        .withColumn(
            "follows", expr("next.week_start = week_start + 7 AND next.questions > 0")
        )
        .groupBy("week_start", "field")
        .agg(
            row_count("advised"),
            expr("count_if(follows) AS followed"),
            expr("count_if(follows AND NOT next.weak) AS recovered"),
            expr("sum(IF(follows, next.questions, 0)) AS next_questions"),
        )
    )


def field_daily_trend(sessions: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day questions, accuracy and distinct students per field.

    Each active day contributes to the rolling student count only until the student's next active
    day, so the distinct count is exact without replicating every session into seven windows.
    """
    student_field_window = Window.partitionBy("field", "student_id").orderBy(
        "study_date"
    )
    days_to_next = datediff(lead("study_date").over(student_field_window), "study_date")
    daily_totals = (
        with_date_and_counts(sessions.filter("field IS NOT NULL"))
        .groupBy("field", short_id().alias("student_id"), "study_date")
        .agg(*sum_columns(*COUNT_COLUMNS))
        .withColumn("reach", least(days_to_next, lit(7)))
        .filter("study_date IS NOT NULL")
        .groupBy("field", "study_date", "reach")
        .agg(*sum_columns(*COUNT_COLUMNS), expr("count(student_id) AS active"))
    )
    return (
        daily_totals.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .withColumn("study_date", expr("study_date + age"))
        .groupBy("field", "study_date")
        .agg(
            expr("sum(questions) AS questions_7d"),
            expr("sum(correct) AS correct_7d"),
            expr("sum(active) FILTER (WHERE age < reach) AS students_7d"),
            expr("sum(questions) FILTER (WHERE age = 0) AS questions"),
            expr("sum(correct) FILTER (WHERE age = 0) AS correct"),
            expr("sum(active) FILTER (WHERE age = 0) AS students"),
        )
        .filter("questions IS NOT NULL")
        .select(
            "field",
            "study_date",
            "questions",
            round_to_tenth(accuracy()).alias("accuracy_pct"),
            "students",
            "questions_7d",
            round_to_tenth(accuracy("correct_7d", "questions_7d")).alias(
                "accuracy_7d_pct"
            ),
            "students_7d",
        )
    )


def study_streaks(sessions: DataFrame) -> DataFrame:
    """Summarize streaks of consecutive active weekdays per short ID, ignoring weekends."""
    active_days = (
        with_date_and_counts(sessions.filter("student_id IS NOT NULL"))
        .groupBy(short_id().alias("student_id"), "study_date")
        .agg(expr("max(questions) > 0 AND weekday(study_date) < 5 AS active"))
        .filter("active")
    )
    # Gaps and islands: index weekdays from a fixed Monday so a streak has consecutive indices.
    week_index_sql = "datediff(trunc(study_date, 'week'), DATE '2001-01-01') DIV 7"
    weekday_index = expr(f"({week_index_sql}) * 5 + weekday(study_date)")
    active_day_index = row_number().over(
        Window.partitionBy("student_id").orderBy("study_date")
    )
    return (
        active_days.withColumn("streak", weekday_index - active_day_index)
        .groupBy("student_id", "streak")
        .agg(
            row_count("days"),
            expr("min(study_date) AS first"),
            expr("max(study_date) AS last"),
        )
        .groupBy("student_id")
        .agg(
            expr("sum(days) AS active_days"),
            row_count("streaks"),
            expr("max(days) AS longest_days"),
            expr("min_by(first, struct(-days, first)) AS longest_start"),
            expr("min_by(last, struct(-days, first)) AS longest_end"),
        )
    )


def cohort_retention(
    daily: DataFrame, sessions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute retention per period, grouping short IDs into cohorts by first active period."""
    calendar = periods.filter("starts_on <= ends_on").selectExpr(
        "struct(starts_on, period_folder) AS period",
        "explode(sequence(starts_on, ends_on)) AS study_date",
    )
    activity = daily.select("student_id", "study_date").union(
        sessions.select("student_id", to_day())
    )
    # Every member of a cohort is active in its first period, so the max count is the cohort size.
    cohort_size = F.max("active_students").over(Window.partitionBy("first_period"))
    return (
        activity.filter("student_id IS NOT NULL")
        .join(broadcast_if_fits(calendar), "study_date")
        .groupBy(short_id())
        .agg(expr("collect_set(period) AS active"))
        .selectExpr(
            "array_min(active).period_folder AS first_period",
            "explode(active.period_folder) AS period_folder",
        )
        .groupBy("first_period", "period_folder")
        .agg(row_count("active_students"))
        .select(
            "first_period",
            "period_folder",
            cohort_size.alias("cohort_size"),
            "active_students",
        )
        .withColumn("retention", expr("active_students / cohort_size"))
    )


def volume_milestones(daily: DataFrame) -> DataFrame:
    """Find the first date each student's cumulative correct count reached each volume threshold."""
    student_window = Window.partitionBy("student_name").orderBy("study_date")
    daily_totals = totals_by_name(
        daily.filter(all_not_null("student_name", "study_date")), ["study_date"]
    )
    running_totals = daily_totals.select(
        "student_name",
        "study_date",
        count("*").over(student_window).alias("study_days"),
        *[F.sum(name).over(student_window).alias(name) for name in COUNT_COLUMNS],
    )
    milestones = lit(sorted(VOLUME_FLOORS.values())).cast("array<bigint>")
    return (
        running_totals.withColumn("milestone", explode(milestones))
        .filter("correct >= milestone")
        .groupBy("student_name", "milestone")
        .agg(
            expr("min(study_date) AS reached_on"),
            expr("min(study_days) AS study_days"),
            expr("min_by(questions, study_date) AS questions"),
        )
    )
