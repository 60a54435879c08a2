"""Trends in student progress, study habits and retention."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import trends
from studytrail.sources.tables import Tables


def weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's week-over-week practice volume and accuracy."""
    return trends.weekly_progress(Tables(spark, data_dir).daily)


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week transitions between evaluation levels, including dropouts."""
    tables = Tables(spark, data_dir)
    return trends.level_transitions(tables.daily, tables.excluded)


def persistent_weak_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who remain behind the school average in a field for at least three weeks."""
    tables = Tables(spark, data_dir)
    return trends.persistent_weak_fields(
        trends.compute_weekly_gaps(tables.daily, tables.excluded)
    )


def advice_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether students practise the field recommended for review and close the score gap."""
    tables = Tables(spark, data_dir)
    return trends.advice_follow_up(
        trends.compute_weekly_gaps(tables.daily, tables.excluded)
    )


def field_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and active students per field, with rolling seven-day metrics."""
    return trends.field_daily_trend(Tables(spark, data_dir).sessions)


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's longest streak of consecutive school days with practice."""
    return trends.study_streaks(Tables(spark, data_dir).sessions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each starting-period cohort who are still active in later periods."""
    tables = Tables(spark, data_dir)
    return trends.cohort_retention(tables.daily, tables.sessions, tables.periods)


def volume_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each student reached 60, 120 and 180 cumulative correct answers."""
    return trends.volume_milestones(Tables(spark, data_dir).daily)
