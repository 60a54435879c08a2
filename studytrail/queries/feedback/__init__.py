"""Student feedback relative to the school average: scorecards, comments, advice and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.operators import profiles
from studytrail.schema import COUNT_COLUMNS
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path
from studytrail.storage.versions import publish_table

# Default report heading and date (autumn term).
PERIOD_LABEL = "2025年10月〜11月"
REPORT_DATE = date(2025, 12, 1)


def _load_scores(tables: Tables) -> DataFrame:
    return profiles.compare_to_baseline(
        profiles.field_totals(tables.daily, tables.excluded)
    )


def _load_profiles(tables: Tables) -> DataFrame:
    return profiles.build_student_profiles(_load_scores(tables))


def field_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the school average per field, used as the baseline for all feedback."""
    tables = Tables(spark, data_dir)
    return profiles.compute_field_baseline(
        profiles.totals_by_name(tables.daily, ["field"], tables.excluded)
    )


def shared_account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how shared accounts skew each school average and how many ratings they change."""
    tables = Tables(spark, data_dir)
    return profiles.shared_account_impact(
        profiles.field_totals(tables.daily, tables.excluded)
    )


def field_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student to the school average per practised field, highest score first."""
    return profiles.build_field_scorecard(_load_scores(Tables(spark, data_dir)))


def student_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a nested record per student with totals, field scores and weak and strong fields."""
    tables = Tables(spark, data_dir)
    profiles_df = profiles.with_identity(
        _load_profiles(tables), tables.daily
    ).selectExpr(
        "student_name",
        "student_id",
        *COUNT_COLUMNS,
        "accuracy_pct",
        "field_scores",
        "weak.field AS weak_fields",
        "strong.field AS strong_fields",
    )
    return publish_table(
        profiles_df, output or new_scratch_path(spark, "profiles"), "profiles"
    )


def field_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's top three and bottom three fields relative to the school average."""
    return profiles.field_highlights(_load_profiles(Tables(spark, data_dir)))


def field_support_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who need support, by field and evaluation level."""
    return profiles.field_support_needs(_load_profiles(Tables(spark, data_dir)))


def refresh_changed_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who need a new report because late sessions changed their assessment."""
    tables = Tables(spark, data_dir)
    return profiles.find_changed_assessments(
        tables.daily, tables.sessions, tables.excluded
    )
