"""Pattern mining and forecasting queries over the daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studytrail.models import associations, neighbours
from studytrail.models.rasch import fit_rasch
from studytrail.models.vectors import build_gap_vectors
from studytrail.operators.profiles import (
    compare_to_baseline,
    field_totals,
    build_student_profiles,
)
from studytrail.plans import training
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path

# Default start date of the holdout period for forecasts: two weeks before the end
# of the autumn term.
CUTOFF = date(2025, 11, 17)


def _load_field_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_totals(Tables(spark, data_dir).daily)


def field_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between field scores across students."""
    return associations.field_score_correlation(_load_field_totals(spark, data_dir))


def weak_field_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of weak fields, for planning joint classes."""
    tables = Tables(spark, data_dir)
    scores = compare_to_baseline(field_totals(tables.daily, tables.excluded))
    return associations.weak_field_combinations(build_student_profiles(scores))


def similar_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five neighbours with similar score gaps for each student, for forming study groups."""
    return neighbours.find_similar_students(
        build_gap_vectors(_load_field_totals(spark, data_dir)).students
    )


def ability_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Rasch model and return field difficulty and difficulty-adjusted ability as odds."""
    return fit_rasch(_load_field_totals(spark, data_dir)).odds()


def student_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each student to one of six clusters based on their strengths and weaknesses."""
    output = output or new_scratch_path(spark, "clusters")
    return training.cluster_students(Tables(spark, data_dir).daily, output).table(
        "members"
    )


def at_risk_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each student's risk of falling below the pass mark, using data before the cutoff."""
    output = output or new_scratch_path(spark, "risk")
    return training.forecast_risk(Tables(spark, data_dir).daily, output, cutoff).table(
        "forecasts"
    )


def predict_field_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each student's accuracy in every field, to recommend what to practise next."""
    output = output or new_scratch_path(spark, "scores")
    run = training.predict_field_scores(Tables(spark, data_dir).daily, output, cutoff)
    return run.table("predictions").select(
        "student_name", "field", "earlier_questions", "predicted_pct", "later_pct"
    )
