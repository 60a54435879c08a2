"""Queries that publish CSV reports, matrices and per-student files for staff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import rollups
from studytrail.plans import publishing
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import materialize, new_scratch_path

_PER_WEEK = ["week_start"]


def publish_daily_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the daily table as CSV and read it back in file order."""
    output = output or new_scratch_path(spark, "sheet")
    csv_df = publishing.publish_daily_csv(
        Tables(spark, data_dir).daily, output, date.today()
    )
    return csv_df.selectExpr(
        "row_no",
        "student_id",
        "student_name",
        "study_date AS date_text",
        "field",
        "bigint(questions) AS questions",
        "bigint(correct) AS correct",
        "accuracy_pct AS accuracy_text",
    )


def publish_sorted_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all cleaned sessions, ranked by name, date string and time string."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "sorted")
    return publishing.publish_sorted_sessions(tables.sessions, tables.excluded, output)
