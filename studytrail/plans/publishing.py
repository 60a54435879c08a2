"""Jobs that publish one view of the stored sessions or of the daily table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from studytrail.functions.scores import accuracy, round_to_tenth
from studytrail.operators import identity
from studytrail.operators.cohort import kept_sessions
from studytrail.operators.copies import distinct_sessions
from studytrail.operators.matrices import Matrix
from studytrail.operators.ordering import (
    number_csv_rows,
    number_parquet_rows,
    row_numbers_to_ranks,
)
from studytrail.schema import COUNT_COLUMNS
from studytrail.sinks.matrix_sheets import write_matrix_sheets
from studytrail.sinks.sheets import BROWSING_ORDER, DAILY_SHEET_NAME, write_daily_sheet
from studytrail.sources.daily_sheets import read_daily_cells
from studytrail.storage.versions import Version, publish, publish_table


def publish_daily_csv(daily: DataFrame, output: str, run_date: date) -> DataFrame:
    """Publish the daily table as a sorted CSV sheet named after the run date.

    Returns the cells as read back from the written files, with their `row_no`.
    """
    export_df = daily.fillna(0, list(COUNT_COLUMNS)).withColumn(
        "accuracy_pct", round_to_tenth(accuracy())
    )
    with publish(daily.sparkSession, output) as version:
        sheet_path = version.path(f"{DAILY_SHEET_NAME}_{run_date}")
        write_daily_sheet(export_df, sheet_path)
    return number_csv_rows(read_daily_cells(version.spark, sheet_path), "row_no")


def publish_sorted_sessions(
    sessions: DataFrame, excluded: DataFrame | None, output: str
) -> DataFrame:
    """Publish cleaned sessions globally sorted by name, raw date and raw time.

    The sort order holds across files read in filename order. Returns the sessions with a
    `sort_rank`; sessions with equal sort keys share a rank.
    """
    cleaned = kept_sessions(distinct_sessions(sessions), excluded)
    detail_cols = ["field", *COUNT_COLUMNS, "note"]
    # Sort on the remaining columns too, so a skewed sort key can span several partitions.
    sorted_sessions = cleaned.orderBy(
        *map(asc_nulls_last, BROWSING_ORDER), "student_id", *detail_cols
    )
    columns = ["student_name", "student_id", "date_raw", "time_raw", *detail_cols]
    published = publish_table(sorted_sessions.select(*columns), output, "sessions")
    numbered = number_parquet_rows(published, "sort_rank")
    return row_numbers_to_ranks(numbered, "sort_rank", BROWSING_ORDER).select(
        "sort_rank", *columns
    )


def publish_matrix(matrix: Matrix, output: str) -> Version:
    """Publish a matrix as wide CSV sheets under `matrices/`."""
    with publish(matrix.lines.sparkSession, output) as version:
        write_matrix_sheets(matrix, version.path("matrices"))
    return version


def publish_unified_ids(sessions: DataFrame, output: str) -> Version:
    """Resolve a canonical ID for each bare name and apply it to the sessions.

    Writes the mapping to `ids` and all sessions to `sessions`.
    """
    normalized = identity.normalize_by_bare_name(
        sessions.withColumn("raw_name", col("student_name"))
    )
    with publish(sessions.sparkSession, output) as version:
        canonical_ids = version.save(
            "ids",
            identity.resolve_canonical_ids(
                identity.count_identity_variants(normalized)
            ),
        )
        unified = identity.apply_canonical_ids(normalized, canonical_ids).withColumn(
            "student_name", col("raw_name")
        )
        version.save("sessions", unified.drop("raw_name"))
    return version


def publish_unified_names(sessions: DataFrame, output: str) -> Version:
    """Resolve a canonical name for each short ID and apply it to that ID's sessions.

    Writes the mapping to `names` and the updated sessions to `sessions`.
    """
    normalized = identity.normalize_by_short_id(sessions)
    with publish(sessions.sparkSession, output) as version:
        canonical_names = version.save(
            "names",
            identity.resolve_canonical_names(
                identity.count_identity_variants(normalized)
            ),
        )
        version.save(
            "sessions", identity.apply_canonical_names(normalized, canonical_names)
        )
    return version
