"""Readers for the integrated daily table in CSV format."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.functions.counts import to_count
from studytrail.functions.dates import to_day
from studytrail.schema import DAILY_SHEET
from studytrail.sources.exports import MISSING_MARKERS

# Disable `enforceSchema` so a part file with a mismatched header fails instead of being misread.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
}


def read_daily_cells(
    spark: SparkSession, path: str, by_period: bool = False
) -> DataFrame:
    """Read the output of `write_daily_sheet` as string columns, with empty cells as null.

    With `by_period`, the sheet is partitioned by `period_folder` and that column is included.
    """
    columns = {
        **DAILY_SHEET,
        **({"period_folder": "period_folder"} if by_period else {}),
    }
    schema = ", ".join(f"`{header}` string" for header in columns.values())
    sheet_df = spark.read.csv(path, schema, **_CSV_OPTIONS)
    cells_df = sheet_df.selectExpr(
        *[f"`{header}` AS {name}" for name, header in columns.items()]
    )
    return cells_df.fillna("", ["period_folder"]) if by_period else cells_df


def as_daily_records(cells_df: DataFrame) -> DataFrame:
    """Cast a daily sheet to the `daily_records` schema, replacing missing markers with null."""
    clean_df = cells_df.replace(
        list(MISSING_MARKERS), None, ["student_id", "student_name", "field"]
    )
    return clean_df.drop("accuracy_pct").withColumns(
        {
            "study_date": to_day("study_date"),
            "questions": to_count("questions"),
            "correct": to_count("correct"),
        }
    )


def read_daily_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 sheet (a file or a folder of part files) as a `daily_records` table.

    Staff edit these by hand, so columns are matched by header and extra columns are ignored.
    """
    required_cols = {
        name: header for name, header in DAILY_SHEET.items() if name != "accuracy_pct"
    }
    sheet_df = spark.read.csv(path, **_CSV_OPTIONS)
    return as_daily_records(
        sheet_df.select(*required_cols.values()).toDF(*required_cols)
    )
