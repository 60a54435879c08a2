"""Rules that select the export files each job reads.

An export tree has one folder per period. The four file-reading jobs each select a different
subset of it and apply different validation, which is why their totals can differ.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    contains,
    endswith,
    expr,
    lit,
    rlike,
    size,
    substring_index,
    when,
)

from studytrail.schema import EXPORT_HEADERS

# File name substrings: the exporter's "filtered study log" and the file manager's "copy".
FILTERED_EXPORT_MARKER = "学習記録_フィルター済み_"
COPY_MARKER = "コピー"

STUDENT_FOLDER = "student_data"


def is_csv() -> Column:
    return endswith("file_path", lit(".csv"))


def period_folder() -> Column:
    """Return the first folder of the path, or null for a file at the root."""
    return when(contains("file_path", lit("/")), substring_index("file_path", "/", 1))


def with_period_prefix(files_df: DataFrame, period: str) -> DataFrame:
    """Prefix the paths from a single week's folder with `period` to match the export tree layout."""
    return files_df.withColumn("file_path", concat(lit(f"{period}/"), "file_path"))


def name_contains(substring: str) -> Column:
    return contains(substring_index("file_path", "/", -1), lit(substring))


def _path_matches(regex: str) -> Column:
    return rlike("file_path", lit(rf"^{regex}\z"))


def in_period_folder() -> Column:
    """Check whether the file is directly under a period folder."""
    return _path_matches("[^/]*/[^/]*")


def in_student_folder() -> Column:
    """Check whether the file is directly under a period's student data folder."""
    return _path_matches(f"[^/]*/{STUDENT_FOLDER}/[^/]*")


def has_columns(*names: str) -> Column:
    """Check whether a parsed file's header contains all the given data columns."""
    required_headers = lit([EXPORT_HEADERS[name] for name in names])
    return size(array_except(required_headers, "header")) == 0


@dataclass(frozen=True)
class FileRule:
    """A job's path filter and validation requirements for CSV files."""

    job: str
    picks: Callable[[], Column]
    utf8_only: bool = True
    required_columns: tuple[str, ...] = ()

    def skip_reason(self) -> Column:
        """Return the reason the job skips a parsed file, or null if the file is valid."""
        reasons = ["defect"]
        if self.utf8_only:
            reasons.append(when(expr("encoding != 'utf-8'"), "not_utf8"))
        if self.required_columns:
            reasons.append(
                when(~has_columns(*self.required_columns), "missing_columns")
            )
        return coalesce(*reasons)


ALL_CSV_FILES = FileRule("by_id", is_csv, utf8_only=False)
TOP_LEVEL_FILES = FileRule("organize", in_period_folder)
FILTERED_EXPORTS = FileRule(
    "by_name", lambda: in_period_folder() & name_contains(FILTERED_EXPORT_MARKER)
)
SUMMARY_FILES = FileRule(
    "summarize",
    lambda: (in_period_folder() & ~name_contains(COPY_MARKER)) | in_student_folder(),
    required_columns=("student_name", "field"),
)
JOB_RULES = (ALL_CSV_FILES, TOP_LEVEL_FILES, FILTERED_EXPORTS, SUMMARY_FILES)


def files_matching(pattern: str) -> FileRule:
    """Build a rule for readable CSV files whose path matches a glob such as `week1/*.csv`.

    `*` and `?` match within one path segment, and `**/` matches any number of folders.
    """
    wildcards = {"**/": "(?:[^/]*/)*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.split(r"(\*\*/|\*|\?)", pattern)
    regex = "".join(wildcards.get(token, re.escape(token)) for token in tokens)
    return FileRule(pattern, lambda: _path_matches(regex), utf8_only=False)
