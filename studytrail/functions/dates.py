"""Parse dates and timestamps from raw text, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnotnull,
    isnull,
    lit,
    replace,
    rlike,
    substring_index,
    trunc,
    when,
)

from studytrail.functions import ColumnOrName

# Matches the years 1678 to 2261; dates outside this range are treated as typos.
_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_DATE_PATTERN = rf"^{_YEAR_PATTERN}(?:/\d\d?/\d\d?(?: {_TIME_PATTERN})?|-\d\d?-\d\d?)\z"
_SLASH_DATE_PATTERN = rf"^{_YEAR_PATTERN}/\d\d?/\d\d?\z"


def _to_iso_string(date_text: ColumnOrName, pattern: str) -> Column:
    iso_date = replace(substring_index(date_text, " ", 1), lit("/"), lit("-"))
    return when(rlike(date_text, lit(pattern)), iso_date)


def to_day(date_text: ColumnOrName = "date_raw") -> Column:
    """Parse a y/m/d date (with an optional time) or a y-m-d date; otherwise return null."""
    return _to_iso_string(date_text, _DATE_PATTERN).try_cast("date")


def to_slash_day(date_text: ColumnOrName = "date_raw") -> Column:
    """Parse a y/m/d date with no trailing text; otherwise return null."""
    return _to_iso_string(date_text, _SLASH_DATE_PATTERN).try_cast("date")


def is_bad_date(date_text: ColumnOrName = "date_raw") -> Column:
    """Return whether the text fails to parse as a date. False for null."""
    return isnotnull(date_text) & isnull(to_day(date_text))


def parse_timestamp(
    date_text: ColumnOrName = "date_raw", time_text: ColumnOrName = "time_raw"
) -> Column:
    """Combine a date and an h:mm or h:mm:ss time as `timestamp_ntz`; null unless both parse."""
    time = when(
        rlike(time_text, lit(rf"^{_TIME_PATTERN}\z")), concat(lit(" "), time_text)
    )
    return concat(_to_iso_string(date_text, _DATE_PATTERN), time).try_cast(
        "timestamp_ntz"
    )


def week_start(day: ColumnOrName = "study_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")
