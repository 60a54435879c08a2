"""Parse question and answer counts from raw text and aggregate them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit, when

from studytrail.functions import ColumnOrName, as_column

# A plain cast would also accept "7d", "NaN" and hexadecimal floats.
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_IMPLAUSIBLE_COUNT = 1e9


def count_value(text: ColumnOrName) -> Column:
    """Parse decimal text as a double, returning null if missing, malformed or out of range."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < _IMPLAUSIBLE_COUNT), number
    )


def to_count(text: ColumnOrName) -> Column:
    """Parse a count, truncating toward zero. Invalid and null values become 0."""
    return coalesce(count_value(text).cast("bigint"), lit(0))


def is_junk(text: ColumnOrName) -> Column:
    """Return whether the text is a malformed or out-of-range number. False for null."""
    return isnotnull(text) & isnull(count_value(text))


def sum_columns(*col_names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name. All-null groups sum to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def row_count(alias: str) -> Column:
    """Build a row count aggregate with the given alias."""
    return expr(f"count(*) AS {alias}")
