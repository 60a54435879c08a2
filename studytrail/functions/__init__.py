"""Column expressions for names, counts, dates, scores and text. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Return whether all the columns are non-null. Unlike `dropna`, allows predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))
