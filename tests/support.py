"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from studytrail.queries import equivalent_sql, sql_with_shared_definitions
from studytrail.schema import TABLE_SCHEMAS
from studytrail.storage import paths

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

HEADER = "学籍番号,氏名,日付,時刻,分野,問題数,正答数"


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a schema like `name string, size bigint`."""
    types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark, schema: str, rows):
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(TABLE_SCHEMAS.get(schema, schema), rows))


def make_session_rows(*overrides: dict) -> list[dict]:
    """Build one synthetic session row per dict of overrides, with consecutive line numbers."""
    defaults = {
        "upload_id": 1,
        "period_folder": "week1",
        "student_id": "P00001",
        "student_name": "学生 甲",
        "date_raw": "2026/2/9",
        "time_raw": "09:00",
        "field": "algebra",
        "questions": "10",
        "correct": "5",
        "note": None,
    }
    return [
        {**defaults, "line_no": line_no, **override}
        for line_no, override in enumerate(overrides, 1)
    ]


def sessions(spark, *overrides: dict):
    return make_df(spark, "practice_sessions", make_session_rows(*overrides))


def daily(spark, *rows):
    """Create a single-day `daily_records` DataFrame from (name, field, questions, correct) rows."""
    records = [("P00001", name, date(2026, 2, 9), *rest) for name, *rest in rows]
    return make_df(spark, "daily_records", records)


def export_files(spark, contents: dict[str, str | bytes]):
    """Create an `export_files` DataFrame with modification times increasing in input order."""
    rows = [
        (
            path,
            datetime(2026, 2, 9, 0, minute),
            data.encode() if isinstance(data, str) else data,
        )
        for minute, (path, data) in enumerate(contents.items())
    ]
    return make_df(spark, "export_files", rows)


def excluded(spark, *names):
    return make_df(spark, "excluded_students", [(name, None) for name in names])


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


@contextmanager
def stopping_before_publishing(path_part: str = ""):
    """Inject and expect a failure after outputs are written but before they are marked published."""
    original_write_text = paths.write_text

    def fail_or_write(spark, path, text):
        if path_part in path:
            raise RuntimeError("stopped")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(paths, "write_text", fail_or_write)
        yield


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@contextmanager
def touching_only_the_last_week(root: str):
    """Assert that the block writes to the latest week's partition and reads or writes no other."""
    files = list(local(root).rglob("part=*/*.parquet"))
    latest_partition = max(path.parent.name for path in files)
    backups = {
        path: path.read_bytes()
        for path in files
        if path.parent.name != latest_partition
    }
    assert backups
    for path in backups:
        path.write_bytes(b"unreadable on purpose")
    yield
    new_files = set(local(root).rglob("part=*/*.parquet")).difference(files)
    assert {path.parent.name for path in new_files} == {latest_partition}
    for path, content in backups.items():
        path.write_bytes(content)


def read_csv(path: Path) -> list[list[str]]:
    """Read all rows of a CSV file, including the header."""
    return list(
        csv.reader(io.StringIO(path.read_bytes().decode("utf-8-sig"), newline=""))
    )


def read_sheet(folder: str) -> list[list[str]]:
    """Read the rows of a sheet's part files in file name order, skipping headers."""
    return [
        row
        for part in sorted(local(folder).glob("*.csv"))
        for row in read_csv(part)[1:]
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def expected_rows(query, data_dir: str) -> list[tuple]:
    """Run a query's equivalent DuckDB SQL and return the rows."""
    return run_sql(data_dir, equivalent_sql(query))[1]


def run_sql_with_shared_definitions(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement that uses the queries' shared SQL definitions and return the rows."""
    return run_sql(data_dir, sql_with_shared_definitions(statement))[1]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _rounded_repr(value):
    if isinstance(value, tuple):
        return tuple(map(_rounded_repr, value))
    return repr(round(value, 4) + 0.0 if isinstance(value, int | float) else value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows match in any order, within floating-point tolerance."""
    actual, expected = (Counter(map(_to_hashable, rows)) for rows in (actual, expected))
    extra = sorted(
        (actual - expected).elements(), key=lambda row: repr(_rounded_repr(row))
    )
    missing = sorted(
        (expected - actual).elements(), key=lambda row: repr(_rounded_repr(row))
    )
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert len(extra) == len(missing) and not mismatches, (
        f"{len(extra)} unexpected and {len(missing)} missing rows, such as "
        f"{mismatches[:2] or (extra[:2], missing[:2])}"
    )
