"""Synthetic documents for the corpus tests."""

import random
import re
from pathlib import Path

import duckdb

from studytrail.llm.queries import equivalent_sql
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc row score weight key digest fingerprint size origin draw owner place lines "
    "numbers removed token toxic blocks part keeper a.b"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark, rows, source: str | None = "web"):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, *(rest or [source]), len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows)


def with_clashing_columns(df):
    names = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, blank and very long text, duplicates, and null or repeated IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b"),
        (9004, random_text(9004, 60_000)),
        (9005, "x" * 200_000),
        (9006, random_text(9006, 30)),
        (9006, random_text(9006, 30)),
        (9007, random_text(9007, 30)),
        (9007, random_text(9008, 30)),
        (None, random_text(9009, 30)),
        (None, "ÉCOLE İstanbul 学生　甲 \U0001f600 a\x00b"),
    ]


def whitespace_tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def sql_rows(query, data_dir: str) -> list[tuple]:
    """Run the query's equivalent SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(equivalent_sql(query)).fetchall()
