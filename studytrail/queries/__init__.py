"""Predefined queries over a directory of input tables, with one package per topic.

A query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write
also accept an `output` root, which defaults to a new directory under `spark.checkpoint.dir`.
Queries expressible in SQL have a DuckDB equivalent alongside the code, and tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    topics = [
        import_module(f"{__name__}.{topic.name}")
        for topic in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for topic in topics
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and name[0] != "_"
    }


def sql_with_shared_definitions(statement: str) -> str:
    """Prepend the definitions in `shared_terms.sql` to a DuckDB statement."""
    shared_sql = (resources.files(__name__) / "shared_terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over views of the input tables, or None if unavailable."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return (
        sql_with_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )
