"""Predefined jobs and reports over a data folder, each a function of `(spark, data_folder)`.

A data folder holds the input tables as `<name>.parquet`; the README lists them. Queries that
publish tables do so in a new lake inside `spark.checkpoint.dir` and return what they read back.

`sql/` contains equivalent DuckDB SQL for most queries, which the tests compare results against. A
CTE defined in a statement also shadows the table of the same name in the statements it includes.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = ("layers", "files", "changes", "quality", "reports", "learned", "steps")


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str | None:
    """Return the expanded SQL for a query, or None if it has no SQL file."""
    file = resources.files(__name__) / "sql" / f"{name}.sql"
    return expand_sql(file.read_text(encoding="utf-8")) if file.is_file() else None


def expand_sql(sql: str) -> str:
    """Replace each `@name` macro with the contents of `sql/name.sql`, in parentheses.

    `@name` expands to a subquery. `@name(a, b)` expands to an expression, with a and b substituted
    for the `$1` and `$2` placeholders.
    """

    def expand_macro(macro: re.Match) -> str:
        arguments = (macro[2] or "").split(",")
        body = re.sub(
            r"\$(\d)",
            lambda match: arguments[int(match[1]) - 1],
            equivalent_sql(macro[1]),
        )
        return f"(\n{body.rstrip()}\n)"

    return re.sub(r"@(\w+)(?:\(([^()]*)\))?", expand_macro, sql)
