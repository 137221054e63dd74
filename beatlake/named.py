"""Discover named queries and their reference SQL.

A named query is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries``
module. If it can be expressed in SQL, ``sql/<name>.sql`` next to that module contains the
equivalent DuckDB query over the data directory's tables. The tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "geo",
    "learning",
    "streaming",
)

# The files in ``operators/sql`` that define the CTEs shared by all reference queries.
SHARED_RELATIONS = ("incidents", "csv_records")


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [
        import_module(f"beatlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_duckdb_sql(query: Query) -> bool:
    """Return whether the query has a reference SQL file."""
    return _get_sql_path(query).is_file()


def build_duckdb_sql(query: Query) -> str:
    """Build a self-contained DuckDB statement for the query."""
    shared_sql_dir = files("beatlake.operators") / "sql"
    ctes = ",\n".join(
        (shared_sql_dir / f"{name}.sql").read_text("utf-8") for name in SHARED_RELATIONS
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{_get_sql_path(query).read_text('utf-8')})"


def _get_sql_path(query: Query):
    package, _, _ = query.__module__.rpartition(".")
    return files(package) / "sql" / f"{query.__name__}.sql"
