"""Helpers for comparing query results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb

from beatlake.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    columns: Sequence[str], rows: Iterable[Sequence], query: str, data_dir: str
) -> None:
    """Assert that the column names and rows match the result of the SQL query."""
    expected_columns, expected_rows = run_sql(query, data_dir)
    assert list(columns) == expected_columns, f"{list(columns)} != {expected_columns}"
    assert_same_rows(rows, expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    actual_counts = Counter(map(_round_floats, actual))
    expected_counts = Counter(map(_round_floats, expected))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def _rows_match(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_values_match, left, right))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _round_floats(row: Sequence) -> tuple:
    return tuple(
        f"{value + 0:.9g}" if isinstance(value, float) else value for value in row
    )


def _sort_key(row: Sequence) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(
        _round_floats(row)
    )
