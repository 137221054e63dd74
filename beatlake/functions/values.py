"""Value conventions and column helpers shared by jobs and reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.text import sql_name

# Sentinel for an unrecorded victim age in the clean and staging tables.
UNKNOWN_AGE = 9999

FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")


def unknown_age_to_null(age: Column | str) -> Column:
    """Replace the sentinel age with null so aggregates skip it. Zero and negative ages are kept."""
    return F.nullif(age, F.lit(UNKNOWN_AGE))


def invalid_age_to_null(age: Column) -> Column:
    """Replace zero, negative and sentinel ages with null."""
    return F.when((age > 0) & (age != UNKNOWN_AGE), age)


def arrest_label(arrested: Column) -> Column:
    """Map an arrest flag to its dashboard label, preserving nulls."""
    return F.when(arrested, "arrested").when(~arrested, "no arrest")


def row_count() -> Column:
    """Return the row count aggregate used by most reports, aliased as ``records``."""
    return F.count("*").alias("records")


def once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive ``withColumn`` expression in downstream filters.

    Spark inlines a projected expression into every later filter on it, evaluating it several
    times per row. Generator output is not inlined, so ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def to_canonical_strings(dtypes: Sequence[tuple[str, str]]) -> list[Column]:
    """Cast columns of any type to strings that are equal if and only if the values are equal.

    Adding zero normalizes -0.0 to 0.0, so both produce the same string.
    """
    return [
        F.expr(
            f"CAST({sql_name(name)}{' + 0' if dtype in ('float', 'double') else ''} AS string)"
        )
        for name, dtype in dtypes
    ]


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Build a row fingerprint from two 64-bit hashes of the given columns.

    Rows that ``distinct`` treats as equal (nulls, NaNs, signed zeros) get equal hashes. Spark's
    hash skips nulls, so a null bitmask is hashed too. The second hash uses a different seed and
    reverses the column order, which makes it independent of the first.
    """
    quoted_columns = [sql_name(column) for column in columns]
    null_masks = [
        " + ".join(
            f"IF({column} IS NULL, {1 << bit}L, 0L)" for bit, column in enumerate(chunk)
        )
        for chunk in (
            quoted_columns[start : start + 62]
            for start in range(0, len(quoted_columns), 62)
        )
    ]
    forward_hash = F.expr(f"xxhash64({', '.join(null_masks + quoted_columns)})")
    reverse_hash = F.expr(
        f"xxhash64(2, {', '.join(null_masks + quoted_columns[::-1])})"
    )
    return dict(zip(FINGERPRINT_COLUMNS, (forward_hash, reverse_hash), strict=True))
