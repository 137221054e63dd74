"""Declarative data quality checks on built models. Failures are reported; no rows are dropped."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import row_count
from beatlake.operators.frames import union_all

CHECK_RESULTS_SCHEMA = (
    "model string, column_name string, check_name string, "
    "rows_checked bigint, failures bigint, passed boolean"
)


@dataclass(frozen=True, order=True)
class Check:
    """A ``unique`` (ignoring nulls) or ``not_null`` constraint on a model column."""

    model: str
    column: str
    name: str

    def __post_init__(self) -> None:
        if self.name not in ("unique", "not_null"):
            raise ValueError(f"unknown check {self.name!r}")


def get_failing_rows(check: Check, df: DataFrame) -> DataFrame:
    """Return the rows that fail a check: nulls for ``not_null``, duplicates for ``unique``."""
    value = F.col(check.column)
    if check.name == "not_null":
        return df.filter(value.isNull())
    counts = df.filter(value.isNotNull()).groupBy(check.column).count()
    duplicates = counts.filter(F.col("count") > 1)
    return df.join(duplicates, check.column, "left_semi").select(df.columns)


def run_checks(
    checks: Sequence[Check], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check with its failure count. Checks on the same column share a scan."""
    by_column = groupby(sorted(checks), lambda check: (check.model, check.column))
    return union_all(
        _check_column(read_model(model), model, column, [check.name for check in group])
        for (model, column), group in by_column
    )


def _check_column(
    df: DataFrame, model: str, column: str, check_names: Sequence[str]
) -> DataFrame:
    # Without a uniqueness check, it is enough to group by whether the value is null.
    value = (
        F.col(column)
        if "unique" in check_names
        else F.when(F.col(column).isNotNull(), True)
    )
    is_null = F.col("value").isNull()
    totals = (
        df.groupBy(value.alias("value"))
        .agg(row_count())
        .agg(
            F.sum("records").alias("rows_checked"),
            F.count_if(~is_null & (F.col("records") > 1)).alias("unique"),
            F.sum(F.when(is_null, F.col("records"))).alias("not_null"),
        )
        .fillna(0)
    )
    return totals.unpivot(
        "rows_checked", list(check_names), "check_name", "failures"
    ).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        "check_name",
        "rows_checked",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
