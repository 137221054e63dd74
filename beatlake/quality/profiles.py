"""Column profiling for inspecting raw data before any processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.text import is_blank, sql_name, normalize_whitespace
from beatlake.functions.values import to_canonical_strings, fingerprint, row_count
from beatlake.operators.frames import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls, blanks and exact distinct values per column, and duplicate rows in the table.

    The table is scanned once. Each row is exploded into one value per column plus a row
    fingerprint, and these are partially aggregated before the shuffle.
    """
    column_values = to_canonical_strings(df.dtypes)
    row_fingerprint = F.concat_ws(",", *fingerprint(df.columns).values())
    value, records = F.col("value"), F.col("records")
    column_stats = (
        df.select(
            F.posexplode(F.array(*column_values, row_fingerprint)).alias(
                "index", "value"
            )
        )
        .groupBy("index", "value")
        .agg(row_count())
        .groupBy("index")
        .agg(
            F.sum(records).alias("total_rows"),
            F.sum(F.when(value.isNull(), records)).alias("null_rows"),
            F.sum(F.when(is_blank(value), records)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
        )
    )
    column_lookup = create_literal_df(
        df.sparkSession, enumerate([*df.columns, None]), "index int, column_name string"
    )
    distinct_rows = F.max_by("distinct_values", "index").over(
        Window.partitionBy("total_rows")
    )
    return (
        column_lookup.join(column_stats, "index", "left")
        .fillna(0)
        .select(
            "column_name",
            "total_rows",
            (F.col("total_rows") - distinct_rows).alias("repeated_rows"),
            "null_rows",
            "blank_rows",
            "distinct_values",
        )
        .dropna(subset=["column_name"])
    )


def compute_fill_rates_by_year(df: DataFrame) -> DataFrame:
    """Compute each column's non-null rate per year and its year-over-year change.

    A ``step`` near 1 or -1 marks the year the publisher started or stopped populating the column.
    """
    columns = df.drop("timestamp").columns
    non_null_counts = F.create_map(
        [x for name in columns for x in (F.lit(name), F.count(sql_name(name)))]
    )
    prior_year_window = (
        Window.partitionBy("column_name").orderBy("yr").rangeBetween(-1, -1)
    )
    return (
        df.groupBy(F.year("timestamp").alias("yr"))
        .agg(row_count(), non_null_counts.alias("filled"))
        .select(
            "yr", "records", F.explode("filled").alias("column_name", "filled_rows")
        )
        .withColumn("share", F.col("filled_rows") / F.col("records"))
        .withColumn("step", F.col("share") - F.first("share").over(prior_year_window))
    )


def profile_normalised_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows and raw variants of each whitespace-normalized value in ``columns``."""
    records = F.col("records")
    changed_count = F.when(
        F.col("raw_value") != F.col("tidy_value"), records
    ).otherwise(0)
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(row_count())
        .withColumn("tidy_value", normalize_whitespace("raw_value"))
        .groupBy("column_name", "tidy_value")
        .agg(
            F.sum(records).alias("records"),
            F.sum(changed_count).alias("changed_rows"),
            F.count("*").alias("spellings"),
        )
    )
