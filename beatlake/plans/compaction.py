"""Compact the small files that repeated loads leave in month partitions, without changing the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.storage.months import MONTH_COLUMNS, Month, MonthFolders
from beatlake.storage.scratch import materialize

ROWS_PER_FILE = 1_000_000


def compact(
    partitions: MonthFolders, rows_per_file: int = ROWS_PER_FILE
) -> list[Month]:
    """Compact each complete month into the fewest files of at most ``rows_per_file`` rows.

    Skips months that are already compacted and returns those that were rewritten. Pending work
    from an interrupted run is finished first.
    """
    partitions.finish_pending()
    files_by_month = partitions.files(partitions.complete())
    if not files_by_month:
        return []
    file_stats = materialize(
        _count_rows_per_file(_with_file_name(partitions.read(files_by_month))),
        "file-sizes",
    )
    month_stats = file_stats.groupBy(*MONTH_COLUMNS).agg(F.sum("rows"), F.max("rows"))

    months_to_compact = []
    for year, zmonth, total_rows, max_file_rows in sorted(month_stats.collect()):
        month = Month(year, int(zmonth))
        has_excess_files = (
            total_rows <= (len(files_by_month[month]) - 1) * rows_per_file
        )
        if has_excess_files or max_file_rows > rows_per_file:
            months_to_compact.append(month)
    if months_to_compact:
        stored_df = partitions.with_stored_columns(months_to_compact).read(
            months_to_compact
        )
        partitions.rewrite(
            _assign_file_numbers(stored_df, file_stats, rows_per_file),
            months_to_compact,
            rows_per_file,
        )
    return months_to_compact


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("old_file", F.col("_metadata.file_name"))


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return each file's row count and its row offset within the month."""
    cumulative_window = Window.partitionBy(*MONTH_COLUMNS).orderBy("old_file")
    row_counts = df.groupBy(*MONTH_COLUMNS, "old_file").agg(F.count("*").alias("rows"))
    return row_counts.withColumn(
        "rows_before", F.sum("rows").over(cumulative_window) - F.col("rows")
    )


def _assign_file_numbers(
    df: DataFrame, file_stats: DataFrame, rows_per_file: int
) -> DataFrame:
    """Add ``file_no``, the number of each row's output file.

    A row's position in its month is its file's offset plus its row index. This fills files
    exactly, is deterministic across retries and avoids sorting a month in a single task.
    """
    indexed_df = _with_file_name(df).withColumn(
        "row_in_file", F.col("_metadata.row_index")
    )
    offsets = file_stats.drop("rows")
    return (
        indexed_df.join(offsets, [*MONTH_COLUMNS, "old_file"])
        .withColumn(
            "file_no", F.expr(f"(rows_before + row_in_file) DIV {rows_per_file}")
        )
        .drop("old_file", "rows_before", "row_in_file")
    )
