"""Builders for small test inputs. All reports, addresses and links in the tests are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatlake.plans.lake import Lake
from beatlake.sources.spec import Field, Source
from beatlake.sources.tables import SCHEMAS

# A row is a sequence of values in schema order, or a mapping in which omitted columns are null.
Rows = Iterable[Sequence | Mapping]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        x if isinstance(x, Mapping) else dict(zip(arrow_schema.names, x)) for x in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, expr: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression on a ``value`` column containing the given values."""
    df = make_df(spark, f"value {data_type}", ([value] for value in values))
    return [row[0] for row in df.select(expr).collect()]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(name).collect()), key=lambda x: (x is None, x)
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_report(source: Source, event_time: str | datetime | None, **values) -> dict:
    """Build a report at an ISO timestamp from values keyed by common field or source column."""
    timestamp = (
        datetime.fromisoformat(event_time)
        if isinstance(event_time, str)
        else event_time
    )
    formats = {"d-MMM-yy": "%d-%b-%y", "M/d/yyyy": "%m/%d/%Y"}
    date_str = timestamp and timestamp.strftime(
        formats.get(source.date_format.pattern, "%m/%d/%Y %I:%M:%S %p")
    )
    source_values = {
        source.common.get(name, name): value for name, value in values.items()
    }
    return {source.date_column: date_str, **source_values}


def reports(spark: SparkSession, source: Source, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of reports with the source's schema."""
    return make_df(spark, source.schema, rows)


def make_csv_lines(fields: Sequence[Field], *rows: Mapping | str) -> list[str]:
    """Return a CSV header followed by one line per row. String rows are used verbatim."""

    def format_line(values: Iterable) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue()

    data_lines = [
        x if isinstance(x, str) else format_line(x.get(f.name) for f in fields)
        for x in rows
    ]
    return [format_line(field.header for field in fields), *data_lines]


def make_line_rows(
    lines_by_path: Mapping[str, Sequence[str]], start: int = 1, step: int = 1
) -> list[tuple]:
    """Flatten each file's lines into (path, line number, text) rows."""
    return [
        (path, start + index * step, line)
        for path, lines in lines_by_path.items()
        for index, line in enumerate(lines)
    ]


def local_path(uri: str) -> Path:
    """Convert a Hadoop-style ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def write_landing_file(
    lake: Lake, source: Source, name: str, lines: Sequence[str]
) -> str:
    """Put a file into a city's landing folder, as a downloader would, and return its path."""
    path = local_path(lake.folder / f"{source.landing_prefix}{name}")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return f"{source.landing_prefix}{name}"
