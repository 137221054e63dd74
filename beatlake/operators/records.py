"""Parse CSV fields into a city's typed columns.

Fields are mapped to columns by position, using the layout selected by the file path. Header names
are ignored. All fields are first read as strings, because Spark's own conversion would also
accept ``NaN``, ``1.5f`` or padded numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.csv_text import CSV_DIALECT, leading_fields, cast_field
from beatlake.functions.text import sql_name
from beatlake.operators.frames import union_all
from beatlake.sources.spec import Field, Layout, Source

# Spark's CSV parser fails on a line with this many fields. Such a line has at least as many bytes.
MAX_PARSER_COLUMNS = 20_480


def get_field_columns(width: int) -> list[str]:
    """Return the names of the *field columns*, which hold a record's raw strings by position."""
    return [f"field_{index}" for index in range(width)]


def get_fields_schema(source: Source) -> str:
    """Return a DDL schema with enough field columns for the city's widest layout."""
    width = max(len(layout.fields) for layout in source.layouts)
    return ", ".join(f"{name} string" for name in get_field_columns(width))


def with_parsed_fields(lines: DataFrame, source: Source) -> DataFrame:
    """Add the field columns parsed from ``line_text``, dropping any extra fields."""
    schema = get_fields_schema(source)
    line = F.col("line_text")
    truncated_line = leading_fields(
        line, max(len(layout.fields) for layout in source.layouts)
    )
    parsable_line = F.when(
        F.octet_length(line) < MAX_PARSER_COLUMNS - 1, line
    ).otherwise(truncated_line)
    fields = F.from_csv(parsable_line, schema, CSV_DIALECT)
    return lines.select("*", F.inline(F.array(fields)))


def filter_by_layout(df: DataFrame, source: Source, layout: Layout) -> DataFrame:
    """Keep the rows whose ``file_path`` maps to the layout. A CSV scan prunes all other files."""
    return df.filter(source.layout_of("file_path") == layout.name)


def build_typed_columns(source: Source, layout: Layout) -> list[Column]:
    """Build all of the city's typed columns from the field columns of the given layout.

    A value is null if its field is missing, empty or invalid, or if the layout lacks the column.
    """

    def build_column(field: Field) -> Column:
        if field not in layout.fields:
            return F.lit(None).cast(field.type)
        return cast_field(
            f"field_{layout.fields.index(field)}", field.type, source.date_format
        )

    return [build_column(field).alias(field.name) for field in source.fields]


def cast_records(
    df: DataFrame, source: Source, passthrough_cols: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Select ``passthrough_cols`` and the typed columns for records from files with a known layout."""
    return union_all(
        filter_by_layout(df, source, layout).select(
            *passthrough_cols, *build_typed_columns(source, layout)
        )
        for layout in source.layouts
    )


def first_invalid_position(layout: Layout) -> Column:
    """Return the 1-based position of the first non-empty field that failed to cast, or null.

    Requires both the field columns and the typed columns.
    """
    when_clauses = [
        f"WHEN field_{index} <> '' AND {sql_name(field.name)} IS NULL THEN {index + 1}"
        for index, field in enumerate(layout.fields)
        if field.type != "string"
    ]
    return (
        F.expr(f"CASE {' '.join(when_clauses)} END")
        if when_clauses
        else F.lit(None).cast("int")
    )
