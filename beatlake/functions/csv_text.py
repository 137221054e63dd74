"""Split CSV lines into fields and cast the fields to typed values.

Fields are comma-delimited. A field that starts with a double quote is quoted: commas in it are
literal, a doubled quote is an escaped quote, and an unclosed quote runs to the end of the line.
Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.dates import DateFormat
from beatlake.functions.text import to_sql_literal

# The same dialect, as options for Spark's CSV reader and writer.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

QUOTED_TEXT = r'"((?:[^"]++|"")*+)'
CLOSED_FIELD = rf'(?:{QUOTED_TEXT}"|(?!"))[^,]*+'
FIELD_AFTER_COMMA = rf",((?:{QUOTED_TEXT})?+[^,]*+)"

# Validation regex per column type. A cast alone would also accept ' 7', '7d', 'NaN' or 'yes'.
TYPE_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "float": r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
    "double": r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
    "boolean": r"^(?i:true|false)\z",
}


def is_record(line: Column | str) -> Column:
    """Check whether a non-header line is a record, i.e. contains anything other than spaces."""
    return F.trim(line) != ""


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)


def split_fields(line: Column | str) -> Column:
    """Split a line into a variable-length array of unquoted strings."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, f'^{QUOTED_TEXT}"?', "$1")
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(split_raw_fields(line), unquote)


def leading_fields(line: Column | str, num_fields: int) -> Column:
    """Truncate a line to its first ``num_fields`` fields."""
    field_pattern = rf"(?:{QUOTED_TEXT})?+[^,]*+"
    return F.regexp_extract(
        line, rf"^{field_pattern}(?:,{field_pattern}){{0,{num_fields - 1}}}+", 0
    )


def is_complete_record(line: Column | str, num_fields: int) -> Column:
    """Check whether a line has exactly ``num_fields`` fields and no unclosed quotes."""
    return F.rlike(
        line, F.lit(rf"^{CLOSED_FIELD}(?:,{CLOSED_FIELD}){{{num_fields - 1}}}\z")
    )


def has_unclosed_quote(raw_fields: Column | str) -> Column:
    """Check whether the last raw field has an unclosed quote."""
    return F.element_at(raw_fields, -1).rlike(rf"^{QUOTED_TEXT}\z")


def cast_field(field_sql: str, data_type: str, date_format: DateFormat) -> Column:
    """Cast a field's SQL expression to ``data_type``; null if missing, empty or invalid."""
    if data_type == "string":
        return F.expr(f"IF({field_sql} = '', NULL, {field_sql})")
    if data_type == "timestamp_ntz":
        return F.expr(date_format.parse_sql(field_sql))
    is_valid_sql = f"{field_sql} RLIKE {to_sql_literal(TYPE_PATTERNS[data_type])}"
    return F.expr(f"IF({is_valid_sql}, try_cast({field_sql} AS {data_type}), NULL)")
