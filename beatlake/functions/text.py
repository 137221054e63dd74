"""String normalization and SQL quoting.

Whitespace means Unicode whitespace, including tabs and non-breaking spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"(?U)\s+"
BLANK_PATTERN = r"(?U)^\s*\z"


def normalize_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and collapse internal runs to a single space."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or whitespace-only; null for null input."""
    return F.rlike(text, F.lit(BLANK_PATTERN))


def words(text: Column | str) -> Column:
    """Split a string on whitespace into an array of words."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def lower_trim(text: Column | str) -> Column:
    """Lowercase and trim spaces, normalizing offence descriptions for comparison."""
    return F.lower(F.trim(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def slug(text: Column | str) -> Column:
    """Lowercase and replace spaces with underscores; the column form of :func:`normalize_name`."""
    return F.lower(F.translate(text, " ", "_"))


def normalize_name(name: str) -> str:
    """Normalize a city or column name for the lake: ``'AREA '`` becomes ``'area_'``."""
    return name.lower().replace(" ", "_")


def sql_name(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
