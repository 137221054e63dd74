"""Declarative source definitions. They drive all jobs, so no job hard-codes a city."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.csv_text import TYPE_PATTERNS
from beatlake.functions.dates import DateFormat
from beatlake.functions.paths import LANDING_PREFIX
from beatlake.functions.streets import StreetParser
from beatlake.functions.text import normalize_name, sql_name, to_sql_literal

FIELD_TYPES = ("string", "timestamp_ntz", *TYPE_PATTERNS)

# The common fields that a source can map its columns to, with their types across cities.
COMMON_FIELDS = {
    "id": "string",
    "address": "string",
    "type": "string",
    "description": "string",
    "status": "string",
    "area": "string",
    "victim_age": "int",
    "location": "string",
    "latitude": "float",
    "longitude": "float",
    "domestic": "boolean",
    "weapon": "string",
    "victim_sex": "string",
    "victim_descent": "string",
    "arrest": "boolean",
    "clock": "int",
    "declared_year": "int",
}


@dataclass(frozen=True)
class Field:
    """A column definition: its CSV ``header``, its ``name`` in typed tables, and its type."""

    header: str
    name: str
    type: str = "string"

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"{self.name}: type {self.type!r} is not one of {FIELD_TYPES}"
            )

    @property
    def lake_name(self) -> str:
        """The column name used in the lake's monthly partitions."""
        return normalize_name(self.header)


@dataclass(frozen=True)
class Layout:
    """The ordered columns of files whose path contains any of ``path_markers``.

    A layout without markers matches every path.
    """

    name: str
    fields: Sequence[Field]
    path_markers: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class Source:
    """The source definition for one city's reports.

    Attributes:
        city: The city name used in cleaned rows.
        fields: All columns across the city's files.
        layouts: The file layouts; the first one that matches a path is used.
        date_column: The column containing the incident date, formatted as ``date_format``.
        common: Maps each available field in :data:`COMMON_FIELDS` to the city's column.
        street_parser: Extracts the street from the address.
        years: The years covered by staging and the marts.
        table: The typed table containing the city's reports, if any.
        undeclared_markers: Path substrings that identify files with no layout defined yet.
        files_per_month: A fixed file count per monthly partition; based on data size by default.
    """

    city: str
    fields: Sequence[Field]
    layouts: Sequence[Layout]
    date_column: str
    date_format: DateFormat
    common: Mapping[str, str]
    street_parser: StreetParser
    years: range
    table: str | None = None
    undeclared_markers: Sequence[str] = ()
    files_per_month: int | None = None

    def __post_init__(self) -> None:
        layout_cols = {field.name for layout in self.layouts for field in layout.fields}
        referenced_cols = {self.date_column, *self.common.values(), *layout_cols}
        if unknown := referenced_cols - set(self.column_names):
            raise ValueError(f"{self.city} declares no columns {sorted(unknown)}")
        if unknown := set(self.common) - set(COMMON_FIELDS):
            raise ValueError(
                f"{self.city} maps unknown common fields {sorted(unknown)}"
            )
        if len({field.lake_name for field in self.fields}) < len(self.fields):
            raise ValueError(f"{self.city} has headers that are equal once normalised")

    def __repr__(self) -> str:
        return f"Source({self.city!r})"

    @property
    def slug(self) -> str:
        """The normalised city name used in paths and table names."""
        return normalize_name(self.city)

    @property
    def landing_prefix(self) -> str:
        """The city's landing folder, relative to the lake root."""
        return f"{LANDING_PREFIX}/{self.slug}/"

    @property
    def column_names(self) -> list[str]:
        """The column names of the city's typed rows."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema of the city's typed rows, as DDL."""
        return ", ".join(
            f"{sql_name(field.name)} {field.type}" for field in self.fields
        )

    def field(self, name: str) -> Field:
        """Return the field definition for a column name."""
        return self.fields[self.column_names.index(name)]

    def layout_of(self, path_col: str) -> Column:
        """Return the name of the layout that matches a file's path, or null if there is none."""
        if not (self.undeclared_markers or self.layouts[0].path_markers):
            return F.lit(self.layouts[0].name)

        def contains_any(markers: Sequence[str], default: str) -> str:
            return (
                " OR ".join(f"contains(path, {to_sql_literal(x)})" for x in markers)
                or default
            )

        cases = [f"WHEN {contains_any(self.undeclared_markers, 'false')} THEN NULL"]
        for layout in self.layouts:
            condition = contains_any(layout.path_markers, "true")
            cases.append(f"WHEN {condition} THEN {to_sql_literal(layout.name)}")
        # Bind the path to a lambda argument so it is evaluated once rather than once per marker.
        sql_lambda = f"path -> CASE {' '.join(cases)} END"
        return F.expr(f"transform(array({sql_name(path_col)}), {sql_lambda})[0]")


def without(fields: Sequence[Field], *names: str) -> tuple[Field, ...]:
    """Return the fields excluding the named ones, for defining a layout with fewer columns."""
    return tuple(field for field in fields if field.name not in names)
