"""Timezone-naive date parsing and arithmetic.

Reports use local times without a time zone, so all timestamps are ``timestamp_ntz``. Several
Spark functions (``to_timestamp``, ``date_trunc``, ``unix_timestamp``) use the session time zone,
where daylight saving can shift a report to another hour or month. These helpers are independent
of the session time zone.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.text import sql_name, to_sql_literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex for each supported datetime pattern element.
ELEMENT_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[0-9]{2}",
    "H": "[0-9]{1,2}",
    "hh": "(?:0[1-9]|1[0-2])",
    "h": "(?:1[0-2]|0?[1-9])",
    "mm": "[0-9]{2}",
    "m": "[0-9]{1,2}",
    "ss": "[0-9]{2}",
    "s": "[0-9]{1,2}",
    "a": "[AaPp][Mm]",
}
PATTERN_TOKEN_REGEX = re.compile(
    r"(?P<element>([A-Za-z])\2*)|'(?P<quoted>[^']+)'|(?P<sign>.)"
)

# ISO timestamp elements in order, each mapped to its preceding separator.
ISO_SEPARATORS = {"y": "", "M": "-", "d": "-", "H": " ", "h": " ", "m": ":", "s": ":"}


@dataclass(frozen=True)
class DateFormat:
    """A source's date format, as a Spark datetime pattern such as ``d-MMM-yy``."""

    pattern: str

    def __post_init__(self) -> None:
        if unsupported := [x for x in self._elements if x not in ELEMENT_REGEXES]:
            raise ValueError(f"unsupported elements {unsupported} in {self.pattern!r}")
        letters = {element[0] for element in self._elements}
        if not {"y", "M", "d"} <= letters or ("h" in letters) != ("a" in letters):
            raise ValueError(
                f"{self.pattern!r} must state year, month, day, and AM or PM with h"
            )

    @property
    def has_clock(self) -> bool:
        """Whether the format includes a time component."""
        return any(element[0] in "Hh" for element in self._elements)

    @property
    def shape(self) -> str:
        """An anchored regex that matches strings in this format.

        Spark's parser alone would also accept signs, and any number of digits for ``M`` or ``d``.
        """
        parts = (
            ELEMENT_REGEXES.get(element) or re.escape(literal)
            for element, literal in self._parts
        )
        return "^" + "".join(parts) + r"\z"

    def parse(self, column: str) -> Column:
        """Parse a string column as ``timestamp_ntz``; null on a format mismatch or invalid time."""
        return F.expr(self.parse_sql(sql_name(column)))

    def parse_sql(self, expr: str) -> str:
        """Return the SQL equivalent of :meth:`parse` for the SQL expression ``expr``."""
        utc_sql = f"try_to_timestamp(concat({expr}, ' Z'), {to_sql_literal(self.pattern + ' X')})"
        parsed_sql = f"timestampadd(SECOND, unix_seconds({utc_sql}), {EPOCH})"
        if not {"yy", "MMM"} & set(self._elements):
            padded_length, fast_path_sql = self._padded_sql(expr)
            parsed_sql = f"IF(octet_length({expr}) = {padded_length}, {fast_path_sql}, {parsed_sql})"
        return f"IF({expr} RLIKE {to_sql_literal(self.shape)}, {parsed_sql}, NULL)"

    def _padded_sql(self, expr: str) -> tuple[int, str]:
        """Return a zero-padded date's byte length and SQL that reorders it to ISO and casts it.

        Nearly all dates are padded, and casting is several times faster than pattern parsing.
        """
        components, template = {}, ""
        for element, literal in self._parts:
            if element:
                literal = "0" * max(len(element), 2)
                components[element[0]] = (
                    f"substr({expr}, {len(template) + 1}, {len(literal)})"
                )
            template += literal
        iso_args = ", ".join(
            f"'{sep}', {components[x]}"
            for x, sep in ISO_SEPARATORS.items()
            if x in components
        )
        timestamp_sql = f"try_cast(concat({iso_args}) AS timestamp_ntz)"
        if "h" in components:
            is_pm = f"ascii({components['a']}) IN (ascii('P'), ascii('p'))"
            half_day_offset = f"int({is_pm}) - int({components['h']} = '12')"
            timestamp_sql += f" + ({half_day_offset}) * INTERVAL 12 HOURS"
        return len(template.encode()), timestamp_sql

    @property
    def _parts(self) -> list[tuple[str | None, str | None]]:
        """The pattern's tokens in order, as ``(element, literal)`` pairs with one value set."""
        tokens = PATTERN_TOKEN_REGEX.finditer(self.pattern)
        return [
            (token["element"], token["quoted"] or token["sign"]) for token in tokens
        ]

    @property
    def _elements(self) -> list[str]:
        return [element for element, _ in self._parts if element]


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to seconds since 1970, for time arithmetic."""
    return (timestamp - F.expr(EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(timestamp, "month").cast("timestamp_ntz")


def zero_padded_month(timestamp: Column | str) -> Column:
    """Return the month as two digits, as used in month partition names."""
    return F.lpad(F.month(timestamp).cast("string"), 2, "0")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert an HHMM number to minutes since midnight; null if it is not a valid time."""
    minutes = F.floor(hhmm / 100).cast("int") * 60 + hhmm % 100
    return F.when(hhmm.between(0, 2359) & (hhmm % 100 < 60), minutes)
