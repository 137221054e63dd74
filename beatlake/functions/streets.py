"""Extract street names from each city's address format.

A street parser maps a column of non-null addresses to a column of street names. The built-in
parsers use regular expressions; :func:`make_udf_parser` creates one from a Python function.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.text import empty_to_null, normalize_whitespace

StreetParser = Callable[[Column], Column]

# Placeholder for a missing address.
UNKNOWN_STREET = "UNKNOWN"

# Travel direction and "service road" markers, in removal order.
LANE_MARKERS = (" NB", " EB", " WB", " SB", " SVRD")

# Prefixes that precede the street name in a normalized address, in order of precedence.
DIRECTION_PREFIX_PATTERN = r".*?(?<![^ ])[NEWS](?: |\z)"
HOUSE_NUMBER_PREFIX_PATTERN = r".*?(?<![^ ])[0-9]+(?: |\z)"
LEADING_WORDS_PATTERN = r".* "


def street_from_block(address: Column) -> Column:
    """Drop masked number and direction: ``012XX N MAIN ST`` gives ``MAIN ST``.

    An address of fewer than three words is left as it is.
    """
    normalized = normalize_whitespace(address)
    third_word_pos = F.length(F.substring_index(normalized, " ", 2)) + 2
    return F.coalesce(empty_to_null(F.substr(normalized, third_word_pos)), address)


def street_from_house_address(address: Column) -> Column:
    """Extract the text after the first N/E/S/W, else after the first number, else the last word."""
    prefix_pattern = "|".join(
        (DIRECTION_PREFIX_PATTERN, HOUSE_NUMBER_PREFIX_PATTERN, LEADING_WORDS_PATTERN)
    )
    return F.regexp_extract(
        normalize_whitespace(address), f"^(?:{prefix_pattern})?(.*)", 1
    )


def street_from_lane_address(address: Column) -> Column:
    """Delete lane marks, then read as a house address: ``800 I 35 SVRD NB`` gives ``I 35``.

    The marks go one after another and also at the start of longer words, so deleting one can
    expose the next.
    """
    for marker in LANE_MARKERS:
        address = F.replace(address, F.lit(marker), F.lit(""))
    return street_from_house_address(address)


def make_udf_parser(parse_fn: Callable[[str], str]) -> StreetParser:
    """Create a street parser by wrapping an address-to-street function in a pandas UDF.

    Addresses are sent to Python in Arrow batches; each distinct address is parsed once per batch.
    """

    def parse_batch(addresses: pd.Series) -> pd.Series:
        street_by_address = {
            address: parse_fn(address) for address in addresses.dropna().unique()
        }
        return addresses.map(street_by_address).astype(object)

    return lambda address: F.pandas_udf(parse_batch, "string")(address)
