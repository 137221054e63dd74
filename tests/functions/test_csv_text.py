import csv
import io
from datetime import datetime
from itertools import product

import pytest

from beatlake.functions.csv_text import (
    has_unclosed_quote,
    split_raw_fields,
    split_fields,
    cast_field,
)
from beatlake.sources.cities import TWELVE_HOUR_DATE
from tests.support.rows import evaluate_expression

CAST_CASES = {
    "string": {" ": " ", "": None},
    "int": {
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7.0": None,
    },
    "bigint": {"2147483648": 2**31, "9" * 20: None, "N/A": None},
    "float": {"-1.5": -1.5, "3": 3.0, "NaN": None, "1.5f": None},
    "boolean": {"TRUE": True, "false": False, "yes": None, "1": None},
    "timestamp_ntz": {
        "1/2/2003 4:05:06 PM": datetime(2003, 1, 2, 16, 5, 6),
        "2003-01-02": None,
    },
}


def test_split_fields_round_trips_csv_writer_output(spark):
    records = [
        list(x) for x in product(("", " a ", ",", '"', 'x"",y', "\\", "$1"), repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, split_fields("value"), buffer.getvalue().splitlines()
        )
        == records
    )


def test_opening_quote_is_recognised_only_at_field_start(spark):
    lines = ['a"b,c', ' "a,b"', 'a,"b,""c']
    assert evaluate_expression(spark, split_fields("value"), lines) == [
        ['a"b', "c"],
        [' "a', 'b"'],
        ["a", 'b,"c'],
    ]
    assert evaluate_expression(
        spark, has_unclosed_quote(split_raw_fields("value")), lines
    ) == [False, False, True]


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'ab"",' * 50_000 + '",2'
    assert evaluate_expression(spark, split_fields("value"), [line]) == [
        ["1", 'ab",' * 50_000, "2"]
    ]


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_cast_field_accepts_only_valid_values(spark, data_type):
    actual = evaluate_expression(
        spark, cast_field("value", data_type, TWELVE_HOUR_DATE), CAST_CASES[data_type]
    )
    assert actual == list(CAST_CASES[data_type].values())
