from itertools import product

import pytest
from pyspark.sql import functions as F

from beatlake.functions.streets import make_udf_parser, street_from_house_address
from beatlake.sources.registry import get_source
from tests.support.rows import evaluate_expression

STREET_CASES = {
    "Arvenport": {
        "012XX N MAIN ST": "MAIN ST",
        " 012XX\u00a0N\tOLD   MILL RD ": "OLD MILL RD",
        "1200 MAIN ST": "ST",
        " MAIN  ST ": " MAIN  ST ",
        "UNKNOWN": "UNKNOWN",
        "": "",
    },
    "Bel Tarrow": {
        "1100 S  HARBOUR        ST": "HARBOUR ST",
        "1200 MAIN ST": "MAIN ST",
        "1200 OLD W MILL N RD": "MILL N RD",
        "1200 s MAIN": "s MAIN",
        "12TH ST": "ST",
        "ST N": "",
        " ": "",
    },
    "Corvanth": {
        "800 I 35 SVRD NB": "I 35",
        "800 MAIN SBARRO": "MAINARRO",
        "X S EBB": "X",
        "800 MAIN nb": "MAIN nb",
    },
    "Dun Merrow": {
        "100 BLOCK of OAK  ST": "OAK ST",
        "OAK ST / ELM ST": "OAK ST",
        "OAK ST/ELM ST": "OAK ST/ELM ST",
        "100 Block of": "",
    },
}


@pytest.mark.parametrize("city", STREET_CASES)
def test_street_parser_for_each_city(spark, city):
    street = get_source(city).street_parser(F.col("value"))
    assert (
        dict(
            zip(
                STREET_CASES[city],
                evaluate_expression(spark, street, STREET_CASES[city]),
            )
        )
        == STREET_CASES[city]
    )


def test_street_from_house_address_handles_any_token_order(spark):
    def get_expected_street(tokens: tuple[str, ...]) -> str:
        prefix_indices = [
            tokens.index(prefix) for prefix in ("W", "12") if prefix in tokens
        ]
        return " ".join(
            tokens[prefix_indices[0] + 1 :] if prefix_indices else tokens[-1:]
        )

    addresses = [
        x for size in range(5) for x in product(("W", "12", "WAY", "1W"), repeat=size)
    ]
    parsed = evaluate_expression(
        spark, street_from_house_address(F.col("value")), map("\t ".join, addresses)
    )
    assert parsed == [get_expected_street(tokens) for tokens in addresses]


def test_udf_parser_skips_null_input(spark):
    assert evaluate_expression(
        spark, make_udf_parser(str.upper)(F.col("value")), ["a", None]
    ) == ["A", None]
