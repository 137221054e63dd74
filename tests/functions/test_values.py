from math import inf, nan

from pyspark.sql import functions as F

from beatlake.functions import paths, positions, text, values
from tests.support.rows import evaluate_expression


def test_text_functions_handle_unicode_whitespace(spark):
    expr = F.struct(
        text.normalize_whitespace("value"), text.words("value"), text.is_blank("value")
    )
    assert evaluate_expression(spark, expr, ["\u00a0Élm \t St\n", "\t", None]) == [
        ("Élm St", ["Élm", "St"], False),
        ("", [], True),
        (None, None, None),
    ]


def test_name_normalisation_matches_in_python_and_spark(spark):
    names = {"AREA ": "area_", "Class 1-2": "class_1-2", "A/B,  C": "a/b,__c"}
    assert evaluate_expression(spark, text.slug("value"), names) == list(names.values())
    assert [text.normalize_name(name) for name in names] == list(names.values())


def test_sql_quoting_preserves_special_characters(spark):
    raw_text = 'it\'s a `\\n` "name"'
    result_df = spark.sql(
        f"SELECT {text.to_sql_literal(raw_text)} AS {text.sql_name(raw_text)}"
    )
    assert result_df.first().asDict() == {raw_text: raw_text}


def test_derives_landing_and_converted_paths_from_title(spark):
    landing_path = paths.landing_path(
        F.lit("town"), paths.file_name_from_title("value")
    )
    assert evaluate_expression(
        spark,
        F.struct(landing_path, paths.converted_path(landing_path)),
        ["Log: 1.csv ", ""],
    ) == [
        ("raw/csv/town/Log_1.csv_.csv", "raw/pq/town/Log_1_"),
        (None, None),
    ]


def test_unknown_and_invalid_ages_become_null(spark):
    ages = F.struct(
        values.unknown_age_to_null("value"), values.invalid_age_to_null(F.col("value"))
    )
    assert evaluate_expression(spark, ages, [30, 0, 9999], "int") == [
        (30, 30),
        (0, None),
        (None, None),
    ]


def test_arrest_labels(spark):
    labels = evaluate_expression(
        spark, values.arrest_label(F.col("value")), [True, False, None], "boolean"
    )
    assert labels == ["arrested", "no arrest", None]


def test_lat_lon_validation(spark):
    is_valid = positions.is_valid_lat_lon("value", F.lit(-70.0))
    latitudes = [-90.0, 0.0, 90.5, nan, inf, None]
    assert evaluate_expression(spark, is_valid, latitudes, "float") == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
