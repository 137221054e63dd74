"""Test matching offence descriptions across cities and unknown columns to the common schema."""

from collections import Counter
from datetime import datetime
from beatlake.learning.layouts import FieldFeatureStore, LayoutMatcher
from beatlake.learning.queries import (
    map_unknown_layout,
    match_offenses_across_cities,
    propose_column_map,
)
from beatlake.learning.wordings import match_descriptions
from beatlake.sources.cities import CORVANTH
from beatlake.sources.lines import ExportLines
from beatlake.sources.tables import SCHEMAS
from tests.support.rows import (
    column,
    make_csv_lines,
    make_df,
    make_line_rows,
    make_report,
)


def test_descriptions_match_by_phrases_type_or_rare_words(spark):
    descriptions = {
        "here": [
            "THEFT: MINOR",
            "THEFT: BY NIGHT",
            "ARMED BANK ROBBERY",
            "ARSON: MINOR",
            "",
            None,
        ],
        "there": [
            "Minor - theft",
            "Minor - theft",
            "theft/minor",
            "Bank robbery",
            "Fraud",
            "--",
        ],
    }
    rows = [
        (city, text, None) for city, texts in descriptions.items() for text in texts
    ]
    rows.append(("here", None, "Theft"))
    incidents_df = make_df(spark, "city string, description string, type string", rows)
    matches_df = match_descriptions(incidents_df, list(descriptions))
    actual = matches_df.filter("city = 'here'").collect()
    assert {
        x.description: (x.match, x.other_description, x.other_records) for x in actual
    } == {
        "THEFT: MINOR": ("same", "Minor - theft", 3),
        "THEFT: BY NIGHT": ("family", None, None),
        "ARMED BANK ROBBERY": ("related", "Bank robbery", 1),
        "ARSON: MINOR": ("none", None, None),
        "": ("none", None, None),
    }


def test_descriptions_with_conflicting_qualifiers_are_not_paired(spark):
    rows = [
        ("here", "ARMED THREAT: LOSS $750 OR LESS", "Armed threat"),
        ("here", "ARMED THREAT: SERIOUS", "Armed threat"),
        ("here", "ARMED THREAT: BY NIGHT", "Armed threat"),
        ("here", "KEEPING A WILD BEAST: MINOR", None),
        ("here", "DRIVING A HEAVY CART INSURED", None),
        ("there", "LOSS OVER $750 - ARMED THREAT", None),
        ("there", "MINOR - ARMED THREAT", None),
        ("there", "SERIOUS - KEEPING A WILD BEAST", None),
        ("there", "DRIVING A HEAVY CART NOT INSURED", None),
    ]
    incidents_df = make_df(spark, "city string, description string, type string", rows)
    matches_df = match_descriptions(incidents_df, ["here", "there"]).filter(
        "city = 'here'"
    )
    result_df = matches_df.select(
        "match", "other_description", "family_records", "other_family_records"
    )
    assert Counter(result_df.collect()) == {
        ("family", None, 3, 2): 3,
        ("none", None, 1, None): 2,
    }


def test_maps_and_loads_file_with_renamed_and_reordered_columns(spark):
    offenses = [("Theft", "BICYCLE"), ("Theft", "PURSE"), ("Fraud", "CARD")] * 4
    known_reports = [
        make_report(
            CORVANTH,
            "2016-01-01",
            id=20160000 + i,
            type=offense_type,
            description=description,
            address=address,
        )
        for i, ((offense_type, description), address) in enumerate(
            zip(offenses, ["1 OAK ST", "2 ELM RD"] * 6)
        )
    ]
    unmapped_lines = [
        f"{i} N MILL RD,{description},2019-03-{i + 1:02},{i / 7},{offense_type},{20190000 + i}"
        for i, (offense_type, description) in enumerate(offenses)
    ]
    files = {
        "raw/csv/corvanth/2016.csv": make_csv_lines(CORVANTH.fields, *known_reports),
        "raw/csv/corvanth/2019.csv": [
            "c1,c2,c3,district,c5,c6",
            *unmapped_lines,
            unmapped_lines[0],
            "cut off",
        ],
    }
    lines_df = make_df(spark, SCHEMAS["csv_lines"], make_line_rows(files))
    matcher = LayoutMatcher(ExportLines(lines_df, [CORVANTH]))
    column_map = matcher.column_map()
    positions = dict(column_map.select("field", "position").collect())
    assert positions == {"address": 1, "description": 2, "date": 3, "type": 5, "id": 6}

    loaded_df = matcher.load(column_map).select(
        "id", "timestamp", "street", "type", "description"
    )
    assert sorted(loaded_df.collect()) == [
        (str(20190000 + i), datetime(2019, 3, i + 1), "MILL RD", *offense)
        for i, offense in enumerate(offenses)
    ]


def test_parses_only_new_and_changed_exports(spark, tmp_path):
    def update_feature_store(**areas: str) -> tuple[list[str], set[str]]:
        files = {
            f"raw/csv/corvanth/{name}.csv": make_csv_lines(
                CORVANTH.fields, make_report(CORVANTH, None, area=area)
            )
            for name, area in areas.items()
        }
        exports = ExportLines(
            make_df(spark, SCHEMAS["csv_lines"], make_line_rows(files)), [CORVANTH]
        )
        existing_paths = set(tmp_path.iterdir())
        features_df = FieldFeatureStore(spark, str(tmp_path)).of(
            exports, exports.versions()
        )
        new_dfs = [
            spark.read.parquet(str(path))
            for path in set(tmp_path.iterdir()) - existing_paths
        ]
        return column(features_df, "mark"), {
            x for df in new_dfs for x in column(df.dropna(), "mark")
        }

    assert update_feature_store(a="north", b="south") == (
        ["north", "south"],
        {"north", "south"},
    )
    assert update_feature_store(a="north", b="south") == (["north", "south"], set())
    assert update_feature_store(a="north", b="west", c="east") == (
        ["east", "north", "west"],
        {"east", "west"},
    )
