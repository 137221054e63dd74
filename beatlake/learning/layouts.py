"""Schema matching: map the columns of a file with an unknown layout to common fields, and load it.

The match score is the sum of two parts. *Value score*: the fraction of a column's values that
resemble the field's values in files with a known layout. *Header score*: whether the header is the
city's declared name for the field or contains a keyword. A header match alone is never sufficient.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlake.functions.csv_text import split_fields, cast_field
from beatlake.functions.dates import DateFormat
from beatlake.functions.streets import UNKNOWN_STREET
from beatlake.functions.text import empty_to_null, lower_trim, normalize_whitespace
from beatlake.functions.values import UNKNOWN_AGE, once, row_count
from beatlake.operators.cleaning import (
    CLEAN_COLUMNS,
    build_common_column,
    deduplicate_rows,
)
from beatlake.operators.frames import create_literal_df, create_empty_df, union_all
from beatlake.operators.ranking import top_n_per_group
from beatlake.quality.headers import SHIFTING_VERDICTS, check_headers
from beatlake.sources.inspection import header_fields
from beatlake.sources.lines import ExportLines, parse_record_lines
from beatlake.sources.spec import Source
from beatlake.storage.files import Folder
from beatlake.storage.scratch import get_application_path, materialize

# The features used to compare a column's values with each field's known values.
FIELD_FEATURES = {
    "id": ("shape", "serial"),
    "address": ("last_word",),
    "type": ("text",),
    "description": ("text",),
    "status": ("text",),
    "area": ("text",),
    "victim_age": ("text",),
}

# Header keywords that suggest each field.
HEADER_KEYWORDS = {
    "date": ("date", "day", "occurred", "datetime", "timestamp", "when"),
    "id": ("id", "key", "case", "number", "no"),
    "address": ("address", "block", "street", "corner", "intersection", "location"),
    "type": ("type", "kind", "category", "group", "class"),
    "description": ("description", "desc", "descript", "detail", "offense", "offence"),
    "status": ("status", "arrest", "resolution", "outcome", "clearance"),
    "area": ("area", "beat", "district", "precinct", "sector"),
    "victim_age": ("age",),
}

# Tried in addition to the date formats declared by the sources.
COMMON_DATE_PATTERNS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/M/d",
)

# Scoring weights and thresholds. Values known from the file's own city have weight 1.
OTHER_CITY_WEIGHT = 0.7
DECLARED_HEADER_SCORE = 1.0
HEADER_KEYWORD_SCORE = 0.3
CONFLICTING_HEADER_SCORE = -1.0
MIN_VALUE_SCORE = 0.2
MIN_SCORE = 0.75

COLUMN_KEY = ("file_path", "position")
EXPORT_KEY = ["file_path", "version"]
FEATURES_SCHEMA = "file_path string, version long, city_slug string, field string, trait string, mark string"


class FieldFeatureStore:
    """Features of each field's values in exports with a known layout, persisted under ``root``.

    ``trait`` holds the feature name and ``mark`` its value. Features are keyed by export and
    version, so an export is only parsed again if it changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)

    def of(self, exports: ExportLines, export_keys: DataFrame) -> DataFrame:
        """Return features for each ``file_path`` and ``version``, extracting any not yet stored."""
        processed = self._stored().filter(F.col("field").isNull())
        new_exports = materialize(
            export_keys.join(processed, EXPORT_KEY, "left_anti"), "new-exports"
        )
        if not new_exports.isEmpty():
            records = exports.records().join(new_exports, "file_path", "left_semi")
            features = union_all(
                _extract_field_features(records, source) for source in exports.sources
            ).distinct()
            # A sentinel row with a null field marks an export as processed, even if it is empty.
            rows = features.join(new_exports, "file_path").unionByName(
                new_exports, allowMissingColumns=True
            )
            rows.write.parquet(self._folder / f"load-{uuid.uuid4().hex}")
        return (
            self._stored()
            .join(export_keys, EXPORT_KEY, "left_semi")
            .dropna(subset=["mark"])
        )

    def _stored(self) -> DataFrame:
        load_paths = [
            self._folder / x.partition("/")[0]
            for x in self._folder.glob("load-*/_SUCCESS")
        ]
        reader = self._spark.read.schema(FEATURES_SCHEMA)
        return (
            reader.parquet(*load_paths)
            if load_paths
            else create_empty_df(self._spark, FEATURES_SCHEMA)
        )


class LayoutMatcher:
    """Infers column mappings for exports with an unknown layout.

    A layout is unknown if the export's path matches none, or one with a different column count.
    Features from the other exports are cached in ``feature_store``, by default for the lifetime
    of the Spark application.
    """

    def __init__(
        self, exports: ExportLines, feature_store: FieldFeatureStore | None = None
    ):
        self._exports = exports
        self._sources = exports.sources
        self._records = exports.records()
        spark = self._records.sparkSession
        self._traits = feature_store or FieldFeatureStore(
            spark, get_application_path(spark, "column-traits")
        )
        headers = exports.headers()
        header_checks = check_headers(headers, exports.sources)
        unknown_files = header_checks.filter(
            F.col("verdict").isin(*SHIFTING_VERDICTS)
        ).select("file_path")
        self._headers = materialize(
            headers.join(unknown_files, "file_path"), "unknown-headers"
        )
        declared_patterns = [source.date_format.pattern for source in exports.sources]
        patterns = dict.fromkeys([*declared_patterns, *COMMON_DATE_PATTERNS])
        self._date_formats = [DateFormat(pattern) for pattern in patterns]

    def column_map(self) -> DataFrame:
        """Return the best-matching column and its scores for each file and matched ``field``."""
        candidates = (
            self._value_evidence()
            .join(header_fields(self._headers), list(COLUMN_KEY))
            .withColumn("header_evidence", _score_header(self._sources))
            .withColumn("score", F.col("value_evidence") + F.col("header_evidence"))
            .filter(
                (F.col("value_evidence") >= MIN_VALUE_SCORE)
                & (F.col("score") >= MIN_SCORE)
            )
            .withColumn(
                "best_use", F.max("score").over(Window.partitionBy(*COLUMN_KEY))
            )
            .filter(F.col("score") == F.col("best_use"))
        )
        order_by = [F.desc("score"), F.desc("filled"), "position", "trait"]
        return top_n_per_group(candidates, ["file_path", "field"], order_by, 1).select(
            "file_path",
            "field",
            "position",
            F.col("raw_name").alias("header"),
            F.when(F.col("field") == "date", F.col("trait")).alias("date_pattern"),
            "value_evidence",
            "header_evidence",
        )

    def load(self, column_map: DataFrame) -> DataFrame:
        """Load each file into the common schema, dropping duplicates and invalid dates."""
        positions = F.map_from_entries(F.collect_list(F.struct("field", "position")))
        file_mappings = column_map.groupBy("file_path").agg(
            positions.alias("positions"), F.max("date_pattern").alias("date_pattern")
        )
        raw_columns = [
            empty_to_null(F.try_element_at("fields", F.col("positions")[field])).alias(
                field
            )
            for field in HEADER_KEYWORDS
        ]
        parsed_dates = [
            F.when(
                F.col("date_pattern") == date_format.pattern, date_format.parse("date")
            )
            for date_format in self._date_formats
        ]
        mapped_records = (
            self._records.join(materialize(file_mappings, "column-map"), "file_path")
            .withColumn("fields", split_fields("line_text"))
            .select("file_path", "city_slug", "fields", "date_pattern", *raw_columns)
            .withColumn("timestamp", once(F.coalesce(*parsed_dates)))
            .dropna(subset=["timestamp"])
        )
        incidents = materialize(
            deduplicate_rows(mapped_records).drop("fields"), "mapped-records"
        )
        return union_all(
            _to_common_schema(incidents, source) for source in self._sources
        )

    def _value_evidence(self) -> DataFrame:
        """Compute the weighted fraction of matching values per column, field and feature."""
        cells = F.posexplode(split_fields("line_text")).alias("index", "value")
        value_counts = materialize(
            self._records.join(self._headers, "file_path", "left_semi")
            .select("file_path", "city_slug", cells)
            .filter(F.trim("value") != "")
            .groupBy(
                "file_path",
                "city_slug",
                (F.col("index") + 1).alias("position"),
                "value",
            )
            .agg(row_count()),
            "unknown-values",
        )
        non_empty_counts = value_counts.groupBy(*COLUMN_KEY).agg(
            F.sum("records").alias("filled")
        )

        date_features = {
            x.pattern: F.when(x.parse("value").isNotNull(), "")
            for x in self._date_formats
        }
        features = _unpivot_features(
            value_counts, {**_traits(F.col("value")), **date_features}
        )
        matches_city = F.col("known_in").isNull() | F.array_contains(
            "known_in", F.col("city_slug")
        )
        weighted_count = F.col("records") * F.when(matches_city, 1.0).otherwise(
            OTHER_CITY_WEIGHT
        )
        return (
            features.groupBy(*COLUMN_KEY, "city_slug", "trait", "mark")
            .agg(F.sum("records").alias("records"))
            .join(self._known_traits(), ["trait", "mark"])
            .groupBy(*COLUMN_KEY, "field", "trait")
            .agg(F.sum(weighted_count).alias("known"))
            .join(non_empty_counts, list(COLUMN_KEY))
            .withColumn("value_evidence", F.round(F.col("known") / F.col("filled"), 4))
        )

    def _known_traits(self) -> DataFrame:
        """Return each field's feature values in known layouts, with the cities they occur in."""
        known_exports = self._exports.versions().join(
            self._headers, "file_path", "left_anti"
        )
        known_features = (
            self._traits.of(self._exports, materialize(known_exports, "readable"))
            .groupBy("field", "trait", "mark")
            .agg(F.collect_set("city_slug").alias("known_in"))
        )
        date_features = create_literal_df(
            known_features.sparkSession,
            [
                ("date", date_format.pattern, "", None)
                for date_format in self._date_formats
            ],
            "field string, trait string, mark string, known_in array<string>",
        )
        return known_features.unionByName(date_features)


def _extract_field_features(records: DataFrame, source: Source) -> DataFrame:
    entries = [
        F.struct(
            F.lit(field),
            F.lit(name),
            _traits(build_common_column(source, field).cast("string"))[name],
        )
        for field, feature_names in FIELD_FEATURES.items()
        if field in source.common
        for name in feature_names
    ]
    return parse_record_lines(records, source).select(
        "file_path",
        F.lit(source.slug).alias("city_slug"),
        F.inline(F.array(entries)).alias("field", "trait", "mark"),
    )


def _traits(value: Column) -> dict[str, Column]:
    """Return a value's feature expressions by name. A feature is null if it does not apply."""
    return {
        "text": lower_trim(value),
        "shape": F.mask(value, F.lit("A"), F.lit("A"), F.lit("9")),
        "serial": F.when(value.rlike(r"^[A-Za-z]{0,4}-?[0-9]{7,}\z"), ""),
        "last_word": empty_to_null(
            F.upper(F.regexp_extract(normalize_whitespace(value), r" (\p{L}+)\z", 1))
        ),
    }


def _unpivot_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    entries = [F.struct(F.lit(name), value) for name, value in features.items()]
    unpivoted = df.select("*", F.inline(F.array(entries)).alias("trait", "mark"))
    return unpivoted.dropna(subset=["mark"])


def _score_header(sources: Sequence[Source]) -> Column:
    header = lower_trim("raw_name")
    field = F.col("field")
    declared_mappings, known_headers = [], []
    for source in sources:
        for common_field, column in {
            "date": source.date_column,
            **source.common,
        }.items():
            declared_mappings.append(
                f"{source.slug}/{common_field}/{source.field(column).header.strip().lower()}"
            )
        known_headers += [
            f"{source.slug}/{column.header.strip().lower()}" for column in source.fields
        ]
    keywords = [
        f"{common_field}/{word}"
        for common_field, words in HEADER_KEYWORDS.items()
        for word in words
    ]
    has_keyword = F.exists(
        F.split(header, r"[^a-z]+"), lambda x: F.concat_ws("/", field, x).isin(keywords)
    )
    return (
        F.when(
            F.concat_ws("/", "city_slug", field, header).isin(declared_mappings),
            DECLARED_HEADER_SCORE,
        )
        .when(
            F.concat_ws("/", "city_slug", header).isin(known_headers),
            CONFLICTING_HEADER_SCORE,
        )
        .when(has_keyword, HEADER_KEYWORD_SCORE)
        .otherwise(0.0)
    )


def _to_common_schema(incidents: DataFrame, source: Source) -> DataFrame:
    age = cast_field("victim_age", "int", source.date_format)
    return (
        incidents.filter(F.col("city_slug") == source.slug)
        .withColumn("city", F.lit(source.city))
        .withColumn(
            "street", source.street_parser(F.coalesce("address", F.lit(UNKNOWN_STREET)))
        )
        .withColumn("victim_age", F.coalesce(age, F.lit(UNKNOWN_AGE)))
        .select("file_path", *CLEAN_COLUMNS)
    )
