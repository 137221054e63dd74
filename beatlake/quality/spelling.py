"""Correct rare misspelt street names to a common spelling at edit distance 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.streets import UNKNOWN_STREET
from beatlake.functions.values import once, row_count
from beatlake.storage.scratch import materialize

# Shorter names are too often one edit away from a different real street.
MIN_LENGTH = 6

# A correction must have at least this many times the incidents of the spelling it replaces.
MIN_FREQUENCY_RATIO = 5


def build_spelling_map(incidents: DataFrame) -> DataFrame:
    """Map each city's streets to a ``canonical`` spelling; ``hops`` counts the corrections."""
    street_counts = materialize(
        incidents.withColumn("street", once(F.upper("street")))
        .groupBy("city", "street")
        .agg(row_count())
        .filter(
            (F.length("street") >= MIN_LENGTH) & (F.col("street") != UNKNOWN_STREET)
        ),
        "streets",
    )
    corrections = materialize(
        _find_best_corrections(street_counts), "corrections"
    ).withColumn("hops", F.lit(1))

    # Each hop multiplies the record count by at least MIN_FREQUENCY_RATIO, which bounds the chain
    # length. Each self-join doubles the number of hops resolved (pointer jumping).
    max_records = street_counts.agg(F.max("records")).first()[0] or 0
    resolved_hops = 1
    while MIN_FREQUENCY_RATIO ** (resolved_hops + 1) <= max_records:
        next_corrections = corrections.toDF("city", "canonical", "further", "more_hops")
        corrections = corrections.join(
            next_corrections, ["city", "canonical"], "left"
        ).select(
            "city",
            "street",
            F.coalesce("further", "canonical").alias("canonical"),
            (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
        )
        resolved_hops *= 2

    return (
        street_counts.join(corrections, ["city", "street"], "left")
        .withColumn("canonical", F.coalesce("canonical", "street"))
        .fillna(0, subset=["hops"])
    )


def _find_best_corrections(street_counts: DataFrame) -> DataFrame:
    """Find each street's most frequent qualifying correction at edit distance 1, if any.

    Two distinct names are one edit apart if and only if they share a single-character wildcard
    pattern. Only the most frequent name per pattern can be chosen, which avoids a pairwise join.
    """
    patterns = _hash_wildcard_patterns(_filter_match_candidates(street_counts))
    sort_key = F.struct((-F.col("records")).alias("rarity"), "street")
    top_spellings = (
        patterns.filter(F.col("records") >= MIN_FREQUENCY_RATIO)
        .groupBy("city", "pattern")
        .agg(F.min(sort_key).alias("leader"))
    )
    return (
        patterns.join(top_spellings, ["city", "pattern"])
        .filter(-F.col("leader.rarity") >= F.col("records") * MIN_FREQUENCY_RATIO)
        .groupBy("city", "street")
        .agg(F.min("leader")["street"].alias("canonical"))
    )


def _filter_match_candidates(street_counts: DataFrame) -> DataFrame:
    """Drop names that cannot meet the frequency ratio with any name of similar length.

    This avoids generating patterns for free text in the address field, as their total size is
    quadratic in the length of the text.
    """
    with_length = street_counts.withColumn("length", F.length("street"))
    length_window = Window.partitionBy("city").orderBy("length").rangeBetween(-1, 1)
    count_bounds = (
        with_length.groupBy("city", "length")
        .agg(F.min("records").alias("fewest"), F.max("records").alias("most"))
        .withColumn("fewest", F.min("fewest").over(length_window))
        .withColumn("most", F.max("most").over(length_window))
    )
    may_be_typo = F.col("most") >= F.col("records") * MIN_FREQUENCY_RATIO
    may_be_correction = F.col("records") >= F.col("fewest") * MIN_FREQUENCY_RATIO
    return with_length.join(count_bounds, ["city", "length"]).filter(
        may_be_typo | may_be_correction
    )


def _hash_wildcard_patterns(candidates: DataFrame) -> DataFrame:
    """Hash every pattern formed by substituting or inserting one wildcard in a street name."""
    split_pos = F.col("split")
    skip_count = F.col("skipped")
    prefix = F.substr("street", F.lit(1), split_pos)
    suffix = F.substr("street", split_pos + skip_count + 1)
    return (
        candidates.withColumn("split", F.explode(F.sequence(F.lit(0), "length")))
        .withColumn("skipped", F.explode(F.lit([0, 1])))
        .filter(split_pos + skip_count <= F.col("length"))
        .select(
            "city",
            "street",
            "records",
            F.unhex(
                F.md5(F.concat(split_pos.cast("string"), F.lit(":"), prefix, suffix))
            ).alias("pattern"),
        )
    )
