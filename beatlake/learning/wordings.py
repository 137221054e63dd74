"""Match offence descriptions across cities.

The same offence may appear as ``THEFT: MINOR``, ``Minor - theft`` or ``THEFT/MINOR``. Each
description is normalised to its set of phrases, the *offence key*, on which most match exactly.
The phrases that name the offence are its *family*, and the rest are its *qualifier*. Families are
matched by the cosine similarity of their IDF-weighted words. Qualifiers must match exactly, since
a single word such as "minor" or "serious" changes the meaning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.text import normalize_whitespace
from beatlake.functions.values import once, row_count
from beatlake.operators.ranking import most_frequent
from beatlake.storage.scratch import materialize

# An officer's case-specific remark, which is irrelevant to the offence type.
REMARK_PATTERN = r";\s*note\s*:[^;]*"
PHRASE_SPLIT_PATTERN = r"[:;/]| - "
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
PHRASE_SEPARATOR = " | "

MIN_SIMILARITY = 0.6
MATCH_COLUMNS = ("other_records", "other_offense", "other_description")

# Adding one of these words changes a description's meaning instead of making it more specific.
CONTRAST_WORDS = (
    "aggravated",
    "attempt",
    "attempted",
    "grand",
    "less",
    "minor",
    "more",
    "no",
    "non",
    "not",
    "over",
    "petty",
    "serious",
    "simple",
    "under",
    "without",
)

# Approximate number of families per salt bucket in the self-join on shared words.
FAMILIES_PER_TASK = 500


def offense_key(description: Column | str) -> Column:
    """Normalise a description to sorted, lowercase phrases without punctuation or remarks."""
    phrases = F.split(
        F.regexp_replace(
            F.lower(normalize_whitespace(description)), REMARK_PATTERN, ""
        ),
        PHRASE_SPLIT_PATTERN,
    )
    cleaned = F.transform(
        phrases, lambda phrase: F.trim(F.regexp_replace(phrase, NON_WORD_PATTERN, " "))
    )
    return F.array_join(
        F.array_sort(F.array_except(cleaned, F.lit([""]))), PHRASE_SEPARATOR
    )


def match_descriptions(
    incidents: DataFrame, cities: Sequence[str], min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find the best match for each city's ``description`` in every other city.

    A phrase is treated as an offence name if any city uses it as a ``type``. ``match`` is

    * ``same`` if the offence keys are equal;
    * ``related`` if the qualifiers are equal and one family's words are a subset of the other's,
      with a similarity of at least ``min_similarity``;
    * ``family`` if the other city has a matching family but a different qualifier;
    * ``none`` if it has no matching family.

    ``offense_records`` and ``other_records`` count all spelling variants of the matched offences.
    A ``family`` match has no matched offence, so only ``family_records`` and
    ``other_family_records`` are comparable.
    """
    counts = materialize(
        incidents.groupBy("city", "description", "type").agg(row_count()), "kinds"
    )
    descriptions = (
        counts.groupBy("city", "description")
        .agg(F.sum("records").alias("records"))
        .dropna()
        .withColumn("offense", offense_key("description"))
    )
    offenses = descriptions.groupBy("city", "offense").agg(
        F.sum("records").alias("offense_records"),
        most_frequent("description").alias("usual"),
    )
    types = counts.select(offense_key("type").alias("phrase")).distinct()
    offenses = materialize(_with_family(offenses, types), "offenses")
    families = offenses.groupBy("city", "family").agg(
        F.sum("offense_records").alias("family_records")
    )
    named_families = families.filter(F.col("family") != "")
    similar_families = _find_similar_families(named_families, min_similarity).join(
        named_families.toDF("other_city", "other_family", "other_family_records"),
        "other_family",
    )
    other_offenses = offenses.select(
        "city", "family", "qualifier", "offense_records", "offense", "usual"
    ).toDF("other_city", "other_family", "qualifier", *MATCH_COLUMNS)
    ranking_key = F.struct(
        (F.col("other_offense") == F.col("offense")).alias("same"),
        *("similarity", *MATCH_COLUMNS, "other_family_records", "other_family"),
    )
    best_matches = (
        offenses.select("offense", "family", "qualifier")
        .distinct()
        .join(similar_families, "family")
        .join(other_offenses, ["other_city", "other_family", "qualifier"], "left")
        .groupBy("offense", "other_city")
        .agg(F.max(ranking_key).alias("best"))
    )
    match_type = (
        F.when(F.isnull("best"), "none")
        .when(F.isnull("best.same"), "family")
        .when(F.col("best.same"), "same")
        .otherwise("related")
    )
    return (
        descriptions.join(offenses, ["city", "offense"])
        .join(families, ["city", "family"])
        .withColumn(
            "other_city", F.explode(F.array_remove(F.lit(list(cities)), F.col("city")))
        )
        .join(best_matches, ["offense", "other_city"], "left")
        .select(
            *(
                "city",
                "description",
                "records",
                "offense",
                "offense_records",
                "other_city",
            ),
            match_type.alias("match"),
            *("best.similarity", "best.other_offense", "best.other_description"),
            *("best.other_records", "family", "family_records"),
            *("best.other_family", "best.other_family_records"),
        )
    )


def _word_set(phrases: Column | str) -> Column:
    return F.array_sort(F.array_except(F.split(phrases, NON_WORD_PATTERN), F.lit([""])))


def _with_family(offenses: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``family`` and ``qualifier``. If no phrase is a type, the family is the offence key."""
    phrases = offenses.withColumn("phrase", F.explode(F.split("offense", r" \| ")))
    phrases = phrases.join(types.withColumn("names", F.lit(True)), "phrase", "left")

    def concat_phrases(condition: Column) -> Column:
        sorted_phrases = F.array_sort(
            F.collect_list(F.when(condition, F.col("phrase")))
        )
        return F.array_join(sorted_phrases, PHRASE_SEPARATOR)

    has_type = F.count("names") > 0
    return phrases.groupBy(offenses.columns).agg(
        F.when(has_type, concat_phrases(F.col("names")))
        .otherwise(F.col("offense"))
        .alias("family"),
        _word_set(
            F.when(has_type, concat_phrases(F.isnull("names"))).otherwise("")
        ).alias("qualifier"),
    )


def _find_similar_families(families: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each family with itself and with other cities' families meeting the cosine threshold."""
    words = _compute_word_weights(
        families.groupBy("family").agg(F.collect_set("city").alias("cities"))
    )
    vectors = words.groupBy("family").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("word", "weight")))
        ).alias("vector")
    )
    pairs = (
        _find_candidate_pairs(words.filter(F.col("reachable") >= min_similarity - 1e-6))
        .join(vectors, "family")
        .join(vectors.toDF("other_family", "other_vector"), "other_family")
    )
    family_words = F.map_keys("vector")
    other_words = F.map_keys("other_vector")
    dropped = F.array_except(family_words, other_words)
    added = F.array_except(other_words, family_words)
    is_subset = F.least(F.size(dropped), F.size(added)) == 0
    has_contrast_word = F.arrays_overlap(
        F.concat(dropped, added), F.lit(list(CONTRAST_WORDS))
    )
    products = F.map_zip_with("vector", "other_vector", lambda _, a, b: a * b)
    cosine = F.aggregate(
        F.array_compact(F.map_values(products)), F.lit(0.0), lambda acc, x: acc + x
    )
    similar_pairs = (
        pairs.filter(is_subset & ~has_contrast_word)
        .withColumn("similarity", once(F.round(cosine, 6)))
        .filter(F.col("similarity") >= min_similarity)
        .selectExpr(
            "stack(2, family, other_family, other_family, family)", "similarity"
        )
    )
    self_pairs = vectors.selectExpr(
        "family", "family AS other_family", "1D AS similarity"
    )
    return self_pairs.union(similar_pairs)


def _find_candidate_pairs(rare_words: DataFrame) -> DataFrame:
    """Return distinct pairs of families that share a rare word and together span multiple cities.

    Relies on prefix filtering: a family's common words alone have too little weight to reach the
    threshold (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007).
    """
    num_salts = F.ceil(F.col("families") / FAMILIES_PER_TASK)
    columns = ["word", "family", "cities"]
    salted_df = rare_words.select(
        *columns, F.pmod(F.hash("family"), num_salts).alias("task")
    )
    replicated_df = rare_words.select(
        *columns, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.join(
            replicated_df.toDF("word", "other_family", "other_cities", "task"),
            ["word", "task"],
        )
        .filter("family < other_family AND size(array_union(cities, other_cities)) > 1")
        .select("family", "other_family")
        .distinct()
    )


def _compute_word_weights(families: DataFrame) -> DataFrame:
    """Compute unit-norm IDF weights per family; ``reachable`` is the norm without rarer words."""
    words = families.withColumn("word", F.explode(_word_set("family")))
    frequencies = words.groupBy("word").agg(F.count("*").alias("families"))
    idf = F.log(1 + families.count() / F.col("families"))
    family_window = Window.partitionBy("family")
    cumulative_window = family_window.orderBy(F.desc("families"), "word")
    return materialize(
        words.join(frequencies, "word")
        .withColumn("weight", idf / F.sqrt(F.sum(idf**2).over(family_window)))
        .withColumn(
            "reachable", F.sqrt(F.sum(F.col("weight") ** 2).over(cumulative_window))
        ),
        "words",
    )
