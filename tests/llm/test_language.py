from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatlake.llm.language import (
    MAX_BROADCAST_ENTRIES,
    LanguageProfiles,
    identify_languages,
    learn_profiles,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_doc_ids

SAMPLES = {
    "en": "The weather is fine, and the children play with their friends in the garden.",
    "de": "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    "ru": "Погода хорошая, и дети играют с друзьями в саду.",
}


def profile(text: str, size: int) -> list[str]:
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    padded = [f" {word} " for word in letters.split()]
    ngrams = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngrams[" "]
    return sorted(ngrams, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram))[:size]


@pytest.fixture(params=[MAX_BROADCAST_ENTRIES, 0], ids=["broadcast", "joined"])
def limit(request) -> int:
    return request.param


def detect_languages(
    spark, texts: list[str | None], profiles: LanguageProfiles, broadcast_limit: int
) -> list:
    result_df = identify_languages(
        documents(spark, assign_doc_ids(texts)), profiles, broadcast_limit
    )
    return [
        language
        for _, language in sorted(result_df.select("doc_id", "language").collect())
    ]


def test_scores_match_reference_out_of_place_distance(spark, limit):
    size = 60
    rows = assign_doc_ids([*SAMPLES.values(), "unlabelled", None, "123"])
    profiles = learn_profiles(
        documents(spark, rows, [*SAMPLES, None, "en", "digits"]), size
    )
    assert {row["lang"] for row in profiles.entries.collect()} == {"de", "en", "ru"}
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "die Kinder", "ДЕТИ", "the weather " * 40_000]
    actual = detect_languages(spark, texts, profiles, limit)
    assert [row["lang"] for row in actual[-4:]] == ["und", "de", "ru", "en"]
    for text, row in zip(texts, actual, strict=True):
        doc_profile = profile(text or "", size)
        distance, lang = min(
            (
                sum(
                    abs(lang_profile.index(g) - i) if g in lang_profile else size
                    for i, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in (
                (lang, profile(sample, size)) for lang, sample in SAMPLES.items()
            )
        )
        assert row == (
            (lang, pytest.approx(1 - distance / size / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )


def test_breaks_ties_alphabetically_and_preserves_duplicate_rows_and_input_columns(
    spark, limit
):
    docs_df = documents(spark, [(None, "same")] * 3, ["zz", "zz", "aa"])
    result_df = identify_languages(
        docs_df.withColumn("language", F.lit(1)), learn_profiles(docs_df), limit
    )
    assert result_df.columns == [*docs_df.columns, "language"]
    assert [row["language"] for row in result_df.collect()] == [("aa", 1.0)] * 3


def test_empty_profiles_and_empty_input(spark, limit):
    empty_profiles = learn_profiles(documents(spark, []))
    assert detect_languages(spark, ["some text"], empty_profiles, limit) == [
        ("und", 0.0)
    ]
    assert detect_languages(spark, [], empty_profiles, limit) == []
    assert (
        detect_languages(
            spark, [], learn_profiles(documents(spark, [(1, "a")], ["en"])), limit
        )
        == []
    )
