import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatlake.llm.near_duplicates import NearDuplicateFinder
from beatlake.llm.set_join import SetSimilarityJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    Rows,
    documents,
    lower_ascii,
    assign_doc_ids,
    generate_text,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(sets: dict[int, frozenset]) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }


def compute_expected_components(
    rows: Rows, width: int = 5
) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def families() -> Rows:
    """Generate texts of varied length with truncated and edited copies above and below the similarity threshold."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two three FOUR", "É", "é"]
    for length, num_variants in (
        (8, 8),
        (9, 8),
        (14, 12),
        (25, 15),
        (60, 130),
        (300, 10),
    ):
        variants = [generate_text(length, length).split()]
        for _ in range(num_variants):
            variant = list(rng.choice(variants))
            if rng.random() < 0.5:
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
            else:
                variant = variant[
                    : max(1, len(variant) - rng.randrange(length // 5 + 1))
                ]
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return assign_doc_ids(texts, first=-5)


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateFinder(),
        NearDuplicateFinder(join=SetSimilarityJoin(boundary=0, slice_weight=2000)),
        NearDuplicateFinder(join=SetSimilarityJoin(boundary=50), sizing=TINY_SIZING),
        NearDuplicateFinder(join=SetSimilarityJoin(boundary=1000)),
    ],
    ids=["by cost", "lists in tiny tiles", "both sides", "subsets"],
)
def test_components_match_brute_force(spark, search):
    rows = families()
    assert sorted(
        search.components(documents(spark, rows)).collect()
    ) == compute_expected_components(rows)


def test_components_are_exact_for_many_overlapping_sets_with_few_matches(spark):
    rng = random.Random(1)
    rows = assign_doc_ids(
        " ".join(rng.sample("abcdefghijklmnopq", 9)) for _ in range(300)
    )
    finder = NearDuplicateFinder(
        width=1, join=SetSimilarityJoin(boundary=0, slice_weight=3000)
    )
    expected = compute_expected_components(rows, width=1)
    assert 20 < len({component for *_, component in expected}) < 280
    assert sorted(finder.components(documents(spark, rows)).collect()) == expected


def test_pairs_include_all_matches_between_distinct_sets(spark):
    rows = families()
    finder = NearDuplicateFinder(join=SetSimilarityJoin(boundary=20, slice_weight=4000))
    pairs_df, membership_df = finder.pairs(documents(spark, rows))
    representatives = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert {
        row["doc_id"]: row["representative"] for row in membership_df.collect()
    } == {
        doc_id: representatives[shingles(text, 5)] if words(text) else doc_id
        for doc_id, text in rows
    }


def test_boundary_increases_with_posting_list_length(spark):
    def get_boundary(frequency: int) -> int:
        sets_df = spark.range(1, 400).select(
            F.col("id").alias("size"),
            F.sequence(F.lit(1), "id").alias("shared"),
            (frequency * (F.floor(F.col("id") / 5) + 1)).alias("scan_cost"),
        )
        return SetSimilarityJoin().choose_boundary(sets_df)

    assert get_boundary(2) == 4 < get_boundary(1000) < get_boundary(1_000_000) == 399


def test_handles_null_and_duplicate_ids_duplicate_rows_and_long_texts(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    long_text = generate_text(3, 100_000)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, "alone"),
        (8, None),
        (8, None),
    ]
    docs_df = documents(spark, [*rows, (20, long_text), (19, long_text + " more")])
    actual = Counter(
        (row[0], row[2]) for row in NearDuplicateFinder().components(docs_df).collect()
    )
    assert actual == {
        (None, 7): 1,
        (7, 7): 3,
        (None, None): 1,
        (8, 8): 2,
        (20, 19): 1,
        (19, 19): 1,
    }
    deduplicated_df = NearDuplicateFinder().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [
            (7, text_a),
            (7, text_b),
            (None, "alone"),
            (8, None),
            (19, long_text + " more"),
        ]
    )


def test_handles_duplicate_group_large_enough_for_salting(spark):
    rows = assign_doc_ids(
        [generate_text(1, 12)] * 2500 + [generate_text(2, 12)], first=3
    )
    actual = NearDuplicateFinder().components(documents(spark, rows)).collect()
    assert Counter(row["component_id"] for row in actual) == {3: 2500, 2503: 1}


def test_empty_input(spark):
    assert NearDuplicateFinder().components(documents(spark, [])).collect() == []
