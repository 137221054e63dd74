import random
from collections import Counter

from pyspark.sql import functions as F

from beatlake.llm.repeats import RepeatRules, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    Rows,
    documents,
    assign_doc_ids,
    generate_text,
    words,
)


def cut(spark, rows: Rows, rules: RepeatRules = RepeatRules(), **options) -> dict:
    result = remove_repeats(documents(spark, rows), rules, **options).collect()
    return {
        row["doc_id"]: (row["text"], list(map(tuple, row["removed"]))) for row in result
    }


def test_removes_duplicate_lines_ignoring_case_and_whitespace(spark):
    rows = [(2, "é\nSAME  line \nnew\n\n\nnew"), (1, "same line\nother"), (3, "other")]
    assert cut(spark, rows, RepeatRules(min_unit_words=1, passage_words=None)) == {
        1: ("same line\nother", []),
        2: ("é\nnew\n\n\n", [(2, 14), (20, 23)]),
        3: ("", [(0, 5)]),
    }


def test_paragraphs_match_across_line_breaks(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "a b\n \n a\nb c\n\nend")]
    actual = cut(
        spark, rows, RepeatRules("paragraph", min_unit_words=1, passage_words=None)
    )
    assert actual[2] == ("a b\n \nend", [(6, 14)])


def test_removes_duplicate_passage_within_line_and_keeps_short_repeats(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    notice = "All rights reserved.\n"
    rows = [
        (1, f"{notice}a {passage} b {short_passage} c"),
        (2, f"{notice}d {passage} e {short_passage} f"),
    ]
    start = len(notice) + 2
    assert cut(spark, rows) == {
        1: (rows[0][1], []),
        2: (f"{notice}d  e {short_passage} f", [(start, start + len(passage))]),
    }


def test_removes_later_occurrences_of_frequent_short_line(spark):
    notice = "All rights reserved.\n"
    rows = assign_doc_ids(
        [f"{notice}first", *(f"{notice.upper()}page {n}" for n in range(1, 50))]
    )
    assert cut(spark, rows) == {
        0: (rows[0][1], []),
        **{n: (f"page {n}", [(0, len(notice))]) for n in range(1, 50)},
    }


def test_repeats_within_document_count_towards_boilerplate_threshold(spark):
    rows = [(1, "".join(f"back to top\n{n}\n" for n in range(50)))]
    assert cut(spark, rows)[1][0] == "back to top\n" + "".join(
        f"{n}\n" for n in range(50)
    )


def test_texts_without_boilerplate_are_unchanged(spark):
    rare_line_texts = [
        f"Thanks for  reading\r\n\n \n{generate_text(n, 30)}" for n in range(49)
    ]
    short_line_texts = [f"See also\n}}\n\nthis is page {n}" for n in range(1500)]
    rows = assign_doc_ids([*rare_line_texts, *short_line_texts])
    assert cut(spark, rows) == {doc_id: (text, []) for doc_id, text in rows}


def test_custom_rank_column_determines_retained_occurrence(spark):
    line = generate_text(1, 20)
    passage = generate_text(2, 50)
    rows = [
        (1, f"{line}\na {passage}"),
        (2, f"{line}\nb {passage}"),
        (3, f"{line}\nc {passage}"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "fetched", F.expr("int(-nullif(doc_id, 3))")
    )
    actual = remove_repeats(docs_df, RepeatRules(rank="fetched")).collect()
    assert sorted(row[:2] for row in actual) == [(1, "a "), rows[1], (3, "c ")]


def test_retained_words_match_sequential_reference(spark):
    rng = random.Random(3)
    parts = [generate_text(seed, rng.randrange(1, 9)) for seed in range(25)] + [
        "la " * 15,
        *["\n"] * 9,
    ]
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(" ".join(rng.choices(parts, k=15)) for _ in range(80))]
    )
    actual = cut(
        spark, rows, RepeatRules(min_unit_words=3, passage_words=7), sizing=TINY_SIZING
    )
    lines_seen, first_seen = set(), {}
    for doc_id, text in rows:
        tokens, removed_positions, pos = words(text), set(), 0
        for line in (text or "").split("\n"):
            normalized_line = tuple(line.lower().split())
            if len(normalized_line) >= 3 and normalized_line in lines_seen:
                removed_positions.update(range(pos, pos + len(words(line))))
            lines_seen.add(normalized_line)
            pos += len(words(line))
        for pos in range(len(tokens) - 6):
            if first_seen.setdefault(tuple(tokens[pos : pos + 7]), (doc_id, pos)) <= (
                doc_id,
                pos - 7,
            ):
                removed_positions.update(range(pos, pos + 7))
        deduplicated_text, spans = actual[doc_id]
        assert words(deduplicated_text) == [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        assert deduplicated_text == text


def test_handles_edge_case_rows_and_existing_output_column(spark):
    line = generate_text(1, 25)
    long_text = generate_text(2, 200_000)
    rows = [
        (None, line),
        (4, line),
        (4, line),
        (5, None),
        (6, long_text),
        (7, f"x {long_text}"),
    ]
    docs_df = documents(spark, [*rows, *assign_doc_ids([line] * 1500, first=10)])
    result_df = remove_repeats(docs_df.withColumn("removed", F.lit(1)))
    assert result_df.columns == [*docs_df.columns, "removed"]
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        [(None, ""), *rows[1:5], (7, "x "), *assign_doc_ids([""] * 1500, first=10)]
    )


def test_empty_input(spark):
    assert cut(spark, []) == {}
