from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from beatlake.llm.vocabularies import ID_TYPE, get_tokenizer_path
from tests.llm.support import documents, generate_text

CLEAN = generate_text(1, 200)
PASSAGE = generate_text(2, 60)


def test_packed_output_reflects_all_stages(spark, tmp_path):
    long_text = generate_text(9, 40_000)
    rows = [
        *[(1, CLEAN)] * 2,
        (2, CLEAN.upper() + " again"),
        (3, "spam " * 100),
        (4, None),
        (5, f"{generate_text(3, 50)} {PASSAGE}"),
        (6, f"before {PASSAGE} after {generate_text(4, 50)}"),
        # Fake password, used only for testing.
        (7, f"{generate_text(5, 30)} password=notarealone1"),
        (None, long_text),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc: dict[int | None, list[int]] = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {
        1: CLEAN,
        5: f"{generate_text(3, 50)} {PASSAGE}",
        6: f"before  after {generate_text(4, 50)}",
        7: f"{generate_text(5, 30)} password=[SECRET]",
        None: long_text,
    }


@pytest.mark.parametrize("name", ["substring_dedup", "secret_scan"])
def test_text_editing_stages_preserve_columns_and_update_n_chars(spark, name):
    # Fake token, used only for testing.
    rows = [
        (1, PASSAGE),
        (2, f"é {PASSAGE} token=abcdefghijk"),
        (3, None),
        (3, None),
        (None, "x"),
    ]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, documents(spark, rows), "unused"
    )
    assert result_df.columns == corpus_pipeline.COLUMNS
    actual = result_df.collect()
    assert list(Counter(rows) - Counter(row[:2] for row in actual)) == [rows[1]]
    assert all(row["n_chars"] == (row["text"] and len(row["text"])) for row in actual)


def test_keeps_boilerplate_line_only_in_first_document(spark):
    rows = [(n, f"Share this page\n{generate_text(n, 30)}") for n in range(60)]
    actual = corpus_pipeline.cut_repeated_text(
        spark, documents(spark, rows), "unused"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        rows[0],
        *((n, generate_text(n, 30)) for n in range(1, 60)),
    ]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
