"""Run every query on synthetic texts that stress pattern matchers and decoders."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from beatlake.llm import queries
from beatlake.llm.vocabularies import ID_TYPE, get_tokenizer_path
from tests.llm.support import generate_text

TEXTS = [
    b" " * 1_100_000,
    b"a" + b"\n" * 1_100_001 + b"b" + "\xa0 \t".encode() * 500 + b" c",
    b"x" * 300_000,
    b"7" * 300_000,
    b"token= " * 20_000,
    b"\xff cut \xe2\x82 " + generate_text(1, 60).encode(),
    b"<|endoftext|> \x00",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("extreme")
    doc_ids = range(len(TEXTS))
    texts = pa.array(TEXTS).view(pa.string())
    labels = pa.array([i % 2 for i in doc_ids], pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": labels}), path / "labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def token_ids() -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    texts = [text.decode(errors="replace") for text in TEXTS]
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.secret_spans,
        queries.quality_verdicts,
        queries.language_predictions,
        queries.texts_without_repeats,
        queries.language_model_scores,
        queries.near_duplicate_components,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_one_row_per_document(spark, folder, query):
    result = query(spark, folder).toArrow()
    assert sorted(result["doc_id"].to_pylist()) == list(range(len(TEXTS)))


def test_token_ids_match_reference_tokenizer(spark, folder, token_ids):
    actual = sorted(queries.token_round_trips(spark, folder).collect())
    assert [row["ids_sha256"] for row in actual] == [
        hashlib.sha256(ids).hexdigest() for ids in token_ids
    ]


def test_packed_pieces_match_reference_token_ids(spark, folder, token_ids):
    ids_with_eos = [ids + (1).to_bytes(4, "little") for ids in token_ids]
    pieces = queries.packed_pieces(spark, folder).collect()
    assert 4 * sum(piece["length"] for piece in pieces) == sum(map(len, ids_with_eos))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            ids_with_eos[doc_id][4 * start : 4 * (start + length)]
        )
