import itertools

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from beatlake.llm.bpe import BytePairEncoder, RankQueue, decode, encode
from beatlake.llm.vocabularies import (
    ID_TYPE,
    SPLIT_PATTERN,
    read_ranks,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts, generate_text

TEST_CHARACTERS = "  \n\u00a0\x1c'slé1."
CANDIDATE_TOKENS = [
    bytes(seq) for n in (2, 3, 4, 5) for seq in itertools.product(b"ab", repeat=n)
]


def encode_with_tiktoken(ranks: dict[bytes, int], texts: list[str]) -> list[bytes]:
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text), ID_TYPE).tobytes() for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(get_tokenizer_path(f"{name}.tiktoken"))
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> we'll  12345   \n\n x　y   ",
        *[generate_text(1, 500)] * 2,
        generate_text(2, 5000).replace(" ", ""),
        "a" * 20_001 + "=" * 9999 + " " * 777,
    ]
    token_ids = encode("text", ranks)
    rows = evaluate_on_texts(spark, F.array(token_ids, decode(token_ids, ranks)), texts)
    assert [row[0] for row in rows] == encode_with_tiktoken(
        ranks, [text or "" for text in texts]
    )
    assert [row[1].decode() for row in rows] == [text or "" for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(CANDIDATE_TOKENS), unique=True, min_size=8),
    st.lists(st.text("aabb ", max_size=40), min_size=1, max_size=5),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *tokens]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert BytePairEncoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(TEST_CHARACTERS, max_size=12), min_size=1, max_size=8))
def test_pre_tokenization_matches_tiktoken(texts):
    pairs = map(
        bytes, itertools.product(sorted(set(TEST_CHARACTERS.encode())), repeat=2)
    )
    vocabulary = [*(bytes([byte]) for byte in range(256)), *pairs]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert BytePairEncoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks, texts)


def test_unicode_character_classes_match_tiktoken():
    ranks = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    code_points = [*range(0x3100), *range(0xE000, 0x34000, 7)]
    texts = [f"a{character}'s  {character}1" for character in map(chr, code_points)]
    assert BytePairEncoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks, texts)


def test_multi_megabyte_pre_token_round_trips(spark):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    text = (
        generate_text(3, 400_000).replace(" ", "") + "=" * 1_000_000 + " " * 1_000_000
    )
    assert evaluate_on_texts(spark, decode(encode("text", ranks), ranks), [text]) == [
        text.encode()
    ]


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64]), np.arange(4))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 3])
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [0, 4096, 299_999]
    assert not queue


def test_handles_empty_and_null_input_and_rejects_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert evaluate_on_texts(spark, encode("text", ranks), []) == []
    assert evaluate_on_texts(
        spark, decode(F.col("text").cast("binary"), ranks), [None]
    ) == [b""]
    with pytest.raises(PythonException):
        evaluate_on_texts(spark, decode(F.col("text").cast("binary"), ranks), ["zzzz"])
