import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    attention_cost,
    assign_shards,
    pack_documents,
    plan_steps,
    plan_windows,
)
from beatlake.llm.vocabularies import ID_TYPE, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_doc_ids, generate_text

PACKING = PackingConfig(end_id=1, shard_bytes=200_000)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_contain_each_token_once_and_fill_sequences(spark, name):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|>  12\n\n", generate_text(0, 60_000)]
    texts += [generate_text(seed, int(1500 ** rng.random())) for seed in range(150)]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    packed_df = pack_documents(
        documents(spark, assign_doc_ids(texts)), get_tokenizer_path(name), PACKING
    )
    pieces = packed_df.collect()

    ids_by_doc = defaultdict(list)
    bytes_by_sequence = defaultdict(bytes)
    for piece in sorted(pieces):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], ID_TYPE).tolist()
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]])
        assert 4 * piece["length"] == len(piece["ids"]) > 0
        assert 4 * piece["offset"] == len(bytes_by_sequence[piece["sequence_id"]])
        bytes_by_sequence[piece["sequence_id"]] += piece["ids"]

    sequences = assemble_sequences(packed_df).collect()
    assert {row["sequence_id"]: row["ids"] for row in sequences} == bytes_by_sequence
    assert len({row["tier"] for row in sequences}) > 1
    partial_sequence_shards = [
        row["sequence_id"] >> 32
        for row in sequences
        if sum(row["lengths"]) != row["tier"]
    ]
    assert len(partial_sequence_shards) == len(set(partial_sequence_shards))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from([(64,), (4, 16, 64), (32, 64)]),
)
def test_at_most_one_window_is_partially_filled(lengths, tiers):
    windows = [
        (tier, w)
        for tier, tier_windows in plan_windows(lengths, tiers).items()
        for w in tier_windows
    ]
    gaps = [tier - sum(piece[0] for piece in window) for tier, window in windows]
    assert min(gaps, default=0) >= 0 and sum(map(bool, gaps)) <= 1
    packed_positions = [
        (doc, start + k) for _, w in windows for n, doc, start in w for k in range(n)
    ]
    assert sorted(packed_positions) == [
        (doc, k) for doc, n in enumerate(lengths) for k in range(n)
    ]


def test_fills_gap_from_shorter_tier_without_splitting():
    assert plan_windows([13, 3, 4], (4, 16)) == {
        16: [[(13, 0, 0), (3, 1, 0)]],
        4: [[(4, 2, 0)]],
    }


def test_attention_cost_is_balanced_across_ranks():
    rng = random.Random(2)
    windows = plan_windows([rng.randrange(1, 200) for _ in range(4000)], (256,))[256]
    *steps, _ = plan_steps(windows, per_rank=4, ranks=8)
    assert {len(batch) for step in steps for batch in step} == {4}
    costs = np.array(
        [[sum(map(attention_cost, batch)) for batch in step] for step in steps]
    )
    assert costs.max(axis=1).sum() < 1.01 * costs.mean(axis=1).sum()


def test_preserves_duplicate_rows_and_null_ids_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(None, "a b"), *[(3, generate_text(1, 50))] * 200, (4, None)]
    )
    path = get_tokenizer_path("byte_bpe_50k.json")
    config = PackingConfig(end_id=1, shard_bytes=5000)
    pieces = pack_documents(docs_df, path, config).collect()
    assert Counter(row["doc_id"] for row in pieces if not row["start"]) == {
        None: 1,
        3: 200,
        4: 1,
    }
    assert len({(row["sequence_id"], row["offset"]) for row in pieces}) == len(pieces)
    assert set(pack_documents(docs_df.repartition(5), path, config).collect()) == set(
        pieces
    )


@pytest.mark.parametrize("doc_id", [-1, None])
def test_heavily_duplicated_row_is_distributed_across_shards(spark, doc_id):
    rows = [
        *[(doc_id, generate_text(0, 20))] * 3001,
        *assign_doc_ids(generate_text(seed, 20) for seed in range(1000)),
    ]
    sharded_rows = assign_shards(documents(spark, rows), shard_bytes=30_000).collect()
    counts_by_row = Counter()
    counts_by_shard = Counter()
    for row in sharded_rows:
        counts_by_row[row["doc_id"], row["text"]] += row["copies"]
        counts_by_shard[row["shard"]] += row["copies"]
    assert counts_by_row == Counter(rows)
    assert max(counts_by_shard.values()) < len(rows) / 8


def test_empty_input(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    assert pack_documents(documents(spark, []), path, PACKING).collect() == []
