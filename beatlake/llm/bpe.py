"""Byte-level BPE that uses a bucket queue instead of repeatedly scanning for the best pair.

The parts of the pre-tokens form a linked list. Each adjacent pair is queued by its merge rank, and
a hierarchical bitmap finds the lowest non-empty bucket. Entries made stale by a merge are skipped
when popped, so the running time is nearly linear even for a multi-megabyte pre-token. All distinct
pre-tokens in a slice of texts share one queue, which allows each bucket's merges to be vectorised.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from beatlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    run_offsets,
)
from beatlake.llm.corpus import sliced_udf, whole_text
from beatlake.llm.vocabularies import ID_TYPE, SPLIT_PATTERN

NO_MERGE = np.iinfo(np.int32).max
WORD_BITS = 64


def encode(text: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Encode text as token ids, packed into binary as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded independently, without special tokens. The pair with
    the lowest rank merges first; ties go to the leftmost. Null or empty text produces no ids.
    """
    encoder = BytePairEncoder(ranks)
    encode_udf = sliced_udf(lambda texts: {"ids": encoder.encode(texts)}, "ids binary")
    return encode_udf(whole_text(text))["ids"]


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode ids from :func:`encode` to bytes. Null decodes as empty; unknown ids are errors."""
    token_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary())

    def decode_batch(column: pa.Array) -> dict[str, pa.Array]:
        return {"bytes": _concat_entries(tokens, *from_binary_array(column, ID_TYPE))}

    return sliced_udf(decode_batch, "bytes binary")(F.coalesce(ids, F.lit(b"")))[
        "bytes"
    ]


class RankQueue:
    """A bucket queue of positions by rank, with a hierarchical bitmap of non-empty buckets."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-ranks // WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // WORD_BITS))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those ranked ``NO_MERGE``."""
        order = ranks.argsort()[: np.count_nonzero(ranks != NO_MERGE)]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        offset_list = offsets.tolist()
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offset_list, offset_list[1:]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                word = rank
                for level in self._levels:
                    word, bit = divmod(word, WORD_BITS)
                    level[word] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using one bit scan per level."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        word = rank
        for level in self._levels:
            word, bit = divmod(word, WORD_BITS)
            level[word] ^= 1 << bit
            if level[word]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairEncoder:
    """A BPE encoder backed by a sorted table of all token pairs that merge into another token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._gap = max(ranks.values()) + 1
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merge_ranks = zip(*merges, (np.iinfo(np.int64).max, NO_MERGE))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merge_ranks, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, processing each distinct word and pre-token only once."""
        words, word_offsets = _split_into_words(texts)
        pre_tokens = _pre_tokenize(words.dictionary)
        distinct = pre_tokens.flatten().dictionary_encode()
        ids = self._merge(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = _concat_entries(ids, distinct.indices, pre_tokens.offsets.to_numpy())
        return _concat_entries(ids, words.indices, word_offsets)

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_MERGE)

    def _parts(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return byte ids with sentinels around each pre-token; in-vocabulary ones get one id."""
        token_ids = np.array(
            [self._ranks.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        pieces = [
            piece[:1] if rank >= 0 else piece
            for piece, rank in zip(pre_tokens, token_ids.tolist())
        ]
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        parts = self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        parts[offsets[:-1][token_ids >= 0]] = token_ids[token_ids >= 0]
        return np.insert(parts, offsets, self._gap)

    def _merge(self, pre_tokens: list[bytes]) -> pa.Array:
        ids = self._parts(pre_tokens)
        positions = np.arange(len(ids))
        prev_pos, next_pos = positions - 1, positions + 1
        # The current merge rank of each part with its right neighbour.
        pair_ranks = np.append(self._rank_of(ids[:-1], ids[1:]), np.int32(NO_MERGE))
        queue = RankQueue(self._gap)
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            left = _drop_overlapping_pairs(candidates, next_pos)
            right = next_pos[left]
            previous = prev_pos[left]
            following = next_pos[right]
            adjacent = np.flatnonzero(previous[1:] == right[:-1]) + 1
            previous_ids = ids[previous]
            previous[adjacent], previous_ids[adjacent] = left[adjacent - 1], rank
            prev_ranks = self._rank_of(previous_ids, rank)
            next_ranks = self._rank_of(rank, ids[following])
            # If a merge creates a lower-ranked pair, defer the rest of this bucket.
            preempting = np.flatnonzero(np.minimum(prev_ranks, next_ranks) < rank)
            batch = slice(preempting[0] + 1 if len(preempting) else None)
            left = left[batch]
            right = right[batch]
            previous = previous[batch]
            following = following[batch]

            ids[left], ids[right] = rank, -1
            next_pos[left], prev_pos[following] = following, left
            pair_ranks[right], pair_ranks[left], pair_ranks[previous] = (
                NO_MERGE,
                next_ranks[batch],
                prev_ranks[batch],
            )
            changed = np.concatenate(
                [left, np.delete(previous, adjacent[adjacent < len(left)])]
            )
            if len(preempting):
                changed = np.concatenate([changed, candidates[candidates > right[-1]]])
            queue.push(pair_ranks[changed], changed)
        ids = ids[ids >= 0]
        sentinels = np.flatnonzero(ids == self._gap)
        return to_binary_array(
            np.delete(ids, sentinels).astype(ID_TYPE),
            sentinels - np.arange(len(sentinels)),
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries.

    These occur before a space adjacent to a visible ASCII character, and between an ASCII letter
    and a following non-letter ASCII character.
    """
    data, offsets = from_binary_array(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    is_boundary[:-1] |= (data == ord(" ")) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[1:]
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(
        pa.string()
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _pre_tokenize(words: pa.Array) -> pa.Array:
    """Split each word into pre-tokens. Most words contain only letters and need no splitting."""
    needs_split = ~pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    alpha_words = words.filter(~needs_split).cast(pa.binary())
    # Python's regex engines use different Unicode versions than tokenizers do.
    split_word = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    pre_tokens = [
        [match for match, _ in split_word(word)]
        for word in words.filter(needs_split).to_pylist()
    ]
    lists = [
        to_list_array(alpha_words, np.arange(len(alpha_words) + 1)),
        pa.array(pre_tokens, pa.list_(pa.binary())),
    ]
    return pa.concat_arrays(lists).take(needs_split.argsort(kind="stable").argsort())


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in "aaaa", starting with the leftmost."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _concat_entries(
    table: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Look up each sequence of indices in the table and concatenate the resulting bytes."""
    entries = table.take(indices)
    if entries.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, byte_offsets = from_binary_array(entries, np.uint8)
    return to_binary_array(data, byte_offsets[offsets])
