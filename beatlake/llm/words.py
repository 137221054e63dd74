"""Word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` has ``lengths[i]`` words, stored in ``codes`` as indices into ``vocabulary``.
    """

    vocabulary: list[bytes]
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return lengths_to_offsets(self.lengths)[:-1]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position."""
        return self.vocabulary_hashes()[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``width``-word window within a text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.starts, counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: the space and U+0009 to U+000D."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]),
    )


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``hashes[start:end]`` in constant time per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), HASH_MULTIPLIER).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * np.full(
        len(prefix_sums), HASH_MULTIPLIER_INVERSE
    ).cumprod()[starts]
