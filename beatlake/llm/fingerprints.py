"""Weighted MinHash document fingerprints using consistent weighted sampling.

Each text is a bag of lowercase words weighted by term frequency. Each sample selects a word and a
quantised weight level, using gamma and uniform variates that depend only on the word. Two texts
produce the same sample with probability equal to their generalised Jaccard similarity: the sum of
minimum weights divided by the sum of maximum weights (Ioffe, "Improved consistent sampling,
weighted minhash and L1 sketching", 2010).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    parent_indices,
    run_offsets,
)
from beatlake.llm.corpus import Columns, sliced_udf, whole_text
from beatlake.llm.words import split_words

SAMPLES = 64
SAMPLE_BYTES = 4


def fingerprint(
    text: Column | str, num_samples: int = SAMPLES, seed: int = 0
) -> Column:
    """Compute a text's fingerprint as binary, with four bytes per sample.

    The result depends only on the text's words and the arguments, so it can be stored and compared
    across runs. Null texts and texts without words have an all-zero fingerprint.
    """
    return fingerprints(num_samples, seed, only=text)["only"]


def fingerprints(
    num_samples: int = SAMPLES, seed: int = 0, **texts: Column | str
) -> Column:
    """Return a struct with a fingerprint per named text column, sampling shared words only once."""
    names = list(texts)

    def fingerprint_batch(*columns: pa.Array) -> Columns:
        distinct = pa.concat_arrays(columns).dictionary_encode()
        signatures = compute_signatures(distinct.dictionary, num_samples, seed)
        offsets = np.arange(len(signatures) + 1) * num_samples
        binary = to_binary_array(signatures.ravel(), offsets).take(distinct.indices)
        num_rows = len(columns[0])
        return {
            name: binary.slice(i * num_rows, num_rows) for i, name in enumerate(names)
        }

    schema = ", ".join(f"`{name}` binary" for name in names)
    return sliced_udf(fingerprint_batch, schema)(*map(whole_text, texts.values()))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    width = F.lit(SAMPLE_BYTES)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.size(matches) / F.size(starts)


def compute_signatures(
    texts: pa.Array, num_samples: int = SAMPLES, seed: int = 0
) -> np.ndarray:
    """Return a signature matrix with one row of 32-bit samples per text."""
    words = split_words(pc.utf8_lower(texts))
    signatures = np.zeros((len(texts), num_samples), "<u4")
    if not len(words.codes):
        return signatures
    occurrences = np.sort(parent_indices(words.lengths) << 32 | words.codes)
    offsets = run_offsets(occurrences)
    text_ids, word_ids = np.divmod(occurrences[offsets[:-1]], 1 << 32)
    # Deduplicate (word, weight) pairs across texts so that each is sampled only once.
    term_ids, terms = pd.factorize(word_ids << 32 | np.diff(offsets))
    hashes = words.vocabulary_hashes()[terms >> 32]
    log_weights = np.log(terms & 0xFFFFFFFF).astype(np.float32)
    text_starts = run_offsets(text_ids)[:-1]
    salts = _mix_bits(
        np.arange(1, num_samples + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    for sample, salt in enumerate(salts):
        min_hashes = np.minimum.reduceat(
            _draw_weighted_samples(hashes ^ salt, log_weights).take(term_ids),
            text_starts,
        )
        signatures[text_ids[text_starts], sample] = min_hashes.astype(np.uint32)
    return signatures


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return a uint64 per term: the score to minimise (high 32 bits) and the sample (low 32)."""
    bits = _mix_bits(seeds)
    fields = [
        *bits.view(np.uint16).reshape(-1, 4).T,
        (seeds * HASH_MULTIPLIER).view(np.uint16)[3::4],
    ]
    *uniform, phase = (
        (field + np.float32(0.5)) * np.float32(2**-16) for field in fields
    )
    # The negative logarithm of a product of two uniform variates follows Gamma(2, 1).
    step = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    level = np.floor(log_weights / step + phase)
    score = scale * np.exp(step * (phase - level - 1))
    halves = bits.view(np.uint32)
    halves[0::2] = seeds.astype(np.uint32) + level.astype(np.uint32)
    halves[1::2] = score.view(np.uint32)
    return bits
