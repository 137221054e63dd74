"""Load pretrained tokenizer files."""

import base64
import json
import os
from collections.abc import Callable
from functools import cache, partial
from itertools import cycle
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a long whitespace pre-token. tiktoken's regex engine overflows its stack on a million
# whitespace characters, so these pre-tokens are split out first and matched whole.
LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{1000,})(?!\S)")
WHOLE_TEXT_PATTERN = r"(?s).+"
# Texts of up to this many characters can't overflow that stack.
SAFE_LENGTH = 100_000
# Token ids are stored as training loaders read them: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

Encoder = Callable[[str], np.ndarray]


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the named file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also token ids."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encoder_factory(path: Path | str) -> Callable[[], Encoder]:
    """Read a ``tokenizers`` file and return a factory that tasks call to build an encoder.

    Executors don't need access to the file. No special tokens are added, and any that appear in
    the input are encoded as ordinary text. Plain byte-level BPE runs on tiktoken, which produces
    the same ids five times as fast.
    """
    definition = Path(path).read_text("utf-8")
    ranks = _extract_byte_level_ranks(json.loads(definition))

    def build_hf_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    return partial(_build_rank_encoder, ranks) if ranks else build_hf_encoder


def _build_rank_encoder(ranks: dict[bytes, int]) -> Encoder:
    @cache
    def get_encoder(pattern: str) -> Encoder:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return partial(encoding.encode_to_numpy, disallowed_special=())

    def encode(text: str) -> np.ndarray:
        if len(text) <= SAFE_LENGTH:
            return get_encoder(SPLIT_PATTERN)(text)
        parts = zip(
            cycle([SPLIT_PATTERN, WHOLE_TEXT_PATTERN]),
            LONG_WHITESPACE_PATTERN.split(text),
        )
        return np.concatenate([get_encoder(pattern)(part) for pattern, part in parts])

    return encode


def _extract_byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE that merges in id order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        "merges" not in model
        or any(map(model.get, unsupported_options))
        or definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in definition.get("added_tokens", []))
    ):
        return None
    # Byte-level vocabularies store printable bytes as is and map the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:])
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
