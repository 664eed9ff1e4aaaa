"""Pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes independently.

Merges never cross word boundaries, so a corpus can be tokenized by encoding each distinct word once and reusing the
result. Boundaries match the byte-level split pattern and are computed per batch with vectorized operations.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Collection
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from duecourse.llm.batches import (
    BatchMemoizer,
    build_binary_array,
    build_list_array,
    flatten_bytes,
    flatten_code_points,
    concat_ranges,
)
from duecourse.storage.paths import SharedPath
from duecourse.storage.shipping import ship_package

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Contraction suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
# Byte encoding in tokenizer files: printable bytes map to themselves, the rest to consecutive code points from U+0100.
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)
}


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors as a JSON string. Defaults to the one in ``$TOKENIZER_DIR``."""
    spec_path = SharedPath(
        spark,
        path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}",
    )
    spec = spec_path.read_json()
    _check_supported(spec)
    ship_package(spark)
    return spark.sparkContext.broadcast(json.dumps(spec))


def get_added_tokens(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


@cache
def _get_char_class_cache() -> np.ndarray:
    return np.full(0x110000, UNSEEN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Cache misses use the tokenizer library to match its Unicode version."""
    class_cache = _get_char_class_cache()
    classes = class_cache.take(code_points)
    if classes.all():
        return classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[classes == UNSEEN]).tolist():
        probes = {"a": LETTER, "1": NUMBER, "!": SYMBOL}
        class_cache[code_point] = next(
            (
                char_class
                for probe, char_class in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            ),
            SPACE,
        )
    return class_cache.take(code_points)


def _find_special_token_spans(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the start and end offsets of special tokens as an array of shape (2, n)."""
    spans = []
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for offset, text in zip(offsets.tolist(), texts.to_pylist(), strict=False):
            spans += [
                (offset + match.start(), offset + match.end())
                for match in pattern.finditer(text)
            ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word start positions. ``is_boundary`` marks where texts start and end."""
    classes = _classify_code_points(code_points)
    is_space = classes == SPACE
    is_word_start = is_boundary.copy()
    # A run of one character class forms a word, together with one leading space.
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # To allow for that space, split off the last character of a whitespace run unless the text ends there.
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def split_words(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of UTF-8 encoded words, and return it with the offsets that delimit each text.

    Each occurrence of a special token is a single word, and the text on either side is split independently.
    """
    code_points, offsets = flatten_code_points(texts)
    special_starts, special_ends = _find_special_token_spans(
        texts, offsets, special_tokens
    )
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
    is_word_start = _find_word_starts(code_points, is_boundary)
    is_word_start[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False

    content, byte_offsets = flatten_bytes(texts)
    is_start_byte = np.append(content & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_word_start
    word_offsets = np.flatnonzero(is_start_byte)
    return build_binary_array(content, word_offsets), np.searchsorted(
        word_offsets, byte_offsets
    )


class TextEncoder:
    """Encodes texts as lists of token ids, using a memoized function that encodes distinct words."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        special_tokens: Collection[str],
    ) -> None:
        self._encode_words = BatchMemoizer(encode_words)
        self._specials = special_tokens

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts, self._specials)
        encoded = self._encode_words(words)
        return build_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])


def pack_ids(token_ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into one binary value of little-endian 32-bit integers."""
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    return build_binary_array(
        token_ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
    )


def get_ids_sql_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"
