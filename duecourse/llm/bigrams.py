"""Tokenization, bigram counting and shard assignment for blocks of text.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token. The end token also serves as
the context of a text's first word. As is usual for n-gram models, words and bigrams are keyed by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from duecourse.llm.batches import batch_by_size, iter_row_chunks

BLOCK_BYTES = 9 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return map(
        pa.Table.from_batches,
        batch_by_size(
            iter_row_chunks(batches, 1 << 20), lambda chunk: chunk.nbytes, BLOCK_BYTES
        ),
    )


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts << 23 | contexts >> 41) * HASH_MULTIPLIER ^ words


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys map to sorted shard ids."""
    return ((keys >> 32) * num_shards >> 32).astype(np.int32)


def _tokenize(texts: pa.Array) -> pa.Array:
    """Return the tokens of all texts as a flat array. The end token is the empty string."""
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    keep_mask = pc.binary_length(token_lists.values).to_numpy() > 0
    keep_mask[token_lists.offsets.to_numpy()[1:] - 1] = True
    return token_lists.values.filter(keep_mask).cast(pa.binary())


@dataclass(frozen=True)
class TokenBlock:
    """Dictionary-encoded tokens: ``lexicon`` holds the sorted distinct word hashes, and ``tokens`` indexes into it."""

    lexicon: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def of(texts: pa.ChunkedArray) -> TokenBlock:
        encoded = (
            pa.chunked_array(map(_tokenize, texts.chunks))
            .dictionary_encode()
            .combine_chunks()
        )
        pa.default_memory_pool().release_unused()
        word_hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        lexicon, lexicon_indices = np.unique(word_hashes, return_inverse=True)
        return TokenBlock(
            lexicon, lexicon_indices.astype(np.int32)[encoded.indices.to_numpy()]
        )

    @property
    def text_starts(self) -> np.ndarray:
        return np.flatnonzero(np.roll(self.tokens, 1) == self.tokens[-1])

    def counted_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context hashes, word hashes and counts of the distinct bigrams, sorted by context and word."""
        codes, counts = np.unique(
            np.roll(self.tokens, 1).astype(np.int64) << 32 | self.tokens,
            return_counts=True,
        )
        return (
            self.lexicon[codes >> 32],
            self.lexicon[codes & 0xFFFFFFFF],
            counts.astype(np.int32),
        )

    def token_keys(self) -> np.ndarray:
        """Return the hash of the bigram ending at each token."""
        return hash_bigrams(
            self.lexicon[np.roll(self.tokens, 1)], self.lexicon[self.tokens]
        )
