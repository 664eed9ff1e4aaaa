"""Vectorised byte-pair encoding using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap greedy longest match
runs first, all adjacent pairs are verified in bulk, and only words that fail fall back to sequential merging.
"""

from __future__ import annotations

import heapq
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from duecourse.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_bytes,
    lengths_to_offsets,
)
from duecourse.llm.words import BYTE_TO_UNICODE, get_added_tokens

NO_TOKEN = -1
NO_MERGE_RANK = np.iinfo(np.int32).max


class BytePairModel:
    """Byte-level BPE model built from the vocabulary and merges of a tokenizer file."""

    def __init__(self, spec: dict) -> None:
        vocab = spec["model"]["vocab"]
        unicode_to_byte = {
            code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.specials = {
            content.encode(): token for content, token in get_added_tokens(spec).items()
        }
        id_to_bytes = {token: content for content, token in self.specials.items()}
        id_to_bytes |= {
            n: text.translate(unicode_to_byte).encode("latin-1")
            for text, n in vocab.items()
            if n not in id_to_bytes
        }
        vocab_size = max(id_to_bytes) + 1
        self._contents = pa.array(
            [id_to_bytes.get(token, b"") for token in range(vocab_size + 1)],
            pa.binary(),
        )
        self._byte_tokens = [vocab[chr(BYTE_TO_UNICODE[byte])] for byte in range(256)]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]

        merge_pairs = np.array(list(self._ranks), np.int64).reshape(-1, 2)
        self._merge_keys = pd.Index(merge_pairs[:, 0] << 32 | merge_pairs[:, 1])
        self._born = np.full(vocab_size, NO_TOKEN)
        self._born[self._merged] = np.arange(len(merges))
        if (
            len(set(self._merged)) < len(merges)
            or (self._born[merge_pairs].T >= np.arange(len(merges))).any()
        ):
            raise ValueError(
                "every token must come from one merge, of tokens that came before it"
            )
        self._parts = np.zeros((vocab_size, 2), np.int64)
        self._parts[self._merged] = merge_pairs
        self._build_trie(
            {id_to_bytes[token]: token for token in self._reachable_tokens(merge_pairs)}
        )

    def _reachable_tokens(self, merge_pairs: np.ndarray) -> set[int]:
        """Return the tokens that are the BPE encoding of their own bytes. Only these are valid match candidates."""
        valid_mask = self.compatible(
            merge_pairs[:, 0], merge_pairs[:, 1], before=np.arange(len(merge_pairs))
        )
        reachable = set(self._byte_tokens)
        for pair, token, is_valid in zip(
            self._ranks, self._merged, valid_mask, strict=True
        ):
            if is_valid and reachable.issuperset(pair):
                reachable.add(token)
        return reachable

    def _build_trie(self, bytes_to_id: dict[bytes, int]) -> None:
        """Build the token trie. Edge n, keyed by parent node and byte, leads to node n. The root is ``NO_TOKEN``."""
        prefixes = list(
            {
                content[:end]
                for content in bytes_to_id
                for end in range(1, len(content) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], NO_TOKEN) * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(
            [bytes_to_id.get(prefix, NO_TOKEN) for prefix in prefixes]
        )

    def _longest_matches(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each byte and its end offset, without crossing word boundaries."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        tokens, ends = np.empty((2, len(content)), np.int64)
        starts = np.arange(len(content))
        nodes = np.full(len(content), NO_TOKEN)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + content[starts + depth])
            starts = starts[nodes != NO_TOKEN]
            nodes = nodes[nodes != NO_TOKEN]
            depth = depth + 1
            node_tokens = self._node_tokens[nodes]
            match_starts = starts[node_tokens != NO_TOKEN]
            tokens[match_starts], ends[match_starts] = (
                node_tokens[node_tokens != NO_TOKEN],
                match_starts + depth,
            )
            is_active = starts + depth < word_ends[starts]
            starts = starts[is_active]
            nodes = nodes[is_active]
        return tokens, ends

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match and return a flat token array with word offsets."""
        content, offsets = flatten_bytes(words)
        tokens, ends = self._longest_matches(content, offsets)
        is_start = np.zeros(len(content) + 1, bool)
        frontier = offsets
        is_start[-1] = True
        while len(frontier := frontier[~is_start[frontier]]):
            is_start[frontier] = True
            frontier = ends[frontier]
        starts = np.flatnonzero(is_start)
        return tokens[starts[:-1]], np.searchsorted(starts, offsets)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``before``.

        Merges on either side of the boundary are undone in reverse rank order. At each step, the two tokens at the
        boundary must have no merge that precedes the one just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_ranks = self._merge_keys.get_indexer(left << 32 | right)
            has_conflict = (boundary_ranks != NO_TOKEN) & (boundary_ranks < before)
            is_compatible[pending[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self._born[left], self._born[right]) != NO_TOKEN
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._born[left] > self._born[right]
            before = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return is_compatible

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        return np.unique(
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )

    def merge_exactly(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly applying the lowest-ranked, leftmost merge. A heap keeps long words O(n log n)."""
        tokens = [NO_TOKEN, *map(self._byte_tokens.__getitem__, word), NO_TOKEN]
        ranks = self._ranks
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) == rank:
                tokens[pos], tokens[right_pos] = self._merged[rank], NO_TOKEN
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                for pair_start in (prev_pos[pos], pos):
                    if (
                        rank := ranks.get(
                            (tokens[pair_start], tokens[next_pos[pair_start]])
                        )
                    ) is not None:
                        heapq.heappush(heap, (rank, pair_start))
        return [token for token in tokens if token != NO_TOKEN]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        tokens, offsets = self.propose(words)
        is_special = pc.is_in(
            words, pa.array(list(self.specials), pa.binary())
        ).to_numpy(zero_copy_only=False)
        fallback_indices = np.union1d(
            self.failing_words(tokens, offsets), np.flatnonzero(is_special)
        )
        exact = [
            [self.specials[word]] if word in self.specials else self.merge_exactly(word)
            for word in words.take(fallback_indices).to_pylist()
        ]
        reencoded = build_list_array(
            np.fromiter(chain.from_iterable(exact), np.int32),
            lengths_to_offsets(list(map(len, exact))),
        )
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [build_list_array(tokens.astype(np.int32), offsets), reencoded]
        ).take(take_indices)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list to text. Null and unknown ids are skipped; invalid UTF-8 becomes replacement characters."""
        tokens = token_ids.flatten().fill_null(NO_TOKEN).to_numpy()
        empty_id = len(self._contents) - 1
        content, offsets = flatten_bytes(
            self._contents.take(
                np.where((tokens < 0) | (tokens > empty_id), empty_id, tokens)
            )
        )
        texts = build_binary_array(
            content,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
