"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text classification using string kernels", 2002).

A word's features are all its three-symbol subsequences, each down-weighted by ``decay`` for every skipped symbol.
Start and end markers count as symbols. Inserting a character therefore only reduces the weight of the subsequences
that span it. The kernel is the cosine similarity of two such feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from duecourse.llm.batches import flatten_code_points

START, END, UNKNOWN = range(3)
RESERVED_SYMBOLS = 3
# Characters beyond the most frequent ones share symbols, which caps a weight table at 2 MB.
MAX_SYMBOLS = 80
SUBSEQUENCES_PER_BATCH = 1 << 17


@cache
def _enumerate_subsequences(
    length: int, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a word's position triples, their weights, and the gap weights from each position to each later one."""
    triples = np.array(list(combinations(range(length), 3))).T
    gaps = np.arange(length) - np.arange(length)[:, None] - 1
    gap_weights = np.triu(decay ** np.maximum(gaps, 0), 1)
    return (
        triples,
        (decay ** (triples[2] - triples[0] - 2)).astype(np.float32),
        gap_weights.astype(np.float32),
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted subsequence kernel.

    ``symbols`` maps code points to symbols; its last entry applies to all higher code points.
    """

    symbols: np.ndarray
    decay: float

    @staticmethod
    def for_words(words: pa.Array, decay: float) -> SubsequenceKernel:
        counts = np.bincount(flatten_code_points(words)[0], minlength=1)
        by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbols = np.full(len(counts) + 1, UNKNOWN, np.uint8)
        symbols[by_frequency] = RESERVED_SYMBOLS + np.arange(len(by_frequency)) % (
            MAX_SYMBOLS - RESERVED_SYMBOLS
        )
        return SubsequenceKernel(symbols, decay)

    @property
    def size(self) -> int:
        return int(self.symbols.max()) + 1

    def _norms(self, encoded: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
        """Compute each word's norm, sqrt(K(w, w)), by dynamic programming over position pairs."""
        matches = (encoded[:, None] == encoded[None]).astype(np.float32)
        partial_kernel = matches
        for _ in range(2):
            partial_kernel = matches * (
                gap_weights.T @ np.tensordot(gap_weights.T, partial_kernel, 1)
            )
        return np.sqrt(partial_kernel.sum(axis=(0, 1)))

    def _described(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequence codes, weights and norms for batches of non-empty words of equal length.

        The codes array has one row per subsequence and one column per word.
        """
        code_points, offsets = flatten_code_points(words)
        symbols = self.symbols.take(code_points, mode="clip")
        lengths = np.diff(offsets)
        size = self.size
        for length in np.unique(lengths).tolist():
            (first, second, third), weights, gap_weights = _enumerate_subsequences(
                length + 2, self.decay
            )
            length_bucket = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                length_bucket,
                1 + len(length_bucket) * len(weights) // SUBSEQUENCES_PER_BATCH,
            ):
                encoded = np.empty((length + 2, len(rows)), np.int32)
                encoded[0], encoded[1:-1], encoded[-1] = (
                    START,
                    symbols[offsets[rows] + np.arange(length)[:, None]],
                    END,
                )
                codes = (
                    (encoded * size**2)[first]
                    + (encoded * size)[second]
                    + encoded[third]
                )
                yield rows, codes, weights, self._norms(encoded, gap_weights)

    def _features(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return normalised features in sparse COO form (rows, codes, values). Duplicate entries must be summed."""
        parts = [
            (
                np.tile(rows, len(weights)),
                codes.ravel(),
                (weights[:, None] / norms).ravel(),
            )
            for rows, codes, weights, norms in self._described(words)
        ]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def _dense(self, words: pa.Array, column_map: np.ndarray) -> np.ndarray:
        rows, codes, values = self._features(words)
        matrix = np.zeros((len(words), column_map.max() + 2), np.float32)
        np.add.at(matrix, (rows, column_map[codes]), values)
        return matrix[:, :-1]

    def matrix(
        self, words: pa.Array, landmarks: pa.Array, block: int = 256
    ) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_codes = np.unique(self._features(landmarks)[1])
        column_map = np.full(self.size**3, -1)
        column_map[landmark_codes] = np.arange(len(landmark_codes))
        right = self._dense(landmarks, column_map).T
        return np.vstack(
            [
                self._dense(words[i : i + block], column_map) @ right
                for i in range(0, len(words), block)
            ]
        )

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to equivalent primal weights, one per subsequence, for use in ``evaluate``."""
        rows, codes, values = self._features(landmarks)
        return np.bincount(codes, values * coefficients[rows], self.size**3).astype(
            np.float32
        )

    def evaluate(self, words: pa.Array, primal_weights: np.ndarray) -> np.ndarray:
        """Compute each word's weighted sum of landmark kernel values, at a cost independent of the landmark count."""
        scores = np.zeros(len(words), np.float32)
        for rows, codes, weights, norms in self._described(words):
            scores[rows] = weights @ primal_weights.take(codes) / norms
        return scores
