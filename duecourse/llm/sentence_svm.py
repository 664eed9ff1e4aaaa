"""A support vector machine with a Nystrom-approximated subsequence kernel, trained on labelled sentences.

A sentence is scored by its most toxic word, which makes this a multiple-instance SVM (Andrews, Tsochantaridis and
Hofmann, 2002): every word of a clean sentence must be negative, and at least one word of each toxic sentence, its
witness, must be positive. Training alternates between selecting witnesses and hard negatives, and solving the SVM in
the feature space spanned by a few hundred landmark words (Williams and Seeger, 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from duecourse.llm.batches import (
    build_binary_array,
    flatten_code_points,
    concat_ranges,
    lengths_to_offsets,
)
from duecourse.llm.string_kernel import SubsequenceKernel

# Longer words are split into sliding windows of this length with 50% overlap.
WINDOW_CHARS = 20
# Minimum number of consecutive single-character words to merge into one word (e.g. "w o r d").
SPACED_OUT_CHARS = 4
IGNORED, SPACE = 0, ord(" ")


@cache
def _build_case_fold_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    table = np.where(np.strings.isspace(characters), SPACE, IGNORED).astype("<u4")
    alphanumeric = np.flatnonzero(np.strings.isalnum(characters))
    table[alphanumeric] = [
        ord(chr(code_point).lower()[0]) for code_point in alphanumeric.tolist()
    ]
    return table


def _merge_spaced_letters(
    word_bounds: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Remove the word boundaries inside spaced-out words."""
    is_single_char = np.diff(word_bounds) == 1
    is_interior = np.zeros(len(word_bounds), bool)
    is_interior[1:-1] = is_single_char[:-1] & is_single_char[1:]
    is_interior[np.searchsorted(word_bounds, text_bounds)] = False
    run_ids = np.cumsum(~is_interior)
    return word_bounds[
        ~is_interior | (np.bincount(run_ids)[run_ids] < SPACED_OUT_CHARS)
    ]


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words without punctuation, and the offsets of each text in that array."""
    code_points, offsets = flatten_code_points(texts)
    folded = _build_case_fold_table().take(code_points)
    removed = np.flatnonzero(folded <= SPACE)
    letters = folded[folded > SPACE]
    text_bounds = offsets - np.searchsorted(removed, offsets)
    is_boundary = np.zeros(len(letters) + 1, bool)
    is_boundary[text_bounds] = is_boundary[
        (removed - np.arange(len(removed)))[folded[removed] == SPACE]
    ] = True
    bounds = _merge_spaced_letters(np.flatnonzero(is_boundary), text_bounds)

    stride = WINDOW_CHARS // 2
    num_windows = np.maximum(1, (np.diff(bounds) - 1) // stride)
    starts = np.repeat(bounds[:-1], num_windows) + stride * concat_ranges(
        np.zeros_like(num_windows), num_windows
    )
    ends = np.minimum(starts + WINDOW_CHARS, np.repeat(bounds[1:], num_windows))
    content = np.frombuffer(
        letters[concat_ranges(starts, ends - starts)]
        .tobytes()
        .decode("utf-32-le")
        .encode(),
        "u1",
    )
    byte_offsets = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))[
        lengths_to_offsets(ends - starts)
    ]
    return build_binary_array(content, byte_offsets).view(pa.string()), np.searchsorted(
        starts, text_bounds
    )


@dataclass(frozen=True)
class WordSvmModel:
    """A fitted word-level SVM. Margins reach about 1 in toxic sentences and stay below -1 in clean sentences."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    def __call__(self, words: pa.Array) -> np.ndarray:
        return self.kernel.evaluate(words, self.weights) + np.float32(self.bias)


def nystrom_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )


def solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Newton's method, minimising |w|^2 / 2 plus the cost-weighted squared hinge loss."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 / 2
            + costs @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(len(penalty))
    while True:
        active = signed_features @ weights < 1
        scaled = signed_features[active].T * (2 * costs[active])
        direction = (
            np.linalg.solve(
                np.diag(penalty) + scaled @ signed_features[active], scaled.sum(axis=1)
            )
            - weights
        )
        best_weights = min(
            (weights + direction / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best_weights) >= objective(weights) * (1 - 1e-5):
            return best_weights[:-1], float(best_weights[-1])
        weights = best_weights


@dataclass(frozen=True)
class SentenceSvm:
    """Multiple-instance SVM estimator. Each of the ``passes`` iterations adds the ``hard_words`` hardest negatives."""

    decay: float = 0.7
    landmarks: int = 768
    cost: float = 10.0
    passes: int = 5
    hard_words: int = 1000

    def fit(self, sentences: pa.Array, is_toxic: np.ndarray) -> WordSvmModel:
        """Fit a model to labelled sentences. If either class has no words, it gives every word a margin of -1."""
        words, offsets = tokenize_words(sentences)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        sentence_ids = np.repeat(np.arange(len(sentences)), np.diff(offsets))
        in_toxic_sentence = is_toxic[sentence_ids]
        clean_counts = np.bincount(
            word_ids[~in_toxic_sentence], minlength=len(vocabulary)
        )
        candidate_ids = word_ids[in_toxic_sentence]
        sentence_ids = sentence_ids[in_toxic_sentence]

        kernel = SubsequenceKernel.for_words(vocabulary, self.decay)
        model = WordSvmModel(kernel, np.zeros(kernel.size**3, np.float32), -1.0)
        if not len(candidate_ids) or not clean_counts.any():
            return model
        toxic_counts = np.bincount(candidate_ids, minlength=len(vocabulary))
        toxic_ratio = toxic_counts / (toxic_counts + clean_counts + 2)
        clean_ids = np.flatnonzero(clean_counts >= np.maximum(1, toxic_counts / 4))
        negatives = clean_ids[
            np.argsort(-clean_counts[clean_ids], kind="stable")[: self.hard_words]
        ]
        witness_scores = toxic_ratio
        for _ in range(self.passes):
            ranked = np.lexsort([-witness_scores[candidate_ids], sentence_ids])
            top_per_sentence = ranked[
                np.unique(sentence_ids[ranked], return_index=True)[1]
            ]
            witnesses, witness_counts = np.unique(
                candidate_ids[top_per_sentence], return_counts=True
            )
            model = self._solve(
                kernel,
                vocabulary.take(witnesses),
                witness_counts,
                vocabulary.take(negatives),
            )
            margins = model(vocabulary)
            witness_scores = np.clip(margins, -1, 1) + toxic_ratio
            unused = np.setdiff1d(clean_ids, negatives)
            negatives = np.append(
                negatives,
                unused[np.argsort(-margins[unused], kind="stable")[: self.hard_words]],
            )
            negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        return model

    def _solve(
        self,
        kernel: SubsequenceKernel,
        witnesses: pa.Array,
        witness_counts: np.ndarray,
        negatives: pa.Array,
    ) -> WordSvmModel:
        """Solve the SVM, using the most frequent witnesses and the first (hardest) negatives as landmarks."""
        top_witnesses = witnesses.take(
            np.argsort(-witness_counts, kind="stable")[: self.landmarks // 2]
        )
        landmarks = pa.concat_arrays(
            [top_witnesses, negatives[: self.landmarks - len(top_witnesses)]]
        )
        projection = nystrom_map(kernel.matrix(landmarks, landmarks))
        features = (
            kernel.matrix(pa.concat_arrays([witnesses, negatives]), landmarks)
            @ projection
        )
        labels = np.repeat([1.0, -1.0], [len(witnesses), len(negatives)])
        # Down-weight rare witnesses: a word selected for only one sentence may be a false positive.
        costs = self.cost * np.append(
            witness_counts**2 / (witness_counts**2 + 10), np.ones(len(negatives))
        )
        weights, bias = solve_svm(features, labels, costs)
        return WordSvmModel(kernel, kernel.fold(landmarks, projection @ weights), bias)
