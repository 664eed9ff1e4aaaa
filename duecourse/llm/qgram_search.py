"""Approximate matching of many passages against a batch of texts, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1)
q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006),
and only bands that reach this threshold are aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from duecourse.llm.batches import concat_ranges, lengths_to_offsets, slices

BLANK = ord(" ")
PADDING = 0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_SLOT_BITS = 22
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 2048


@cache
def _build_case_fold_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    folded = np.full(len(code_points), BLANK, np.uint32)
    alphanumeric = np.flatnonzero(np.strings.isalnum(code_points.view("<U1")))
    folded[alphanumeric] = [
        ord(chr(code_point).lower()[0]) for code_point in alphanumeric.tolist()
    ]
    return folded


def normalise(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and collapse each run of non-alphanumeric characters into a single space.

    Return the normalised code points and a boolean mask of the input characters that were retained.
    """
    folded = _build_case_fold_table().take(code_points)
    keep_mask = folded != BLANK
    keep_mask[1:] |= folded[:-1] != BLANK
    return folded[keep_mask], keep_mask


def hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only add false positives, which the alignment rejects."""
    hashes = np.zeros(max(0, len(code_points) - q + 1), np.uint32)
    for shift in range(q):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


class PassageIndex:
    """A q-gram index of normalised passages, each with its own maximum edit distance."""

    def __init__(
        self, passages: Sequence[np.ndarray], max_edits: Sequence[int], q: int
    ) -> None:
        self.q = q
        self.budgets = np.array(max_edits)
        self.lengths = np.array(list(map(len, passages)))
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        # Bin width in diagonals. A band spans two adjacent bins.
        self.step = int(self.budgets.max()) + 1
        # Maximum number of text positions covered by one band and its alignment.
        self.reach = int(self.lengths.max()) + 4 * self.step
        valid_mask = np.arange(self.lengths.max()) < self.lengths[:, None]
        self.letters = np.full(valid_mask.shape, PADDING, np.uint32)
        self.letters[valid_mask] = np.concatenate(passages)

        passage_idx, offsets = np.nonzero(valid_mask[:, q - 1 :])
        hashes = hash_qgrams(self.letters.ravel(), q)[
            passage_idx * valid_mask.shape[1] + offsets
        ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._passages = passage_idx[order].astype(np.int32)
        self._offsets = offsets[order].astype(np.int32)
        slot_bits = min(len(hashes).bit_length() + 3, MAX_SLOT_BITS)
        self._shift = 32 - slot_bits
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        self._slots = lengths_to_offsets(slot_sizes).astype(np.int32)
        self._is_used = slot_sizes > 0

    def _shared_qgrams(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage indices and diagonals of shared q-grams. Batches overlap so each band fits entirely in one."""
        hashes = hash_qgrams(text, self.q)
        positions = np.flatnonzero(self._is_used.take(hashes >> self._shift))
        hashes = hashes[positions]
        starts = self._slots.take(hashes >> self._shift)
        counts = self._slots[1:].take(hashes >> self._shift) - starts
        for batch in slices(counts, HITS_AT_ONCE):
            rows = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self.reach),
            )
            entries = concat_ranges(starts[rows], counts[rows])
            match_idx = np.flatnonzero(
                self._hashes[entries] == np.repeat(hashes[rows], counts[rows])
            )
            entries = entries[match_idx]
            match_positions = np.repeat(positions[rows], counts[rows])[match_idx]
            yield self._passages[entries].astype(
                np.int64
            ), match_positions - self._offsets[entries]

    def candidate_bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and lowest diagonal of each band that meets the q-gram lemma threshold."""
        margin = self.reach * self.step
        candidates = [np.zeros(0, np.int64)]
        for passage_idx, diagonals in self._shared_qgrams(text):
            bins, hits = np.unique(
                passage_idx << 32 | (diagonals + margin) // self.step,
                return_counts=True,
            )
            hits[:-1] += np.where(np.diff(bins) == 1, hits[1:], 0)
            candidates.append(bins[hits >= self.needed[bins >> 32]])
        bands = np.unique(np.concatenate(candidates))
        return bands >> 32, (bands & 0xFFFFFFFF) * self.step - margin

    def _align(
        self, text: np.ndarray, passage_idx: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum edit distance and end position in each band, widened on both sides by the edit limit."""
        band_offsets = np.arange(4 * self.step, dtype=np.int32)
        starts = diagonals - self.step
        window = text.take(starts[:, None] + np.arange(self.reach), mode="clip")
        passages = self.letters[passage_idx]
        lengths = self.lengths[passage_idx]
        costs, final_costs = np.zeros(
            (2, len(passage_idx), len(band_offsets)), np.int32
        )
        for row in range(lengths.max()):
            deletion_costs = costs[:, 1:] + 1
            costs += window[:, row : row + len(band_offsets)] != passages[:, row, None]
            np.minimum(costs[:, :-1], deletion_costs, out=costs[:, :-1])
            costs = np.minimum.accumulate(costs - band_offsets, axis=1) + band_offsets
            final_costs[lengths == row + 1] = costs[lengths == row + 1]
        return final_costs.min(axis=1), starts + lengths + final_costs.argmin(axis=1)

    def search(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the best match of each passage in each of the concatenated texts.

        Return arrays of text index, passage index, edit distance and end position.
        """
        normalised, keep_mask = normalise(code_points)
        dropped_idx = np.flatnonzero(~keep_mask)
        bounds = offsets - np.searchsorted(dropped_idx, offsets)
        # Pad each text enough that no band can contain matches from two texts.
        pad_width = 6 * self.step
        text = np.insert(normalised, np.repeat(bounds, pad_width), PADDING)

        passage_idx, diagonals = self.candidate_bands(text)
        edits, ends = np.zeros((2, len(passage_idx)), np.int64)
        for start in range(0, len(passage_idx), BANDS_PER_BATCH):
            batch = slice(start, start + BANDS_PER_BATCH)
            edits[batch], ends[batch] = self._align(
                text, passage_idx[batch], diagonals[batch]
            )
        text_idx = (
            np.searchsorted(bounds + pad_width * np.arange(1, len(bounds) + 1), ends)
            - 1
        )
        ranked = np.lexsort([ends, edits])
        ranked = ranked[edits[ranked] <= self.budgets[passage_idx[ranked]]]
        best = ranked[
            np.unique(text_idx[ranked] << 32 | passage_idx[ranked], return_index=True)[
                1
            ]
        ]

        text_idx = text_idx[best]
        last_char_idx = (
            np.minimum(ends[best] - pad_width * (text_idx + 1), bounds[text_idx + 1])
            - 1
        )
        last_char_idx += np.searchsorted(
            dropped_idx - np.arange(len(dropped_idx)), last_char_idx, "right"
        )
        return (
            text_idx,
            passage_idx[best],
            edits[best],
            last_char_idx + 1 - offsets[text_idx],
        )
