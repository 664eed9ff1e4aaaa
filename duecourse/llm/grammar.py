"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based
compression", 2000).

Each pass counts all adjacent pairs and replaces frequent ones with new nonterminals, which can be paired again in
later passes. As in the original algorithm, the more frequent pair takes priority when occurrences overlap. Unlike the
original, each pass applies all replacements at once, so it needs only a few vectorised array operations.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from duecourse.llm.batches import lengths_to_offsets, find_run_offsets

# Two symbols and a position are packed into one 64-bit sort key.
POSITION_BITS = 20
SYMBOL_BITS = 22
MAX_SHARD_TOKENS = 1 << POSITION_BITS
MAX_TOKEN_ID = (1 << SYMBOL_BITS) - MAX_SHARD_TOKENS

# Storing a rule takes two symbols and a length, so it only saves space with four or more uses.
MIN_USES = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

HEADER = struct.Struct("<IIIB")


def _pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` bits of each value: one byte plane per whole byte, then one bit plane per remaining bit."""
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, bits - bits % 8, 8)
    ]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(bits - bits % 8, bits)
    ]
    return b"".join(planes)


def _unpack_bits(
    data: np.ndarray, count: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``count`` values written by ``_pack_bits`` and return them with the remaining bytes."""
    values = np.zeros(count, np.int32)
    for shift in range(0, bits - bits % 8, 8):
        plane, data = np.split(data, [count])
        values |= plane.astype(np.int32) << shift
    for shift in range(bits - bits % 8, bits):
        plane, data = np.split(data, [-(-count // 8)])
        values |= np.unpackbits(plane, count=count).astype(np.int32) << shift
    return values, data


@dataclass(frozen=True)
class Grammar:
    """A compressed shard. Symbols below ``first_rule`` are token ids. Nonterminal ``first_rule + n`` represents the
    symbol pair ``rules[n]``, which expands to ``rule_lengths[n]`` ids. Expanding ``sequence`` restores the shard.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, using the stored lengths to expand only the symbols needed."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int32), self.rule_lengths]
        )
        offsets = lengths_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else stop
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.int32)
        while len(symbols):
            ids[positions] = symbols
            to_expand = np.flatnonzero(symbols >= self.first_rule)
            (left, right), positions = (
                self.rules.take(symbols[to_expand] - self.first_rule, axis=0).T,
                positions[to_expand],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        symbol_bits = (self.first_rule + len(self.rules)).bit_length()
        length_bits = int(self.rule_lengths.max(initial=0)).bit_length()
        header = HEADER.pack(
            self.first_rule, len(self.rules), len(self.sequence), length_bits
        )
        symbols = np.concatenate([self.rules.ravel(), self.sequence])
        return (
            header
            + _pack_bits(self.rule_lengths, length_bits)
            + _pack_bits(symbols, symbol_bits)
        )

    @staticmethod
    def from_bytes(data: bytes) -> Grammar:
        first_rule, num_rules, sequence_length, length_bits = HEADER.unpack_from(data)
        rule_lengths, remaining = _unpack_bits(
            np.frombuffer(data, np.uint8)[HEADER.size :], num_rules, length_bits
        )
        symbols, _ = _unpack_bits(
            remaining,
            2 * num_rules + sequence_length,
            (first_rule + num_rules).bit_length(),
        )
        return Grammar(
            first_rule,
            symbols[: 2 * num_rules].reshape(-1, 2),
            rule_lengths,
            symbols[2 * num_rules :],
        )


def _find_pair_replacements(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace in this pass and the index of the new rule for each."""
    symbols = sequence.astype(np.uint64)
    keys = (symbols[:-1] << SYMBOL_BITS | symbols[1:]) << POSITION_BITS | np.arange(
        len(symbols) - 1, dtype=np.uint64
    )
    keys.sort()
    counts = np.diff(find_run_offsets(keys >> POSITION_BITS))
    positions = keys.compress(np.repeat(counts >= MIN_USES, counts)).view(np.int64) & (
        MAX_SHARD_TOKENS - 1
    )
    counts = counts[counts >= MIN_USES]
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    # In a run of one repeated symbol, every pair ties with its neighbours. Break ties by taking alternate positions.
    priority = np.zeros(len(sequence) + 1, np.int32)
    priority[1:][positions] = np.repeat(2 * ranks, counts)
    priority[1::2] += priority[1::2] > 0
    local_maxima = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    pair_ranks = priority[1:][local_maxima] // 2
    meets_min_uses = np.bincount(pair_ranks) >= MIN_USES
    selected = np.flatnonzero(meets_min_uses[pair_ranks])
    return local_maxima[selected], (np.cumsum(meets_min_uses) - 1)[pair_ranks[selected]]


def compress(ids: np.ndarray) -> Grammar:
    """Compress up to ``MAX_SHARD_TOKENS`` token ids into a grammar."""
    first_rule = int(ids.max(initial=0)) + 1
    if (
        len(ids) > MAX_SHARD_TOKENS
        or first_rule > MAX_TOKEN_ID
        or ids.min(initial=0) < 0
    ):
        raise ValueError(
            f"a shard holds at most {MAX_SHARD_TOKENS} ids, each from 0 to below {MAX_TOKEN_ID}"
        )
    sequence = ids.astype(np.int32)
    rules = np.zeros((0, 2), np.int32)
    lengths = np.ones(first_rule, np.int32)
    gain = 1.0
    while gain >= MIN_GAIN and len(sequence) > 1:
        positions, rule_indices = _find_pair_replacements(sequence)
        position_by_rule = np.empty(rule_indices.max(initial=-1) + 1, np.int64)
        position_by_rule[rule_indices] = positions
        new_rules = np.column_stack(
            [sequence[position_by_rule], sequence[position_by_rule + 1]]
        )
        sequence[positions] = len(lengths) + rule_indices
        sequence[positions + 1] = -1
        gain = len(positions) / len(sequence)
        sequence = sequence.compress(sequence >= 0)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.int32)]
        )
    return Grammar(first_rule, rules, lengths[first_rule:], sequence)
