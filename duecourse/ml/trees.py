"""A tree ensemble as lookup tables, which tasks apply to Arrow batches.

The splits on a feature cut its values into a few bins. For each bin and leaf, one bit says whether that feature
turns the row away from the leaf. Combined over features, a row's bits form the leaf's *pattern*: the leaf is
reached if the pattern is 0, and the leaf's Shapley contributions depend on the row through nothing else.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.compute import index_in
from pyspark import cloudpickle

LEAF = "leaf"

# Few enough rows that their patterns stay in the processor's cache.
ROWS_PER_BATCH = 128

# The largest model that a task may be sent.
MAX_MODEL_NODES = 500_000

# Shapley tables grow fourfold with each level of depth, so tasks build them for a block of leaves at a time.
SHAPLEY_BLOCK_BYTES = 48 << 20


class Node(NamedTuple):
    """Node n of a tree sends a row to 2n (left) or 2n + 1 (right). ``cover`` is the weight of its training rows."""

    feature: str
    threshold: float
    left_values: Sequence[str]
    missing_left: bool
    cover: float
    leaf_value: float


class Ensemble:
    """Trees whose leaf values add up. ``nodes`` is keyed by tree and node number; ``features`` gives SQL types."""

    def __init__(
        self, nodes: Mapping[tuple[int, int], Node], features: Mapping[str, str]
    ) -> None:
        self.features = dict(features)
        self.tree_numbers = sorted({tree for tree, _ in nodes})
        edges = {name: set() for name in features}
        for node in nodes.values():
            if node.feature != LEAF:
                edges[node.feature].update(
                    node.left_values
                    if features[node.feature] == "string"
                    else [node.threshold]
                )
        self._edges = {name: sorted(values) for name, values in edges.items()}

        leaves = [
            leaf
            for tree in self.tree_numbers
            for leaf in self._leaves(nodes, tree, 1, {})
        ]
        width = max([1, *(len(path) for _, path in leaves)])
        self._pattern_type = np.min_scalar_type(2**width - 1)
        self.table_bytes_per_leaf = (
            sum(len(values) + 2 for values in edges.values())
            * self._pattern_type.itemsize
        )
        self.leaf_values = np.array([value for value, _ in leaves], dtype=float)
        self.cover_shares = np.ones((len(leaves), width))
        self.bit_of = {name: np.full(len(leaves), -1) for name in features}
        self._refused = {
            name: np.zeros((len(edges[name]) // 8 + 2, len(leaves)), np.uint8)
            for name in features
        }
        for leaf, (_, path) in enumerate(leaves):
            for bit, (name, (admitted, share)) in enumerate(path.items()):
                self.cover_shares[leaf, bit] = share
                self.bit_of[name][leaf] = bit
                self._refused[name][: (len(admitted) + 7) // 8, leaf] = np.packbits(
                    ~admitted
                )

    def _leaves(
        self, nodes: Mapping, tree: int, number: int, path: dict
    ) -> Iterator[tuple[float, dict]]:
        """Each leaf's value and, per feature on its path, the bins admitted and the share of cover that follows."""
        node = nodes[tree, number]
        if node.feature == LEAF:
            yield node.leaf_value, path
            return
        is_text = self.features[node.feature] == "string"
        known = [
            edge in node.left_values if is_text else edge <= node.threshold
            for edge in self._edges[node.feature]
        ]
        left = np.array([*known, False, node.missing_left])
        admitted, share = path.get(node.feature, (True, 1.0))
        for child, side in ((2 * number, left), (2 * number + 1, ~left)):
            step = (admitted & side, share * nodes[tree, child].cover / node.cover)
            yield from self._leaves(nodes, tree, child, path | {node.feature: step})

    def _bins(self, name: str, column: pa.Array) -> np.ndarray:
        """One bin per edge, then one for all other values, then one for null."""
        edges = self._edges[name]
        if self.features[name] == "string":
            bins = (
                index_in(column, pa.array(edges, column.type))
                .fill_null(len(edges))
                .to_numpy()
            )
        else:
            bins = np.searchsorted(
                edges, column.to_numpy(zero_copy_only=False), side="right"
            )
        return np.where(
            column.is_null().to_numpy(zero_copy_only=False), len(edges) + 1, bins
        )

    def _turned_away(self, name: str, leaves: slice) -> np.ndarray:
        """Bins by leaves: the feature's bit of the pattern."""
        refused = np.unpackbits(
            self._refused[name][:, leaves], axis=0, count=len(self._edges[name]) + 2
        )
        return refused << self.bit_of[name][leaves].clip(0).astype(self._pattern_type)

    def patterns(
        self, columns: Sequence[pa.Array], leaves: slice = slice(None)
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """For a few rows at a time: their place in the batch, and their pattern at each of the ``leaves``."""
        bins = {
            name: self._bins(name, column)
            for name, column in zip(self.features, columns, strict=True)
        }
        tables = {name: self._turned_away(name, leaves) for name in self.features}
        for start in range(0, len(columns[0]), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            patterns, *others = (
                tables[name][bins[name][rows]] for name in self.features
            )
            for other in others:
                patterns |= other
            yield rows, patterns

    def tree_outputs(self, patterns: np.ndarray) -> np.ndarray:
        """Rows by trees: the value of the one leaf that a row reaches in each tree."""
        reached = np.flatnonzero(patterns == 0).reshape(
            len(patterns), len(self.tree_numbers)
        )
        return self.leaf_values[
            reached - np.arange(len(patterns))[:, None] * len(self.leaf_values)
        ]

    @property
    def expected_output(self) -> float:
        """The output when no feature is known and every split takes both children, weighted by cover."""
        return float(self.leaf_values @ self.cover_shares.prod(axis=1))


class ShapleyTables:
    """What each of some leaves adds to each feature's exact Shapley value, tabulated for every pattern.

    A leaf is worth its value times one factor per feature on its path: the cover share if the feature is unknown,
    else 1 or 0 as the row follows the path or not. The Shapley value in such a product game is the integral, over
    the chance t that a feature is known, of the gain from knowing this one (Owen, 1972). The integrand is a
    polynomial of low degree, so Gauss-Legendre quadrature is exact.
    """

    def __init__(self, ensemble: Ensemble, block: slice) -> None:
        width = ensemble.cover_shares.shape[1]
        unknown = ensemble.cover_shares[block, None, :]
        gain = 1 - (np.arange(1 << width)[:, None] >> np.arange(width) & 1) - unknown
        others = np.zeros(gain.shape)
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((width + 1) // 2), strict=True
        ):
            factors = unknown + (point + 1) / 2 * gain
            others += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
        contributions = ensemble.leaf_values[block, None, None] * gain * others
        self._tables = []
        for bits in (all_bits[block] for all_bits in ensemble.bit_of.values()):
            leaves = np.flatnonzero(bits >= 0)
            starts = (np.arange(len(leaves)) << width)[:, None]
            self._tables.append(
                (leaves, starts, contributions[leaves, :, bits[leaves]].ravel())
            )

    def attributions(self, patterns: np.ndarray) -> np.ndarray:
        """Rows by features: the Shapley values."""
        by_leaf = np.ascontiguousarray(patterns.T)
        return np.column_stack(
            [
                table.take(by_leaf[leaves] + starts).sum(axis=0)
                for leaves, starts, table in self._tables
            ]
        )


class Explainer:
    """Explains the batches of one task. The tables of a model that is a single block are built only once."""

    def __init__(self, ensemble: Ensemble) -> None:
        leaf_count, width = ensemble.cover_shares.shape
        step = max(
            1,
            SHAPLEY_BLOCK_BYTES
            // ((8 * width << width) + ensemble.table_bytes_per_leaf),
        )
        self._ensemble = ensemble
        self._blocks = [
            slice(start, start + step) for start in range(0, leaf_count, step)
        ]
        self._tables = lru_cache(1)(lambda block: ShapleyTables(ensemble, block))

    def __call__(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """For each row the model's output, followed by the Shapley value of each feature."""
        explained = np.zeros((len(columns[0]), 1 + len(columns)))
        for block in self._blocks:
            for rows, patterns in self._ensemble.patterns(columns, block):
                row, leaf = np.divmod(np.flatnonzero(patterns == 0), patterns.shape[1])
                explained[rows, 0] += np.bincount(
                    row, self._ensemble.leaf_values[block][leaf], len(patterns)
                )
                explained[rows, 1:] += self._tables(block).attributions(patterns)
        return explained


# Tasks receive these classes with their closures, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
