"""Brute-force reference implementations for verifying the distributed jobs."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np

from duecourse.ml.features import MODEL_FEATURES


def pairwise_auc(rows: Iterable[Sequence]) -> float | None:
    """Compute AUC from (score, label) rows: the fraction of positive-negative pairs ranked correctly, ties as 0.5."""
    rows = list(rows)
    positives, negatives = (
        np.array([score for score, label in rows if label == target])
        for target in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(
        (positives[:, None] > negatives).mean()
        + (positives[:, None] == negatives).mean() / 2
    )


class ReferenceTreeModel:
    """A stored tree ensemble, evaluated by recursive traversal."""

    def __init__(self, nodes: Iterable[Mapping]) -> None:
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def _walk(
        self, tree_no: int, node_no: int, item: Mapping, known_features: Collection[str]
    ) -> float:
        node = self.nodes[tree_no, node_no]
        if node["feature"] == "leaf":
            return node["leaf_value"]
        if node["feature"] not in known_features:
            weights = {
                child: self.nodes[tree_no, child]["cover"] / node["cover"]
                for child in (2 * node_no, 2 * node_no + 1)
            }
            return sum(
                weight * self._walk(tree_no, child, item, known_features)
                for child, weight in weights.items()
            )
        value = item[node["feature"]]
        if value is None:
            goes_left = node["missing_left"]
        else:
            goes_left = (
                value in node["left_values"]
                if isinstance(value, str)
                else value < node["threshold"]
            )
        return self._walk(tree_no, 2 * node_no + (not goes_left), item, known_features)

    def worth(
        self, item: Mapping, known_features: Collection[str] = tuple(MODEL_FEATURES)
    ) -> float:
        """Return the expected log-odds given only the item's values for ``known_features``."""
        return sum(
            self._walk(tree_no, 1, item, known_features)
            for tree_no, node_no in self.nodes
            if node_no == 1
        )

    def score(self, item: Mapping) -> float:
        return 1 / (1 + math.exp(-self.worth(item)))

    def shapley_values(self, item: Mapping) -> dict[str, float]:
        """Compute exact Shapley values as weighted marginal contributions over all subsets of the other features."""
        value_fn = cache(lambda coalition: self.worth(item, coalition))
        n, contributions = len(MODEL_FEATURES), {}
        for feature in MODEL_FEATURES:
            other_features = [name for name in MODEL_FEATURES if name != feature]
            coalitions = (
                frozenset(subset)
                for size in range(n)
                for subset in combinations(other_features, size)
            )
            contributions[feature] = sum(
                (value_fn(coalition | {feature}) - value_fn(coalition))
                / n
                / math.comb(n - 1, len(coalition))
                for coalition in coalitions
            )
        return contributions
