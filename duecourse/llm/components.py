"""Connected components of a graph with 64-bit node ids. Handles components of any size and shape."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from duecourse.llm.batches import rebatch_by_group
from duecourse.operators.rows import join_totals
from duecourse.storage.scratch import materialize
from duecourse.storage.shipping import ship_package

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BLOCK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over index pairs. Both ``roots`` and the result map each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, where each node points to the smallest in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    parents = nodes[union_sets(np.arange(len(nodes)), *np.split(endpoint_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_edges(edges_df: DataFrame, block_links: int) -> DataFrame:
    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, ["node"], block_links):
            yield contract_to_stars(block["node"], block["parent"])

    partitioned_df = (
        edges_df.repartition("node").distinct().sortWithinPartitions("node")
    )
    return materialize(
        partitioned_df.mapInArrow(contract_blocks, EDGE_SCHEMA), "component-links"
    )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    grandparents_df = edges_df.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return join_totals(edges_df, grandparents_df, "parent").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    edges_df: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Reduce (node, parent) edges to one row per non-root node, with its component's smallest node as parent.

    Each iteration contracts blocks of edges to stars and then applies pointer jumping, which at least halves long
    paths. Edges are grouped by their larger endpoint to avoid skew on the root of a large component. Iterations run
    until convergence, and each is materialized to shared storage.
    """
    ship_package(edges_df.sparkSession)
    oriented_df = edges_df.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges_df = _contract_edges(oriented_df, block_links)
    while not _has_converged(edges_df):
        edges_df = _contract_edges(_compress_paths(edges_df), block_links)
    return edges_df
