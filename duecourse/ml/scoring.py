"""Score items with a model stored as a table of tree nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, row_number, try_divide

from duecourse.functions.numbers import logistic
from duecourse.ml.features import (
    LABEL_COL,
    MODEL_FEATURES,
    FeatureSchema,
    count_by_columns,
)
from duecourse.ml.trees import LEAF, MAX_MODEL_NODES, Ensemble, Node
from duecourse.operators.rows import repartition_evenly
from duecourse.sources.schemas import SchemaError, require_columns

# Scoring keeps the lookup tables for all leaves in memory at once.
MAX_TABLE_BYTES = 1 << 29


def read_ensemble(
    model_nodes: DataFrame, features: FeatureSchema = MODEL_FEATURES
) -> Ensemble:
    """Collect a model to the driver for use in tasks. Its size is validated first and does not grow with the data."""
    rows = (
        model_nodes.select("tree_no", "node_no", *Node._fields)
        .limit(MAX_MODEL_NODES + 1)
        .collect()
    )
    if len(rows) > MAX_MODEL_NODES:
        raise ValueError(f"the model has more than {MAX_MODEL_NODES} nodes")
    nodes = {(tree_no, node_no): Node(*fields) for tree_no, node_no, *fields in rows}
    if unknown_features := {node.feature for node in nodes.values()} - {
        LEAF,
        *features,
    }:
        raise SchemaError(
            f"the model splits on undeclared features: {', '.join(sorted(unknown_features))}"
        )
    ensemble = Ensemble(nodes, features)
    if ensemble.table_bytes_per_leaf * len(ensemble.leaf_values) > MAX_TABLE_BYTES:
        raise ValueError(
            f"the model needs more than {MAX_TABLE_BYTES} bytes of lookup tables"
        )
    return ensemble


def with_score(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``score``, the probability of a late delivery, to a batch or a stream.

    Trees could be written as nested CASE expressions, but thousands of nodes exceed what Spark can compile into
    one method, and then run an order of magnitude slower than the lookup tables.
    """
    require_columns(rows, ensemble.features, "the model")

    @arrow_udf("double")
    def predict_log_odds(*columns: pa.Array) -> pa.Array:
        log_odds = np.empty(len(columns[0]))
        for row_slice, patterns in ensemble.patterns(columns):
            log_odds[row_slice] = ensemble.tree_outputs(patterns).sum(axis=1)
        return pa.array(log_odds)

    return rows.withColumn("score", logistic(predict_log_odds(*ensemble.features)))


def compute_loss_by_tree(items: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the log loss and mean predicted probability of labelled ``items`` after each boosting round.

    Each task pre-aggregates its partition to one row per tree, which avoids exploding to a row per item and tree.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree_numbers = np.array(ensemble.tree_numbers, np.int32)
        item_count = np.zeros(len(tree_numbers), np.int64)
        loss_sum = np.zeros(len(tree_numbers))
        probability_sum = np.zeros(len(tree_numbers))
        for batch in batches:
            counts = batch["count"].to_numpy()
            labels = batch[LABEL_COL].to_numpy()
            item_count += counts.sum()
            for row_slice, patterns in ensemble.patterns(
                [batch[name] for name in ensemble.features]
            ):
                log_odds = ensemble.tree_outputs(patterns).cumsum(axis=1)
                loss_if_on_time = np.maximum(log_odds, 0) + np.log1p(
                    np.exp(-np.abs(log_odds))
                )
                loss_sum += counts[row_slice] @ (
                    loss_if_on_time - labels[row_slice, None] * log_odds
                )
                probability_sum += counts[row_slice] @ np.exp(
                    log_odds - loss_if_on_time
                )
        yield pa.record_batch(
            {
                "tree_no": tree_numbers,
                "items": item_count,
                "loss": loss_sum,
                "probability": probability_sum,
            }
        )

    return (
        repartition_evenly(count_by_columns(items, [LABEL_COL, *ensemble.features]))
        .mapInArrow(
            aggregate_partition,
            "tree_no int, items bigint, loss double, probability double",
        )
        .groupBy("tree_no")
        .agg(
            F.sum("items").alias("item_count"),
            try_divide(F.sum("loss"), F.sum("items")).alias("log_loss"),
            try_divide(F.sum("probability"), F.sum("items")).alias("mean_probability"),
        )
        .withColumn(
            "is_best", row_number().over(Window.orderBy("log_loss", "tree_no")) == 1
        )
    )
