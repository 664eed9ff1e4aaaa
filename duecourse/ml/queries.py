"""Entry points for late-delivery data preparation, training, explanation and scoring on the tables in ``data_dir``.

Tables, bundles and run records are written to ``warehouse_dir``, which defaults to a new scratch warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecourse.functions.dates import parse_timestamp, period_start
from duecourse.ml import features
from duecourse.ml.features import (
    CANDIDATE_FEATURES,
    ITEM_ID_COL,
    LABEL_COL,
    MODEL_FEATURES,
    NULL_CATEGORY,
    SEED,
)
from duecourse.ml.metrics import METRICS, compute_classification_metrics
from duecourse.ml.predictions import PREDICTIONS_TABLE, Scorer, score_open_orders
from duecourse.ml.scoring import compute_loss_by_tree, read_ensemble, with_score
from duecourse.operators.rows import latest_per_key
from duecourse.operators.sampling import sample_exactly
from duecourse.sources.schemas import RAW_ORDERS
from duecourse.sources.tables import Sources
from duecourse.storage.scratch import materialize
from duecourse.storage.warehouse import Warehouse

PREDICTION_COLUMNS = (
    ITEM_ID_COL,
    f"actual_{LABEL_COL}",
    f"predicted_{LABEL_COL}",
    "late_probability",
    "model_used",
)


def _load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir)["raw_supply_chain"]


def _load_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_features(
        Sources(spark, data_dir).as_stored("raw_supply_chain")
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled item's label and 19 candidate features. All features are known before the item ships."""
    return _load_candidate_features(spark, data_dir).fillna(NULL_CATEGORY)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate features and mark the incomplete or constant ones for dropping."""
    return features.profile_features(
        _load_candidate_features(spark, data_dir), CANDIDATE_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the raw numeric features, for profiling and drift bins."""
    numeric_features = [
        name
        for name, sql_type in CANDIDATE_FEATURES.items()
        if sql_type != "string" and name in RAW_ORDERS.names
    ]
    return features.estimate_percentiles(
        features.get_all_items(_load_order_history(spark, data_dir), numeric_features),
        numeric_features,
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and on-time items, and compute the class weights that balance them."""
    items_df = features.get_labelled_items(
        _load_order_history(spark, data_dir), columns=[]
    )
    return features.compute_class_balance(
        features.count_by_columns(items_df, [LABEL_COL])
    )


def daily_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score open items for ``run_date`` with the stored model, and return the full predictions table.

    Without a date, backfill all days and then rerun the latest day, overwriting its partition.
    """
    sources = Sources(spark, data_dir)
    predictions_table = Warehouse.at(spark, warehouse_dir).table(PREDICTIONS_TABLE)
    open_orders_df = sources.as_stored("open_orders")
    scorer = Scorer.of_stored_model(read_ensemble(sources["model_nodes"]))
    score_open_orders(open_orders_df, scorer, predictions_table, run_date)
    if run_date is None and (partition_dates := predictions_table.current().folders):
        score_open_orders(
            open_orders_df,
            scorer,
            predictions_table,
            date.fromisoformat(max(partition_dates)),
        )
    return predictions_table.read().drop("unseen_categories")


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's loss on the order history per boosting round, to help choose the number of trees."""
    sources = Sources(spark, data_dir)
    return compute_loss_by_tree(
        features.get_labelled_items(sources["raw_supply_chain"]),
        read_ensemble(sources["model_nodes"]),
    )


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model on labelled items by order month, to detect model drift."""
    sources = Sources(spark, data_dir)
    items_df = features.get_labelled_items(
        sources["raw_supply_chain"], [*MODEL_FEATURES, "order_date"]
    )
    month_start = period_start(parse_timestamp("order_date"), "month").alias(
        "month_start"
    )
    scored_df = with_score(items_df, read_ensemble(sources["model_nodes"]))
    return compute_classification_metrics(
        scored_df.select(month_start, "score", col(LABEL_COL).alias("label")),
        "month_start",
    )
