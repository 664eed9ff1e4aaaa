"""Entry points that monitor the score log, delivery reports and open orders in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from duecourse.ml.metrics import (
    summarize_accuracy,
    compute_classification_metrics,
    compute_score_histogram,
)
from duecourse.monitoring.calibration import fit_calibration
from duecourse.monitoring.drift import (
    compute_daily_score_drift,
    compute_history_baseline,
    compute_weekly_feature_drift,
)
from duecourse.monitoring.freshness import check_freshness
from duecourse.monitoring.interventions import prioritize_orders
from duecourse.monitoring.outcomes import VERSION, get_labelled_scores
from duecourse.monitoring.performance import (
    estimate_auc_from_summaries,
    compare_on_common_items,
    summarize_scores,
    compute_weekly_performance,
)
from duecourse.monitoring.retraining import RetrainingPolicy, retrain_if_needed
from duecourse.plans.inputs import JobInputs
from duecourse.sources.tables import Sources
from duecourse.storage.warehouse import Warehouse

# Checks take the time as an argument instead of reading the system clock, so they are reproducible.
CHECK_TIME = datetime(2026, 3, 1, 12)
SERVING_VERSION = "v2"
DEFAULT_POLICY = RetrainingPolicy()


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return get_labelled_scores(sources["risk_scores"], sources["delivery_outcomes"])


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's accuracy and the number of items evaluated."""
    return summarize_accuracy(_load_labelled_scores(spark, data_dir), VERSION)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of predicted late probabilities, split by actual label."""
    return compute_score_histogram(_load_labelled_scores(spark, data_dir), VERSION)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision, recall, F1 and exact ROC AUC per model version."""
    return compute_classification_metrics(
        _load_labelled_scores(spark, data_dir), VERSION
    )


def best_model(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = (SERVING_VERSION, "v3"),
) -> DataFrame:
    """Select the best model version by ROC AUC on the items scored by all candidates."""
    return compare_on_common_items(_load_labelled_scores(spark, data_dir), candidates)


def approx_auc(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fixed-size score summaries per version and label, and estimate each version's ROC AUC from them."""
    summaries = summarize_scores(_load_labelled_scores(spark, data_dir))
    return estimate_auc_from_summaries(
        Warehouse.at(spark, warehouse_dir).publish("score_summaries", summaries)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from raw scores to calibrated late probabilities for each model version."""
    return fit_calibration(_load_labelled_scores(spark, data_dir))


def delayed_label_performance(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Return weekly model performance, using only the labels available at ``check_time``."""
    sources = Sources(spark, data_dir)
    return compute_weekly_performance(
        sources["risk_scores"], sources["delivery_outcomes"], check_time
    )


def source_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Return the freshness of each source table at ``check_time``."""
    return check_freshness(Sources(spark, data_dir), check_time)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly feature drift of open orders against the order history."""
    sources = Sources(spark, data_dir)
    return compute_weekly_feature_drift(
        compute_history_baseline(sources["raw_supply_chain"]), sources["open_orders"]
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's daily score drift against its first week."""
    return compute_daily_score_drift(Sources(spark, data_dir)["risk_scores"])


def intervention_queue(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> DataFrame:
    """Return the top ten open orders by expected late sales for each day and market."""
    sources = Sources(spark, data_dir)
    return prioritize_orders(sources["open_orders"], sources["risk_scores"], version)
