"""Scheduled monitoring job that publishes each monitor's results as a table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from duecourse.ml.registry import ModelRegistry
from duecourse.monitoring.drift import (
    compute_daily_score_drift,
    get_serving_baseline,
    compute_weekly_feature_drift,
)
from duecourse.monitoring.freshness import check_freshness
from duecourse.monitoring.interventions import prioritize_orders
from duecourse.monitoring.performance import compute_weekly_performance
from duecourse.sources.tables import Tables
from duecourse.storage.warehouse import Warehouse


def publish_monitoring_tables(
    sources: Tables, version: str, check_time: datetime, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the freshness, drift and performance tables, and the intervention queue scored by ``version``."""
    scores = sources["risk_scores"]
    open_orders = sources["open_orders"]
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "source_freshness": lambda: check_freshness(sources, check_time),
        "feature_drift": lambda: compute_weekly_feature_drift(
            get_serving_baseline(sources, ModelRegistry(warehouse)), open_orders
        ),
        "score_drift": lambda: compute_daily_score_drift(scores),
        "delayed_label_performance": lambda: compute_weekly_performance(
            scores, sources["delivery_outcomes"], check_time
        ),
        "intervention_queue": lambda: prioritize_orders(open_orders, scores, version),
    }
    return warehouse.publish_all(table_builders)
