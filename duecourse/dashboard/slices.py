"""Partial aggregates that replace the reports when computing a single panel directly from the raw tables.

Each row covers one order or visitor within a report group and contributes one to its distinct count. Summing these
rows therefore matches summing the report, and avoids the shuffle needed to aggregate to the report's grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from duecourse.models.measures import measures
from duecourse.models.reports import TRAFFIC_GRAIN

ADDITIVE_MEASURES = (
    "total_order_items",
    "total_late",
    "total_sales",
    "total_benefit",
    "total_profit",
    "benefit_at_risk",
)


def aggregate_orders(fact_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate the additive order report measures by ``grain`` and order."""
    per_order_df = fact_df.groupBy(*grain, "order_id").agg(
        *measures(*ADDITIVE_MEASURES)
    )
    return per_order_df.withColumn("total_orders", expr("bigint(order_id IS NOT NULL)"))


def aggregate_visits(visits_df: DataFrame) -> DataFrame:
    """Aggregate the traffic report measures by ``TRAFFIC_GRAIN`` and visitor."""
    per_visitor_df = visits_df.groupBy(*TRAFFIC_GRAIN, "ip_address").agg(
        count("*").alias("total_visits")
    )
    return per_visitor_df.withColumn(
        "unique_visitors", expr("bigint(ip_address IS NOT NULL)")
    )
