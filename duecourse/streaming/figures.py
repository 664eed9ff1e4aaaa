"""Streaming aggregations of web traffic and delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from duecourse.functions.dates import parse_timestamp
from duecourse.storage.warehouse import Table
from duecourse.streaming.deduplication import deduplicate_in_update_mode
from duecourse.streaming.sinks import start_upserts

# The raw columns that each job reads.
HOURLY_VISIT_INPUTS = ("date_timestamp", "department", "ip_address")
DAILY_DELIVERY_INPUTS = (
    "order_item_id",
    "order_date",
    "shipping_mode",
    "market",
    "late_delivery_risk",
    "sales",
)

HOURLY_MERGE_QUERY = """
SELECT window_start, department_name, sum(total_visits) AS total_visits, sum(unique_visitors) AS unique_visitors
FROM {rows}
GROUP BY window_start, department_name
"""

DAILY_MERGE_QUERY = """
SELECT order_day, shipping_mode, market, sum(total_order_items) AS total_order_items, sum(late_items) AS late_items,
    sum(late_items) * 100D / sum(total_order_items) AS late_item_rate_pct,
    sum(total_sales) AS total_sales, sum(sales_at_risk) AS sales_at_risk
FROM {rows}
GROUP BY order_day, shipping_mode, market
"""


def start_hourly_visits(raw_visits: DataFrame, table: Table) -> StreamingQuery:
    """Upsert page view and exact distinct visitor counts per clock hour and department into ``table``.

    State holds one small entry per hour, department and visitor, so a busy hour does not become a hot key.
    """
    group_keys = ("window_start", "department_name")
    hour_start_sql = "cast(date(visit_timestamp) AS timestamp_ntz) + make_dt_interval(0, hour(visit_timestamp))"
    page_views = (
        raw_visits.withColumn("visit_timestamp", parse_timestamp("date_timestamp"))
        .filter("visit_timestamp IS NOT NULL")
        .selectExpr(
            f"{hour_start_sql} AS window_start",
            "department AS department_name",
            "ip_address",
        )
    )
    new_visitors = deduplicate_in_update_mode(
        page_views.filter("ip_address IS NOT NULL")
    )
    increments = page_views.selectExpr(
        *group_keys, "1L AS total_visits", "0L AS unique_visitors"
    ).unionByName(
        new_visitors.selectExpr(
            *group_keys, "0L AS total_visits", "1L AS unique_visitors"
        )
    )
    return start_upserts(increments, table, HOURLY_MERGE_QUERY)


def start_daily_delivery(raw_orders: DataFrame, table: Table) -> StreamingQuery:
    """Upsert deduplicated item counts, late counts and sales per day, shipping mode and market into ``table``."""
    group_keys = ("order_day", "shipping_mode", "market")
    items = (
        raw_orders.withColumn("order_day", to_date(parse_timestamp("order_date")))
        .filter("order_day IS NOT NULL")
        .selectExpr(
            "order_item_id",
            *group_keys,
            "late_delivery_risk <=> 1 AS is_late",
            "coalesce(sales, 0) AS sales",
        )
    )
    increments = deduplicate_in_update_mode(items).selectExpr(
        *group_keys,
        "1L AS total_order_items",
        "bigint(is_late) AS late_items",
        "sales AS total_sales",
        "if(is_late, sales, 0) AS sales_at_risk",
    )
    return start_upserts(increments, table, DAILY_MERGE_QUERY)
