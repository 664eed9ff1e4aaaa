"""Reports: aggregations of the order fact table and page views. Rows with null grouping keys are retained.

Distinct counts are exact within a group and are not additive across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, grouping

from duecourse.functions.dates import period_start
from duecourse.functions.labels import time_of_day
from duecourse.models.measures import measure, measures

BUSINESS_LINE_COLUMNS = (
    "market",
    "order_region",
    "customer_segment",
    "department_name",
)

# Grouping keys of the delivery report, the revenue and risk reports, and the traffic report, respectively.
DELIVERY_GRAIN = ("order_month", "shipping_mode", *BUSINESS_LINE_COLUMNS)
PAYMENT_GRAIN = (*DELIVERY_GRAIN, "payment_type")
TRAFFIC_GRAIN = (
    "visit_month",
    "visit_hour",
    "department_name",
    "category_name",
    "product_name",
)

VOLUME_MEASURES = ("total_orders", "total_order_items")
LATE_RISK_MEASURES = ("total_late", "total_not_late", "late_delivery_rate_pct")
DELIVERY_PERFORMANCE_MEASURES = ("count_late", "count_on_time", "count_early")

# Summary columns of the delivery report: its grouping keys and four main measures.
DELIVERY_OVERVIEW_COLUMNS = (
    *DELIVERY_GRAIN,
    *VOLUME_MEASURES,
    "total_late",
    "total_sales",
)


def _build_monthly_report(
    fact: DataFrame, group_keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by month and ``group_keys``, sorted so that same-grain reports in one query can reuse a shuffle."""
    agg_df = fact.groupBy("order_month", *sorted(group_keys)).agg(*aggregates)
    year = period_start("order_month", "year").cast("timestamp_ntz")
    return agg_df.select(
        "order_month",
        year.alias("order_year"),
        *group_keys,
        *agg_df.columns[-len(aggregates) :],
    )


def build_delivery_report(fact: DataFrame) -> DataFrame:
    """Aggregate delivery performance by month, shipping mode, market, region, segment and department."""
    aggregates = [
        *measures(*VOLUME_MEASURES, *LATE_RISK_MEASURES),
        measure("avg_actual_days", alias="avg_actual_shipping_days"),
        measure("avg_scheduled_days", alias="avg_scheduled_shipping_days"),
        *measures(
            "avg_days_late",
            "total_sales",
            "total_benefit",
            "avg_profit_ratio",
            *DELIVERY_PERFORMANCE_MEASURES,
        ),
    ]
    return _build_monthly_report(
        fact, ["shipping_mode", *BUSINESS_LINE_COLUMNS], aggregates
    )


def build_revenue_report(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, discounts and sales at risk by the delivery report's keys and payment type."""
    aggregates = [
        *measures(
            *VOLUME_MEASURES, "total_sales", "avg_sales_per_item", "total_order_value"
        ),
        *measures(
            "total_benefit",
            "total_profit",
            "avg_profit_ratio",
            "total_discount_given",
            "avg_discount_rate",
        ),
        *measures(
            "total_loss_orders",
            "total_profit_orders",
            "total_units_sold",
            "avg_units_per_order",
        ),
        *measures("sales_at_risk", "sales_on_time"),
    ]
    return _build_monthly_report(
        fact, [*BUSINESS_LINE_COLUMNS, "shipping_mode", "payment_type"], aggregates
    )


def build_risk_report(fact: DataFrame) -> DataFrame:
    """Aggregate historical late-delivery risk and benefit at risk by the delivery report's keys and payment type."""
    aggregates = [
        *measures(
            *VOLUME_MEASURES,
            *LATE_RISK_MEASURES,
            "avg_actual_days",
            "avg_scheduled_days",
            "avg_days_late",
            *DELIVERY_PERFORMANCE_MEASURES,
        ),
        *measures("benefit_at_risk", "avg_discount_rate", "avg_profit_ratio"),
    ]
    return _build_monthly_report(
        fact, ["shipping_mode", *BUSINESS_LINE_COLUMNS, "payment_type"], aggregates
    )


def build_order_report_totals(fact: DataFrame) -> DataFrame:
    """Compute the main measures of all three order reports in one pass. ``by_payment_type`` identifies the grain."""
    grouped = fact.groupingSets([DELIVERY_GRAIN, PAYMENT_GRAIN], *PAYMENT_GRAIN)
    by_payment_type = (grouping("payment_type") == 0).alias("by_payment_type")
    return grouped.agg(
        by_payment_type, *measures(*VOLUME_MEASURES, *LATE_RISK_MEASURES, "total_sales")
    )


def build_traffic_report(visits: DataFrame) -> DataFrame:
    """Count page views and unique visitors by month name, hour, department, category and product."""
    return (
        visits.groupBy(*TRAFFIC_GRAIN)
        .agg(
            count("*").alias("total_visits"),
            count_distinct("ip_address").alias("unique_visitors"),
        )
        .withColumn("time_of_day", time_of_day("visit_hour"))
    )
