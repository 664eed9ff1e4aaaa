"""Marts: the order-item fact table and its customer, product and geography dimensions.

Dimensions pre-aggregate the fact table to one row per join key, so a hot customer or product cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duecourse.functions import labels
from duecourse.functions.dates import day_of_week, period_start
from duecourse.models.measures import measure, measures
from duecourse.models.staging import (
    AMOUNT_COLUMNS,
    CUSTOMER_LOCATION_COLUMNS,
    DELIVERY_COLUMNS,
    DEPARTMENT_COLUMNS,
    DESTINATION_COLUMNS,
)
from duecourse.operators.rows import join_totals

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    "order_date",
    "shipping_date",
    "order_month",
    "order_year",
    "order_day_of_week",
    *DELIVERY_COLUMNS,
    "days_late",
    "delivery_performance",
    "payment_type",
    "order_status",
    *AMOUNT_COLUMNS,
    "order_profitability",
    *DESTINATION_COLUMNS,
    "customer_segment",
    *CUSTOMER_LOCATION_COLUMNS,
    *DEPARTMENT_COLUMNS,
)

ORDER_MEASURES = ("total_orders", "total_order_items", "total_sales", "total_benefit")
DELIVERY_MEASURES = ("total_late_deliveries", "total_ontime_deliveries")


def build_order_fact(orders: DataFrame) -> DataFrame:
    """Return one row per staged order item, with calendar fields and delivery and profitability labels."""
    derived_columns = {
        "order_month": period_start("order_date", "month").cast("timestamp_ntz"),
        "order_year": period_start("order_date", "year").cast("timestamp_ntz"),
        "order_day_of_week": day_of_week("order_date"),
        "delivery_performance": labels.delivery_performance("days_late"),
        "order_profitability": labels.order_profitability("benefit_per_order"),
    }
    return orders.withColumns(derived_columns).selectExpr(*FACT_COLUMNS)


def build_customer_dimension(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Enrich each customer record with order metrics aggregated by customer ID and a value tier."""
    metrics_df = fact.groupBy("customer_id").agg(
        *measures(*ORDER_MEASURES, "avg_profit_ratio", *DELIVERY_MEASURES),
        *measures("first_order_date", "last_order_date", "late_delivery_pct"),
    )
    return join_totals(customers, metrics_df, "customer_id").withColumn(
        "customer_value_tier", labels.customer_value_tier("total_sales")
    )


def build_product_dimension(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Enrich each product record with per-ID metrics and a price tier. Here ``total_orders`` counts order items."""
    metrics_df = fact.groupBy("product_card_id").agg(
        measure("total_order_items", alias="total_orders"),
        *measures(
            "total_sales", "total_units_sold", "avg_discount_rate", "avg_profit_ratio"
        ),
        *measures(*DELIVERY_MEASURES, "late_delivery_pct"),
    )
    return join_totals(products, metrics_df, "product_card_id").withColumn(
        "product_price_tier", labels.product_price_tier("product_price")
    )


def build_geography_dimension(fact: DataFrame) -> DataFrame:
    """Join distinct destinations to region-level metrics. The metrics repeat for every city, so never sum them."""
    metrics_df = fact.groupBy("order_region").agg(
        *measures(
            *ORDER_MEASURES, *DELIVERY_MEASURES, "avg_days_late", "late_delivery_pct"
        )
    )
    destinations_df = fact.select(*DESTINATION_COLUMNS).distinct()
    return join_totals(destinations_df, metrics_df, "order_region").select(
        *DESTINATION_COLUMNS, *metrics_df.columns[1:]
    )
