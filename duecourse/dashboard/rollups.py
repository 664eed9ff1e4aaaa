"""Exact aggregates with non-additive measures that cannot be derived by summing report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    expr,
    grouping_id,
    lag,
    lower,
    struct,
    trim,
)

from duecourse.functions.dates import parse_timestamp, period_start
from duecourse.functions.numbers import percent
from duecourse.storage.scratch import materialize

GEO_HIERARCHY = ("market", "order_region", "order_country")


def rollup_delivery_by_geography(order_items: DataFrame) -> DataFrame:
    """Roll up delivery metrics and distinct orders: grand total (level 0), market (1), region (2) and country (3).

    At each level, an order is counted only in the first of its countries within that level's group. This makes the
    distinct counts additive, so the rollup runs on one row per country instead of four copies of the fact table.
    """
    additive_measures = {
        "items": "count(*)",
        "late": "count_if(late_delivery_risk = 1)",
        "sales": "sum(sales)",
        "days_late": "sum(days_late)",
        "timed": "count(days_late)",
    }
    orders = order_items.groupBy("order_id", *GEO_HIERARCHY).agg(
        *(expr(f"{sql} AS {name}") for name, sql in additive_measures.items())
    )
    previous_geo = lag(struct(*GEO_HIERARCHY)).over(
        Window.partitionBy("order_id").orderBy(*GEO_HIERARCHY)
    )
    order_count_aggs = []
    for level in range(len(GEO_HIERARCHY) + 1):
        same_group = " AND ".join(
            [
                "previous IS NOT NULL",
                *(f"previous.{key} <=> {key}" for key in GEO_HIERARCHY[:level]),
            ]
        )
        order_count_aggs.append(
            expr(
                f"count_if(order_id IS NOT NULL AND NOT ({same_group})) AS orders_{level}"
            )
        )
    country_totals = (
        orders.withColumn("previous", previous_geo)
        .groupBy(*GEO_HIERARCHY)
        .agg(
            *order_count_aggs,
            *(expr(f"sum({name}) AS {name}") for name in additive_measures),
        )
    )
    return (
        country_totals.rollup(*GEO_HIERARCHY)
        .agg(
            (len(GEO_HIERARCHY) - bit_count(grouping_id())).alias("level"),
            array(
                *(F.sum(f"orders_{level}") for level in range(len(order_count_aggs)))
            ).alias("orders"),
            *(expr(f"sum({name}) AS {name}") for name in additive_measures),
        )
        .selectExpr(
            "level",
            *GEO_HIERARCHY,
            "orders[level] AS distinct_orders",
            "items AS total_order_items",
            "late AS late_items",
            "100D * late / items AS late_item_rate_pct",
            "sales AS total_sales",
            "try_divide(days_late, timed) AS avg_days_late",
        )
    )


def _aggregate_by_product_month(
    df: DataFrame, product_col: str, date_col: str, *agg_exprs: str
) -> DataFrame:
    month = period_start(parse_timestamp(date_col), "month")
    return (
        df.filter(col(product_col).isNotNull())
        .groupBy(
            lower(trim(product_col)).alias("product_key"), month.alias("month_start")
        )
        .agg(*map(expr, agg_exprs))
    )


def join_product_views_and_sales(
    raw_orders: DataFrame, raw_visits: DataFrame
) -> DataFrame:
    """Join each product's monthly page views with its sales, for the months covered by the web log.

    The two sources share no product id, so the trimmed, lowercased product name is used as the join key.
    """
    views = _aggregate_by_product_month(
        raw_visits,
        "product",
        "date_timestamp",
        "count(*) AS total_visits",
        "count(DISTINCT ip_address) AS unique_visitors",
    )
    sales = _aggregate_by_product_month(
        raw_orders,
        "product_name",
        "order_date",
        "count(*) AS total_order_items",
        "count_if(late_delivery_risk = 1) AS late_items",
        "sum(sales) AS total_sales",
    )
    views = materialize(views, "product-views")
    logged_months = views.selectExpr("month_start AS logged_month").distinct()
    return (
        views.join(sales, ["product_key", "month_start"], "full")
        .join(logged_months, col("month_start") == col("logged_month"), "left_semi")
        .fillna(0)
        .withColumn(
            "items_per_100_visits", percent("total_order_items", "total_visits")
        )
    )
