"""Dashboard panels. Each re-aggregates a report that the caller has already filtered.

An order can span several report rows, so ``total_orders`` may count it more than once and
``late_items_per_order_pct`` may exceed 100. ``late_item_rate_pct`` is the exact percentage of late items.
Similarly, ``summed_unique_visitors`` sums per-row counts, while ``distinct_visitors`` counts each IP address once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, desc, desc_nulls_last, expr

from duecourse.functions.numbers import percent
from duecourse.operators.rows import rank_summary, combine_totals
from duecourse.quality.suite import ACCEPTED_VALUES

LATE_COUNTS = ("total_orders", "total_order_items", "total_late")
TOP_REGIONS = 15
TOP_PRODUCTS = 20


def _sum_columns(*columns: str) -> list[Column]:
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def _sum_by(report: DataFrame, key: str, *columns: str) -> DataFrame:
    return report.filter(f"{key} IS NOT NULL").groupBy(key).agg(*_sum_columns(*columns))


def _late_rate_columns() -> list[Column]:
    return [
        percent("total_late", "total_orders").alias("late_items_per_order_pct"),
        percent("total_late", "total_order_items").alias("late_item_rate_pct"),
    ]


def _aggregate_lateness_by(report: DataFrame, key: str, *amount_cols: str) -> DataFrame:
    return _sum_by(report, key, *LATE_COUNTS, *amount_cols).select(
        key, *LATE_COUNTS, *_late_rate_columns(), *amount_cols
    )


def _percent_of_total(column: str) -> Column:
    return percent(column, F.sum(column).over(Window.partitionBy()))


def _rank_by_amount(panel: DataFrame, rank_col: str, amount_col: str) -> DataFrame:
    """Rank by amount descending, rounded to cents so that floating-point summation order does not affect ties."""
    return rank_summary(
        panel, rank_col, F.round(amount_col, 2).desc(), panel.columns[0]
    )


def compute_global_kpis(
    delivery: DataFrame, order_items: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return a single row with overall orders, late rate, revenue and web visits."""
    return combine_totals(
        delivery.withColumnRenamed("total_sales", "total_revenue").agg(
            *_sum_columns(*LATE_COUNTS, "total_revenue")
        ),
        order_items.selectExpr("count(DISTINCT order_id) AS distinct_orders"),
        traffic.selectExpr("coalesce(sum(total_visits), 0) AS web_visits"),
    ).select(
        *LATE_COUNTS,
        *_late_rate_columns(),
        "distinct_orders",
        "total_revenue",
        "web_visits",
    )


def late_by_market(delivery: DataFrame) -> DataFrame:
    """Compute the late rate by market."""
    return _aggregate_lateness_by(delivery, "market")


def volume_by_mode(delivery: DataFrame) -> DataFrame:
    """Compute order volume, share of orders and late rate by shipping mode."""
    return _aggregate_lateness_by(delivery, "shipping_mode").withColumn(
        "order_share_pct", _percent_of_total("total_orders")
    )


def monthly_trend(delivery: DataFrame) -> DataFrame:
    """Compute late rate and sales for each month with orders, in chronological order."""
    return _aggregate_lateness_by(delivery, "order_month", "total_sales").orderBy(
        "order_month"
    )


def top_risky_regions(delivery: DataFrame, top_n: int = TOP_REGIONS) -> DataFrame:
    """Return the ``top_n`` regions by late items per order, with their total benefit."""
    regions = _aggregate_lateness_by(delivery, "order_region", "total_benefit")
    return rank_summary(
        regions,
        "risk_rank",
        desc_nulls_last("late_items_per_order_pct"),
        "order_region",
        top=top_n,
    )


def sales_profit_by_market(revenue: DataFrame) -> DataFrame:
    """Sum sales and profit by market, ranked by sales."""
    return _rank_by_amount(
        _sum_by(revenue, "market", "total_sales", "total_profit"),
        "sales_rank",
        "total_sales",
    )


def sales_by_department(revenue: DataFrame) -> DataFrame:
    """Sum sales and orders by department, ranked by sales."""
    departments = _sum_by(revenue, "department_name", "total_sales", "total_orders")
    return _rank_by_amount(departments, "sales_rank", "total_sales")


def payment_performance(revenue: DataFrame) -> DataFrame:
    """Sum sales, orders and profit by payment type."""
    return _sum_by(
        revenue, "payment_type", "total_sales", "total_orders", "total_profit"
    )


def discount_impact(revenue: DataFrame, order_items: DataFrame) -> DataFrame:
    """Average the discount rate and profit ratio by market, both over report rows (unweighted) and over order items."""
    report_averages = revenue.groupBy("market").agg(
        avg("avg_discount_rate").alias("avg_discount_rate"),
        avg("avg_profit_ratio").alias("avg_profit_ratio"),
        *_sum_columns("total_sales"),
    )
    item_averages = order_items.groupBy("market").agg(
        avg("order_item_discount_rate").alias("item_avg_discount_rate"),
        avg("order_item_profit_ratio").alias("item_avg_profit_ratio"),
    )
    return report_averages.join(item_averages, "market").select(
        "market",
        "avg_discount_rate",
        "avg_profit_ratio",
        *item_averages.columns[1:],
        "total_sales",
    )


def risk_heatmap(risk: DataFrame) -> DataFrame:
    """Compute late items per 100 orders by shipping mode, pivoted on the accepted markets. Missing rates become 0."""
    markets = sorted(ACCEPTED_VALUES["market"])
    market_cols = [market.lower().replace(" ", "_") for market in markets]
    late_rate = expr("try_divide(100D * sum(total_late), sum(total_orders))")
    pivoted = risk.groupBy("shipping_mode").pivot("market", markets).agg(late_rate)
    return pivoted.toDF("shipping_mode", *market_cols).fillna(0.0, market_cols)


def risk_by_segment(risk: DataFrame) -> DataFrame:
    """Compute late rate and benefit at risk by customer segment."""
    return _aggregate_lateness_by(risk, "customer_segment", "benefit_at_risk")


def benefit_at_risk_by_department(risk: DataFrame) -> DataFrame:
    """Rank departments by benefit at risk from late deliveries."""
    return _rank_by_amount(
        _aggregate_lateness_by(risk, "department_name", "benefit_at_risk"),
        "risk_rank",
        "benefit_at_risk",
    )


def _count_visitors_by(traffic: DataFrame, visits: DataFrame, key: str) -> DataFrame:
    report = traffic.withColumnRenamed("unique_visitors", "summed_unique_visitors")
    distinct_counts = visits.groupBy(key).agg(
        count_distinct("ip_address").alias("distinct_visitors")
    )
    return _sum_by(report, key, "total_visits", "summed_unique_visitors").join(
        distinct_counts, key
    )


def visits_by_hour(traffic: DataFrame, visits: DataFrame) -> DataFrame:
    """Count page views and visitors for each hour of the day present in the web log."""
    return _count_visitors_by(traffic, visits, "visit_hour")


def visits_by_time_of_day(traffic: DataFrame) -> DataFrame:
    """Compute the count and share of page views in each of the four time-of-day buckets."""
    bucket_totals = _sum_by(traffic, "time_of_day", "total_visits")
    return bucket_totals.withColumn(
        "visit_share_pct", _percent_of_total("total_visits")
    )


def most_viewed_products(traffic: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the ``top_n`` products by page views, breaking ties by ascending product name."""
    products = _sum_by(traffic, "product_name", "total_visits")
    return products.orderBy(desc("total_visits"), "product_name").limit(top_n)


def top_products_traffic(
    traffic: DataFrame, visits: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by page views, with their visitor counts."""
    products = _count_visitors_by(traffic, visits, "product_name")
    return rank_summary(
        products, "traffic_rank", desc("total_visits"), "product_name", top=top_n
    )
