"""Entry points that compute dashboard data from the raw tables in ``data_dir``.

Each panel is a single lazy query plan over the raw data, so Spark computes only the measures and groups it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from duecourse.dashboard import panels
from duecourse.dashboard.extract import build_chart_points, publish_panels
from duecourse.dashboard.facets import (
    DEFAULT_FACETS,
    FACET_COLUMNS,
    Facets,
    get_facet_choices,
)
from duecourse.dashboard.model_page import (
    build_model_chart_points,
    publish_model_panels,
)
from duecourse.dashboard.rollups import (
    rollup_delivery_by_geography,
    join_product_views_and_sales,
)
from duecourse.dashboard.sketches import estimate_all_grains, write_sketches
from duecourse.dashboard.slices import aggregate_orders, aggregate_visits
from duecourse.functions.labels import time_of_day
from duecourse.models.catalog import REPORT_MODELS, DerivedModels
from duecourse.models.reports import (
    DELIVERY_GRAIN,
    DELIVERY_OVERVIEW_COLUMNS,
    PAYMENT_GRAIN,
)
from duecourse.sources.tables import Sources
from duecourse.storage.warehouse import Warehouse

# Filter preset: outdoor and fitness goods for Europe and Latin America, shipped first or standard class.
OUTDOOR_EXPORTS = Facets(
    market=("Europe", "LATAM"),
    shipping_mode=("First Class", "Standard Class"),
    department_name=("Cycling", "Home Gym", "Maps, Guides", "Trail Gear"),
)


def _load_filtered_model(
    model_name: str, spark: SparkSession, data_dir: str, facets: Facets
) -> DataFrame:
    return facets.narrow(DerivedModels.of(spark, data_dir)[model_name])


def _load_order_aggregates(
    grain: Sequence[str], spark: SparkSession, data_dir: str, facets: Facets
) -> DataFrame:
    return aggregate_orders(
        _load_filtered_model("fct_orders", spark, data_dir, facets), grain
    )


def dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    facets: Facets = DEFAULT_FACETS,
) -> DataFrame:
    """Publish the four reports, write a table for every panel from them, and return all chart points."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    derived = DerivedModels.of(spark, data_dir)
    models = {name: derived[name] for name in ("fct_orders", "stg_web_traffic")}
    reports = warehouse.publish_all(
        {report.name: partial(report.over, models) for report in REPORT_MODELS}
    )
    return build_chart_points(publish_panels(models | reports, facets, warehouse))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global KPIs: orders, late rate, revenue and web visits."""
    models = DerivedModels.of(spark, data_dir)
    traffic = models["raw_web_traffic"].selectExpr("count(*) AS total_visits")
    return panels.compute_global_kpis(
        aggregate_orders(models["fct_orders"], DELIVERY_GRAIN),
        models["fct_orders"],
        traffic,
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted choices for the market, shipping mode and department filters."""
    return get_facet_choices(Sources(spark, data_dir)["raw_supply_chain"])


def facet_filter(
    spark: SparkSession, data_dir: str, facets: Facets = OUTDOOR_EXPORTS
) -> DataFrame:
    """Return the delivery report's overview columns for the selected markets, shipping modes and departments."""
    return _load_filtered_model("rpt_delivery_kpis", spark, data_dir, facets).select(
        *DELIVERY_OVERVIEW_COLUMNS
    )


def late_by_market(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute the late rate by market."""
    return panels.late_by_market(
        _load_order_aggregates(DELIVERY_GRAIN, spark, data_dir, facets)
    )


def volume_by_mode(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute order volume, share of orders and late rate by shipping mode."""
    return panels.volume_by_mode(
        _load_order_aggregates(DELIVERY_GRAIN, spark, data_dir, facets)
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute late rate and sales by month."""
    return panels.monthly_trend(
        _load_order_aggregates(DELIVERY_GRAIN, spark, data_dir, facets)
    )


def top_risky_regions(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Return the 15 regions with the highest late rate, with their total benefit."""
    return panels.top_risky_regions(
        _load_order_aggregates(DELIVERY_GRAIN, spark, data_dir, facets)
    )


def sales_profit_by_market(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Sum sales and profit by market, ranked by sales. Both are additive, so order items are summed directly."""
    order_items = _load_filtered_model("raw_supply_chain", spark, data_dir, facets)
    return panels.sales_profit_by_market(
        order_items.selectExpr(
            "market", "sales AS total_sales", "order_profit_per_order AS total_profit"
        )
    )


def sales_by_department(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Sum sales and orders by department, ranked by sales."""
    return panels.sales_by_department(
        _load_order_aggregates(PAYMENT_GRAIN, spark, data_dir, facets)
    )


def discount_impact(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute average discount rate, average profit ratio and total sales by market."""
    models = DerivedModels.of(spark, data_dir)
    return panels.discount_impact(
        facets.narrow(models["rpt_revenue_analysis"]),
        facets.narrow(models["fct_orders"]),
    )


def payment_performance(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Sum sales, orders and profit by payment type."""
    return panels.payment_performance(
        _load_order_aggregates(PAYMENT_GRAIN, spark, data_dir, facets)
    )


def risk_heatmap(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute the late rate by shipping mode, pivoted on market."""
    return panels.risk_heatmap(
        _load_order_aggregates(PAYMENT_GRAIN, spark, data_dir, facets)
    )


def risk_by_segment(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute late rate and benefit at risk by customer segment."""
    return panels.risk_by_segment(
        _load_order_aggregates(PAYMENT_GRAIN, spark, data_dir, facets)
    )


def benefit_at_risk_by_department(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Rank departments by benefit at risk from late deliveries."""
    return panels.benefit_at_risk_by_department(
        _load_order_aggregates(PAYMENT_GRAIN, spark, data_dir, facets)
    )


def visits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web visits and visitors by hour of the day."""
    visits = DerivedModels.of(spark, data_dir)["stg_web_traffic"]
    return panels.visits_by_hour(aggregate_visits(visits), visits)


def visits_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down web visits by time-of-day bucket. Visits are additive, so hourly counts replace the report rows."""
    hourly_visits = (
        Sources(spark, data_dir)["raw_web_traffic"]
        .groupBy("hour")
        .agg(count("*").alias("total_visits"))
    )
    return panels.visits_by_time_of_day(
        hourly_visits.withColumn("time_of_day", time_of_day("hour"))
    )


def top_products_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors for the 20 most viewed products. Filter to those first so that only their views are shuffled."""
    visits = DerivedModels.of(spark, data_dir)["stg_web_traffic"]
    top_products = panels.most_viewed_products(
        visits.withColumn("total_visits", lit(1))
    )
    visits = visits.join(broadcast(top_products), "product_name", "left_semi")
    return panels.top_products_traffic(aggregate_visits(visits), visits)


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact distinct order counts and delivery metrics from country level to the grand total."""
    return rollup_delivery_by_geography(DerivedModels.of(spark, data_dir)["stg_orders"])


def product_traffic_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product's monthly page views with its sales and late deliveries."""
    sources = Sources(spark, data_dir)
    return join_product_views_and_sales(
        sources["raw_supply_chain"], sources["raw_web_traffic"]
    )


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a visitor sketch per month and department, and estimate distinct visitors at every grain from them."""
    keys = ("visit_month", "department_name")
    visits = DerivedModels.of(spark, data_dir)["stg_web_traffic"]
    sketches = write_sketches(
        visits,
        keys,
        "ip_address",
        Warehouse.at(spark, warehouse_dir).table("visitor_sketches"),
    )
    return estimate_all_grains(sketches, keys).selectExpr(
        "array('month_department', 'month', 'department', 'all')[grouping_id] AS grain",
        *keys,
        "row_count AS total_visits",
        "estimate AS approx_visitors",
    )


def approx_order_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store an order sketch per market, shipping mode and department, and estimate distinct orders at every grain."""
    order_items = _load_filtered_model(
        "raw_supply_chain", spark, data_dir, DEFAULT_FACETS
    )
    table = Warehouse.at(spark, warehouse_dir).table("order_sketches")
    sketches = write_sketches(order_items, FACET_COLUMNS, "order_id", table)
    return estimate_all_grains(sketches, FACET_COLUMNS).selectExpr(
        *FACET_COLUMNS, "row_count AS total_order_items", "estimate AS approx_orders"
    )
