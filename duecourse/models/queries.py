"""Entry points that build one model from the raw tables in ``data_dir``.

Staging models are returned as lazy views. Marts and reports overwrite their table in ``warehouse_dir`` (a new
scratch warehouse by default) and return that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.models.catalog import DerivedModels
from duecourse.storage.warehouse import Warehouse


def _rebuild(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return Warehouse.at(spark, warehouse_dir).publish(
        name, DerivedModels.of(spark, data_dir)[name]
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with business column names, parsed dates and a derived ``days_late`` column."""
    return DerivedModels.of(spark, data_dir)["stg_orders"]


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer records extracted from order items."""
    return DerivedModels.of(spark, data_dir)["stg_customers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product records extracted from order items."""
    return DerivedModels.of(spark, data_dir)["stg_products"]


def stg_web_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views with business column names and a parsed visit timestamp."""
    return DerivedModels.of(spark, data_dir)["stg_web_traffic"]


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the order-item fact table, with calendar fields and delivery and profitability labels."""
    return _rebuild("fct_orders", spark, data_dir, warehouse_dir)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, with order metrics, late-delivery rate and value tier."""
    return _rebuild("dim_customers", spark, data_dir, warehouse_dir)


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with sales metrics, late-delivery rate and price tier."""
    return _rebuild("dim_products", spark, data_dir, warehouse_dir)


def dim_geography(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the geography dimension: one row per destination, with region-level delivery metrics."""
    return _rebuild("dim_geography", spark, data_dir, warehouse_dir)


def rpt_delivery_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly delivery performance report."""
    return _rebuild("rpt_delivery_kpis", spark, data_dir, warehouse_dir)


def rpt_revenue_analysis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly report of revenue, profit, discounts and sales at risk."""
    return _rebuild("rpt_revenue_analysis", spark, data_dir, warehouse_dir)


def rpt_risk_prediction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly report of historical late-delivery risk and benefit at risk."""
    return _rebuild("rpt_risk_prediction", spark, data_dir, warehouse_dir)


def rpt_web_traffic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the report of page views and unique visitors."""
    return _rebuild("rpt_web_traffic", spark, data_dir, warehouse_dir)
