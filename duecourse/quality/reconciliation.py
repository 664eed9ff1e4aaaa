"""Reconcile row and order counts across warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from duecourse.operators.rows import combine_totals, union_all
from duecourse.quality.scans import Scan, plan_scans
from duecourse.sources.tables import Tables

# The (item count, order count) columns of each model. The product dimension has no order count.
COUNT_COLUMNS = {
    "dim_customers": ("total_order_items", "total_orders"),
    "dim_products": ("total_orders", None),
    "dim_geography": ("total_order_items", "total_orders"),
    "rpt_delivery_kpis": ("total_order_items", "total_orders"),
    "rpt_revenue_analysis": ("total_order_items", "total_orders"),
    "rpt_risk_prediction": ("total_order_items", "total_orders"),
}


def verify_row_counts(models: Tables) -> DataFrame:
    """Return one row of counts, with ``passed`` true if the raw and staged order counts are equal and nonzero."""
    tables_by_alias = {
        "raw_order_rows": "raw_supply_chain",
        "raw_web_rows": "raw_web_traffic",
        "staged_order_rows": "stg_orders",
    }
    return (
        combine_totals(
            *(
                models[table].selectExpr(f"count(*) AS {alias}")
                for alias, table in tables_by_alias.items()
            )
        )
        .withColumn("has_rows", least("raw_order_rows", "staged_order_rows") > 0)
        .withColumn("counts_match", col("raw_order_rows") == col("staged_order_rows"))
        .withColumn("passed", col("has_rows") & col("counts_match"))
    )


def reconcile_with_fact(models: Tables) -> DataFrame:
    """Compare the item and order totals of each dimension and order report with the fact table."""

    def sum_expr(column: str | None, row_filter: str) -> str:
        return (
            f"coalesce(sum({column}) FILTER (WHERE {row_filter}), 0)"
            if column
            else "bigint(NULL)"
        )

    def compute_totals(scan: Scan) -> DataFrame:
        row_exprs = (
            ", ".join(
                [
                    f"'{model}'",
                    *(sum_expr(column, row_filter) for column in COUNT_COLUMNS[model]),
                ]
            )
            for model, row_filter in scan.models.items()
        )
        return scan.rows.selectExpr(
            f"stack({len(scan.models)}, {', '.join(row_exprs)}) AS (model, items, orders)"
        )

    columns = {model: set(names) - {None} for model, names in COUNT_COLUMNS.items()}
    totals_df = union_all(map(compute_totals, plan_scans(models, columns)))
    fact_totals_df = models["fct_orders"].selectExpr(
        "struct(count(*) AS items, count(DISTINCT order_id) AS orders)"
    )
    return totals_df.withColumn("fact", fact_totals_df.scalar()).selectExpr(
        "model",
        "items AS model_items",
        "fact.items AS fact_items",
        "items = fact.items AS items_match",
        "orders AS model_orders",
        "fact.orders AS fact_orders",
        "orders = fact.orders AS orders_match",
    )
