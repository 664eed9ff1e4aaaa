"""Quarantine invalid order items so that a few bad rows need not fail the whole build."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from duecourse.models.staging import ORDER_ITEMS
from duecourse.operators.rows import union_all
from duecourse.quality.suite import get_checks_for_model
from duecourse.storage.warehouse import Warehouse

# Quarantine reasons use the raw column names, which the feed's producer recognizes.
RAW_COLUMN_NAMES = {"customer_id": "order_customer_id"}


def _build_quarantine_reasons() -> Column:
    """Build a sorted, comma-separated list of a staged row's invalid columns, using the quality suite's checks."""
    conditions_by_column = defaultdict(list)
    for check in get_checks_for_model("stg_orders"):
        if check.fails_when:
            conditions_by_column[
                RAW_COLUMN_NAMES.get(check.column, check.column)
            ].append(f"({check.fails_when})")
    reason_exprs = [
        f"if({' OR '.join(conditions)}, '{name}', NULL)"
        for name, conditions in sorted(conditions_by_column.items())
    ]
    return expr(f"concat_ws(',', {', '.join(reason_exprs)})")


def quarantine_orders(raw_orders_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate staged items and publish each to ``clean_orders`` or, with its reasons, to ``quarantined_orders``.

    Returns every item with its number of ``copies``, its ``reasons`` and whether it was ``accepted``.
    """
    staged_df = ORDER_ITEMS(raw_orders_df)
    items_df = (
        staged_df.groupBy(*staged_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("reasons", _build_quarantine_reasons())
    )
    # Spark pushes each filter below the shuffle, so every item is shuffled and written only once.
    published = warehouse.publish_all(
        {
            "clean_orders": lambda: items_df.filter("reasons = ''").drop("reasons"),
            "quarantined_orders": lambda: items_df.filter("reasons != ''"),
        }
    )
    return union_all(published.values()).selectExpr(
        "order_item_id",
        "copies",
        "coalesce(reasons, '') AS reasons",
        "reasons IS NULL AS accepted",
    )
