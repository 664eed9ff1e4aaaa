"""Shared measure definitions for the order fact table, so each measure is consistent across all tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from duecourse.functions.numbers import rounded_percent

AGGREGATES = {
    # Volume. For the distinct count, Spark first shuffles on the grouping keys and order ID, which mitigates skew.
    "total_orders": "count(DISTINCT order_id)",
    "total_order_items": "count(*)",
    "total_units_sold": "sum(order_item_quantity)",
    "avg_units_per_order": "avg(order_item_quantity)",
    "first_order_date": "min(order_date)",
    "last_order_date": "max(order_date)",
    # Lateness based on the risk flag. Reports sum the raw values; dimensions count the rows where it is exactly 1.
    "total_late": "sum(late_delivery_risk)",
    "total_not_late": "count(*) - sum(late_delivery_risk)",
    "total_late_deliveries": "count_if(late_delivery_risk = 1)",
    "total_ontime_deliveries": "count(*) - count_if(late_delivery_risk = 1)",
    # Lateness based on actual vs. scheduled days. It can disagree with the flag, e.g. for cancelled shipments.
    "count_late": "count_if(days_late > 0)",
    "count_on_time": "count_if(days_late = 0)",
    "count_early": "count_if(days_late < 0)",
    "avg_actual_days": "avg(days_for_shipping_real)",
    "avg_scheduled_days": "avg(days_for_shipment_scheduled)",
    "avg_days_late": "avg(days_late)",
    # Revenue.
    "total_sales": "sum(sales)",
    "avg_sales_per_item": "avg(sales)",
    "total_order_value": "sum(order_item_total)",
    "total_discount_given": "sum(order_item_discount)",
    "avg_discount_rate": "avg(order_item_discount_rate)",
    "sales_at_risk": "sum(if(late_delivery_risk = 1, sales, 0))",
    "sales_on_time": "sum(if(late_delivery_risk = 0, sales, 0))",
    # Profit.
    "total_benefit": "sum(benefit_per_order)",
    "total_profit": "sum(order_profit_per_order)",
    "avg_profit_ratio": "avg(order_item_profit_ratio)",
    "total_loss_orders": "count_if(order_profitability = 'Loss')",
    "total_profit_orders": "count_if(order_profitability = 'Profit')",
    "benefit_at_risk": "sum(if(late_delivery_risk = 1, benefit_per_order, 0))",
}

# Maps each percentage measure to its numerator. The denominator is the item count.
ITEM_PERCENTAGES = {
    "late_delivery_rate_pct": "total_late",
    "late_delivery_pct": "total_late_deliveries",
}


def measure(name: str, alias: str | None = None) -> Column:
    """Return the aggregate expression for the measure ``name``, aliased to ``alias`` (``name`` by default)."""
    if name in ITEM_PERCENTAGES:
        return rounded_percent(AGGREGATES[ITEM_PERCENTAGES[name]], "count(*)").alias(
            alias or name
        )
    return expr(f"{AGGREGATES[name]} AS {alias or name}")


def measures(*names: str) -> list[Column]:
    """Return the aggregate expressions for ``names``, each aliased to its measure name."""
    return [measure(name) for name in names]
