"""Business labels: delivery performance, profitability, tiers and times of day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, get, lit, sign, when

# Labels for negative, zero and positive values.
DELIVERY_PERFORMANCE_LABELS = ("Early", "On Time", "Late")
PROFITABILITY_LABELS = ("Loss", "Break Even", "Profit")

# Inclusive lower bound of each tier. Null amounts fall into the lowest tier.
CUSTOMER_VALUE_TIERS = {"Low Value": None, "Mid Value": 500, "High Value": 1000}
PRODUCT_PRICE_TIERS = {"Budget": None, "Mid Range": 100, "Premium": 500}

# Six-hour buckets, starting at midnight.
TIMES_OF_DAY = ("Late Night", "Morning", "Afternoon", "Evening")


def _label_at(labels: tuple[str, ...], index: Column) -> Column:
    return get(array(*map(lit, labels)), index.cast("int"))


def _assign_tier(amount: Column, tiers: Mapping[str, int | None]) -> Column:
    (lowest_tier, _), *higher_tiers = tiers.items()
    tier = lit(lowest_tier)
    for name, lower_bound in higher_tiers:
        tier = when(amount >= lower_bound, name).otherwise(tier)
    return tier


def delivery_performance(days_late_col: str) -> Column:
    """Label a delivery as Early, On Time or Late. Return null if the delay is null."""
    return _label_at(DELIVERY_PERFORMANCE_LABELS, sign(days_late_col) + 1)


def order_profitability(benefit_col: str) -> Column:
    """Label an order as Loss, Break Even or Profit. A null benefit is labelled Profit."""
    return _label_at(PROFITABILITY_LABELS, coalesce(sign(benefit_col), lit(1)) + 1)


def customer_value_tier(total_sales_col: str) -> Column:
    """Assign a tier by total sales, rounded to cents so that summation order cannot affect the result."""
    return _assign_tier(F.round(total_sales_col, 2), CUSTOMER_VALUE_TIERS)


def product_price_tier(price_col: str) -> Column:
    """Label a price as Budget, Mid Range or Premium."""
    return _assign_tier(col(price_col), PRODUCT_PRICE_TIERS)


def time_of_day(hour_col: str) -> Column:
    """Label an hour with its six-hour bucket. Return null for hours outside 0 to 23."""
    return _label_at(TIMES_OF_DAY, floor(col(hour_col) / 6))
