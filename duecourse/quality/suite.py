"""The 86 data quality checks that the warehouse must pass."""

from __future__ import annotations

from collections.abc import Sequence

from duecourse.functions import labels
from duecourse.quality.checks import (
    Check,
    accepted_values,
    not_null,
    relationship,
    unique,
)

# Accepted values per column, shared by every model that checks the column.
ACCEPTED_VALUES = {
    "shipping_mode": ("Standard Class", "First Class", "Second Class", "Same Day"),
    "delivery_status": (
        "Late delivery",
        "Advance shipping",
        "Shipping on time",
        "Shipping canceled",
    ),
    "market": ("LATAM", "Europe", "Pacific Asia", "USCA", "Africa"),
    "customer_segment": ("Consumer", "Corporate", "Home Office"),
    "late_delivery_risk": (0, 1),
    "delivery_performance": labels.DELIVERY_PERFORMANCE_LABELS,
    "order_profitability": labels.PROFITABILITY_LABELS,
    "customer_value_tier": tuple(labels.CUSTOMER_VALUE_TIERS),
    "product_price_tier": tuple(labels.PRODUCT_PRICE_TIERS),
    "time_of_day": labels.TIMES_OF_DAY,
}

LATE_RISK_STATUS = Check(
    "stg_orders",
    "late_delivery_risk",
    "late_risk_status",
    fails_when="late_delivery_risk = 1 AND delivery_status != 'Late delivery'",
    also_reads=("delivery_status",),
)
SHIPPING_DAYS_RANGE = Check(
    "stg_orders",
    "days_for_shipping_real",
    "shipping_days_range",
    fails_when="days_for_shipping_real NOT BETWEEN 0 AND 6",
)


def _build_checks(
    model: str,
    key: str | None = None,
    required: Sequence[str] = (),
    coded: Sequence[str] = (),
) -> list[Check]:
    """Build a model's checks: not-null for all given columns, unique for ``key`` and accepted values for ``coded``."""
    keys = [key] if key else []
    return [
        *(unique(model, column) for column in keys),
        *(not_null(model, column) for column in (*keys, *required, *coded)),
        *(accepted_values(model, column, ACCEPTED_VALUES[column]) for column in coded),
    ]


CHECKS = (
    *_build_checks(
        "stg_orders",
        key="order_item_id",
        required=[
            "order_id",
            "customer_id",
            "order_date",
            "shipping_date",
            "days_for_shipping_real",
            "sales",
        ],
        coded=["late_delivery_risk", "shipping_mode", "delivery_status", "market"],
    ),
    LATE_RISK_STATUS,
    SHIPPING_DAYS_RANGE,
    *_build_checks("stg_customers", key="customer_id", coded=["customer_segment"]),
    *_build_checks(
        "stg_products",
        key="product_card_id",
        required=["product_name", "category_name", "department_name"],
    ),
    *_build_checks(
        "stg_web_traffic",
        required=["ip_address", "visit_timestamp", "product_name", "department_name"],
    ),
    *_build_checks(
        "fct_orders",
        key="order_item_id",
        required=[
            "order_id",
            "customer_id",
            "product_card_id",
            "order_date",
            "sales",
            "days_late",
        ],
        coded=[
            "late_delivery_risk",
            "shipping_mode",
            "delivery_performance",
            "order_profitability",
            "market",
        ],
    ),
    relationship("fct_orders", "customer_id", parent="stg_customers"),
    relationship("fct_orders", "product_card_id", parent="stg_products"),
    *_build_checks(
        "dim_customers",
        key="customer_id",
        coded=["customer_segment", "customer_value_tier"],
    ),
    *_build_checks(
        "dim_products",
        key="product_card_id",
        required=["product_name"],
        coded=["product_price_tier"],
    ),
    *_build_checks("dim_geography", required=["order_region"], coded=["market"]),
    *_build_checks(
        "rpt_delivery_kpis",
        required=["total_orders", "late_delivery_rate_pct"],
        coded=["shipping_mode", "market"],
    ),
    *_build_checks(
        "rpt_revenue_analysis",
        required=["total_orders", "total_sales"],
        coded=["market"],
    ),
    *_build_checks(
        "rpt_risk_prediction",
        required=["late_delivery_rate_pct"],
        coded=["shipping_mode", "market"],
    ),
    *_build_checks(
        "rpt_web_traffic",
        required=["department_name", "category_name", "product_name", "total_visits"],
        coded=["time_of_day"],
    ),
)


def get_checks_for_model(model: str) -> list[Check]:
    """Return the checks declared for ``model``."""
    return [check for check in CHECKS if check.model == model]


def get_checks_by_kind(kind: str) -> list[Check]:
    """Return the checks of the given ``kind`` across all models."""
    return [check for check in CHECKS if check.kind == kind]
