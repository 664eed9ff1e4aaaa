"""Staging: rename raw columns to their business names and parse dates. Invalid rows are not filtered out here."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duecourse.functions.dates import parse_timestamp_sql

DELIVERY_COLUMNS = (
    "late_delivery_risk",
    "delivery_status",
    "shipping_mode",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)
AMOUNT_COLUMNS = (
    "order_item_quantity",
    "sales",
    "order_item_total",
    "order_profit_per_order",
    "benefit_per_order",
    "sales_per_customer",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_product_price",
    "order_item_profit_ratio",
)
DESTINATION_COLUMNS = (
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
)
CUSTOMER_LOCATION_COLUMNS = ("customer_city", "customer_state", "customer_country")
DEPARTMENT_COLUMNS = ("department_id", "department_name")


@dataclass(frozen=True)
class Projection:
    """Select expressions over one raw table, applied to a DataFrame or rendered as SQL for a persistent view."""

    columns: tuple[str, ...]
    distinct: bool = False

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        projected_df = raw_df.selectExpr(*self.columns)
        return projected_df.distinct() if self.distinct else projected_df

    def sql(self, table: str) -> str:
        return f"SELECT {'DISTINCT' if self.distinct else 'ALL'} {', '.join(self.columns)} FROM {table}"


# One row per raw row. customer_id is the buyer (order_customer_id), not the raw row's customer_id column.
ORDER_ITEMS = Projection(
    (
        "order_item_id",
        "order_id",
        "order_customer_id AS customer_id",
        f"{parse_timestamp_sql('order_date')} AS order_date",
        f"{parse_timestamp_sql('shipping_date')} AS shipping_date",
        *DELIVERY_COLUMNS,
        "try_subtract(days_for_shipping_real, days_for_shipment_scheduled) AS days_late",
        "type AS payment_type",
        "order_status",
        *AMOUNT_COLUMNS,
        "product_card_id",
        "product_category_id",
        "order_item_cardprod_id",
        *DESTINATION_COLUMNS,
        *CUSTOMER_LOCATION_COLUMNS,
        "customer_segment",
        *DEPARTMENT_COLUMNS,
    )
)

# Customers and products retain conflicting records for the same ID, so data quality checks can report them.
CUSTOMERS = Projection(
    (
        "customer_id",
        "customer_fname AS customer_first_name",
        "customer_lname AS customer_last_name",
        "customer_segment",
        *CUSTOMER_LOCATION_COLUMNS,
        "customer_zipcode",
    ),
    distinct=True,
)
PRODUCTS = Projection(
    (
        "product_card_id",
        "product_name",
        "product_price",
        "product_status",
        "product_category_id",
        "category_id",
        "category_name",
        *DEPARTMENT_COLUMNS,
    ),
    distinct=True,
)

# One row per page view. Month and hour are passed through as logged, even if they disagree with the timestamp.
PAGE_VIEWS = Projection(
    (
        "ip_address",
        "url",
        f"{parse_timestamp_sql('date_timestamp')} AS visit_timestamp",
        "month AS visit_month",
        "hour AS visit_hour",
        "product AS product_name",
        "category AS category_name",
        "department AS department_name",
    )
)
