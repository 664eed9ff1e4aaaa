"""Schemas for all source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDERS = _build_schema(
    order_item_id=BIGINT,
    order_id=BIGINT,
    order_customer_id=BIGINT,
    order_date=STRING,
    shipping_date=STRING,
    type=STRING,
    order_status=STRING,
    shipping_mode=STRING,
    delivery_status=STRING,
    late_delivery_risk=INT,
    days_for_shipping_real=INT,
    days_for_shipment_scheduled=INT,
    order_item_quantity=INT,
    order_item_product_price=DOUBLE,
    sales=DOUBLE,
    order_item_discount_rate=DOUBLE,
    order_item_discount=DOUBLE,
    order_item_total=DOUBLE,
    sales_per_customer=DOUBLE,
    order_item_profit_ratio=DOUBLE,
    benefit_per_order=DOUBLE,
    order_profit_per_order=DOUBLE,
    market=STRING,
    order_region=STRING,
    order_country=STRING,
    order_state=STRING,
    order_city=STRING,
    customer_id=BIGINT,
    customer_fname=STRING,
    customer_lname=STRING,
    customer_segment=STRING,
    customer_city=STRING,
    customer_state=STRING,
    customer_country=STRING,
    customer_zipcode=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    product_card_id=BIGINT,
    order_item_cardprod_id=BIGINT,
    product_name=STRING,
    product_price=DOUBLE,
    product_status=INT,
    product_category_id=BIGINT,
    category_id=BIGINT,
    category_name=STRING,
    department_id=BIGINT,
    department_name=STRING,
)

RAW_VISITS = _build_schema(
    ip_address=STRING,
    date_timestamp=STRING,
    month=STRING,
    hour=INT,
    product=STRING,
    category=STRING,
    department=STRING,
    url=STRING,
)

CSV_RECORDS = _build_schema(
    folder=STRING,
    file_name=STRING,
    line_no=BIGINT,
    header_line=STRING,
    record_bytes=BinaryType(),
)

OPEN_ORDERS = _build_schema(
    order_item_id=BIGINT,
    snapshot_date=DateType(),
    order_id=BIGINT,
    customer_id=BIGINT,
    product_card_id=BIGINT,
    order_date=STRING,
    shipping_mode=STRING,
    market=STRING,
    order_region=STRING,
    customer_segment=STRING,
    department_name=STRING,
    days_for_shipment_scheduled=INT,
    order_item_quantity=INT,
    order_item_discount_rate=DOUBLE,
    order_item_profit_ratio=DOUBLE,
    sales=DOUBLE,
)

OPEN_ORDER_DETAILS = _build_schema(
    order_item_id=BIGINT,
    order_country=STRING,
    order_state=STRING,
    customer_country=STRING,
    type=STRING,
    product_category_id=BIGINT,
    order_item_product_price=DOUBLE,
    order_item_total=DOUBLE,
)

RISK_SCORES = _build_schema(
    order_item_id=BIGINT,
    model_version=STRING,
    scored_at=TimestampNTZType(),
    score=DOUBLE,
)

DELIVERY_OUTCOMES = _build_schema(
    order_item_id=BIGINT,
    reported_at=TimestampNTZType(),
    late_delivery_risk=INT,
    delivery_status=STRING,
    days_for_shipping_real=INT,
)

MODEL_NODES = _build_schema(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_values=ArrayType(STRING),
    missing_left=BooleanType(),
    cover=BIGINT,
    leaf_value=DOUBLE,
)

SOURCE_SCHEMAS = {
    "raw_supply_chain": RAW_ORDERS,
    "raw_web_traffic": RAW_VISITS,
    "order_csv_records": CSV_RECORDS,
    "visit_csv_records": CSV_RECORDS,
    "open_orders": OPEN_ORDERS,
    "open_order_details": OPEN_ORDER_DETAILS,
    "risk_scores": RISK_SCORES,
    "delivery_outcomes": DELIVERY_OUTCOMES,
    "model_nodes": MODEL_NODES,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], purpose: str
) -> None:
    """Fail fast with a ``SchemaError`` listing every expected column that is missing or has the wrong SQL type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'absent')} but must be {sql_type}"
        for name, sql_type in expected_types.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise SchemaError(f"input does not fit {purpose}: " + "; ".join(errors))
