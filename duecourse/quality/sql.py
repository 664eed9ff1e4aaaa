"""Reference DuckDB SQL for the quality checks, independent of their declarations. Used to test the Spark jobs."""

from duecourse.models.sql import with_model_ctes, parse_timestamp_sql

_UNIQUE_KEYS = {
    "order_item_id": "stg_orders fct_orders",
    "customer_id": "stg_customers dim_customers",
    "product_card_id": "stg_products dim_products",
}

_REQUIRED_COLUMNS = {
    "stg_orders": "order_item_id order_id customer_id late_delivery_risk shipping_mode delivery_status market "
    "order_date shipping_date days_for_shipping_real sales",
    "stg_customers": "customer_id customer_segment",
    "stg_products": "product_card_id product_name category_name department_name",
    "stg_web_traffic": "ip_address visit_timestamp product_name department_name",
    "fct_orders": "order_item_id order_id customer_id product_card_id late_delivery_risk shipping_mode "
    "delivery_performance order_profitability market order_date sales days_late",
    "dim_customers": "customer_id customer_segment customer_value_tier",
    "dim_products": "product_card_id product_name product_price_tier",
    "dim_geography": "order_region market",
    "rpt_delivery_kpis": "shipping_mode market total_orders late_delivery_rate_pct",
    "rpt_revenue_analysis": "market total_orders total_sales",
    "rpt_risk_prediction": "shipping_mode market late_delivery_rate_pct",
    "rpt_web_traffic": "department_name category_name product_name total_visits time_of_day",
}

_MARKETS = ("LATAM", "Europe", "Pacific Asia", "USCA", "Africa")
_SHIPPING_MODES = ("Standard Class", "First Class", "Second Class", "Same Day")
_DELIVERY_STATUSES = (
    "Late delivery",
    "Advance shipping",
    "Shipping on time",
    "Shipping canceled",
)

# Maps each categorical column to its accepted values and the models in which it is checked.
_CATEGORICAL_COLUMNS = {
    "market": (
        _MARKETS,
        "stg_orders fct_orders dim_geography rpt_delivery_kpis rpt_revenue_analysis rpt_risk_prediction",
    ),
    "shipping_mode": (
        _SHIPPING_MODES,
        "stg_orders fct_orders rpt_delivery_kpis rpt_risk_prediction",
    ),
    "late_delivery_risk": ((0, 1), "stg_orders fct_orders"),
    "delivery_status": (_DELIVERY_STATUSES, "stg_orders"),
    "customer_segment": (
        ("Consumer", "Corporate", "Home Office"),
        "stg_customers dim_customers",
    ),
    "delivery_performance": (("Late", "On Time", "Early"), "fct_orders"),
    "order_profitability": (("Loss", "Break Even", "Profit"), "fct_orders"),
    "customer_value_tier": (("High Value", "Mid Value", "Low Value"), "dim_customers"),
    "product_price_tier": (("Premium", "Mid Range", "Budget"), "dim_products"),
    "time_of_day": (
        ("Late Night", "Morning", "Afternoon", "Evening"),
        "rpt_web_traffic",
    ),
}

_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{key}' AS column_name, {key} AS key_value, count({key}) AS n_records
    FROM {model} GROUP BY ALL HAVING n_records > 1"""
    for key, models in _UNIQUE_KEYS.items()
    for model in models.split()
)

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, count(*) AS rows_checked,
    count(*) - count({column}) AS failures FROM {model}"""
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

_INVALID_VALUES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS n_records
    FROM {model} WHERE {column} NOT IN {values} GROUP BY ALL"""
    for column, (values, models) in _CATEGORICAL_COLUMNS.items()
    for model in models.split()
)

_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, order_item_id, {key} AS missing_value
    FROM fct_orders ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL"""
    for key, parent in (
        ("customer_id", "stg_customers"),
        ("product_card_id", "stg_products"),
    )
)

DUPLICATE_KEYS_SQL = with_model_ctes(_DUPLICATE_KEYS)
NULL_COUNTS_SQL = with_model_ctes(_NULL_COUNTS)
INVALID_VALUES_SQL = with_model_ctes(_INVALID_VALUES)
ORPHANS_SQL = with_model_ctes(_ORPHANS)

INCONSISTENT_LATE_FLAGS_SQL = """
SELECT order_item_id, late_delivery_risk, delivery_status FROM raw_supply_chain
WHERE late_delivery_risk = 1 AND delivery_status != 'Late delivery'
"""

OUT_OF_RANGE_SHIPPING_DAYS_SQL = """
SELECT order_item_id, days_for_shipping_real FROM raw_supply_chain WHERE days_for_shipping_real NOT BETWEEN 0 AND 6
"""

_CHECKS_WITH_VIOLATION_QUERIES = [
    *(
        (model, key, "unique")
        for key, models in _UNIQUE_KEYS.items()
        for model in models.split()
    ),
    *(
        (model, column, "accepted_values")
        for column, (_, models) in _CATEGORICAL_COLUMNS.items()
        for model in models.split()
    ),
    ("fct_orders", "customer_id", "relationships"),
    ("fct_orders", "product_card_id", "relationships"),
    ("stg_orders", "late_delivery_risk", "late_risk_status"),
    ("stg_orders", "days_for_shipping_real", "shipping_days_range"),
]

CHECK_RESULTS_SQL = with_model_ctes(f"""
SELECT model, column_name, check_type, sum(found)::BIGINT AS failures, sum(found) = 0 AS passed
FROM (
    SELECT *, 0 FROM (VALUES {", ".join(map(str, _CHECKS_WITH_VIOLATION_QUERIES))})
    UNION ALL SELECT model, column_name, 'not_null', failures FROM ({_NULL_COUNTS})
    UNION ALL SELECT model, column_name, 'unique', 1 FROM ({_DUPLICATE_KEYS})
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM ({_INVALID_VALUES})
    UNION ALL SELECT 'fct_orders', column_name, 'relationships', 1 FROM ({_ORPHANS})
    UNION ALL SELECT 'stg_orders', 'late_delivery_risk', 'late_risk_status', 1 FROM ({INCONSISTENT_LATE_FLAGS_SQL})
    UNION ALL SELECT 'stg_orders', 'days_for_shipping_real', 'shipping_days_range', 1
        FROM ({OUT_OF_RANGE_SHIPPING_DAYS_SQL})
) AS findings (model, column_name, check_type, found)
GROUP BY ALL
""")

ROW_COUNTS_SQL = with_model_ctes("""
SELECT *, least(raw_order_rows, staged_order_rows) > 0 AS has_rows, raw_order_rows = staged_order_rows AS counts_match,
    has_rows AND counts_match AS passed
FROM (
    SELECT (SELECT count(*) FROM raw_supply_chain) AS raw_order_rows,
        (SELECT count(*) FROM raw_web_traffic) AS raw_web_rows, (SELECT count(*) FROM stg_orders) AS staged_order_rows
)
""")

QUARANTINE_SQL = f"""
SELECT *, reasons = '' AS accepted FROM (
    SELECT order_item_id, count(*) AS copies, concat_ws(',',
        if(days_for_shipping_real BETWEEN 0 AND 6, NULL, 'days_for_shipping_real'),
        if(delivery_status IN {_DELIVERY_STATUSES}, NULL, 'delivery_status'),
        if(late_delivery_risk = 0 OR late_delivery_risk = 1 AND coalesce(delivery_status = 'Late delivery', true),
            NULL, 'late_delivery_risk'),
        if(market IN {_MARKETS}, NULL, 'market'),
        if(order_customer_id IS NULL, 'order_customer_id', NULL),
        if({parse_timestamp_sql("order_date")} IS NULL, 'order_date', NULL),
        if(order_id IS NULL, 'order_id', NULL),
        if(sales IS NULL, 'sales', NULL),
        if({parse_timestamp_sql("shipping_date")} IS NULL, 'shipping_date', NULL),
        if(shipping_mode IN {_SHIPPING_MODES}, NULL, 'shipping_mode')
    ) AS reasons
    FROM raw_supply_chain GROUP BY ALL
)
"""

_MODEL_TOTALS = " UNION ALL ".join(
    f"SELECT '{model}', coalesce(sum(total_order_items), 0), coalesce(sum(total_orders), 0) FROM {model}"
    for model in (
        "dim_customers",
        "dim_geography",
        "rpt_delivery_kpis",
        "rpt_revenue_analysis",
        "rpt_risk_prediction",
    )
)

RECONCILIATION_SQL = with_model_ctes(f"""
SELECT model, items::BIGINT AS model_items, fact_items, items = fact_items AS items_match,
    orders::BIGINT AS model_orders, fact_orders, orders = fact_orders AS orders_match
FROM (
    SELECT *, (SELECT count(*) FROM raw_supply_chain) AS fact_items,
        (SELECT count(DISTINCT order_id) FROM raw_supply_chain) AS fact_orders
    FROM (
        {_MODEL_TOTALS} UNION ALL SELECT 'dim_products', coalesce(sum(total_orders), 0), NULL FROM dim_products
    ) AS totals (model, items, orders)
)
""")
