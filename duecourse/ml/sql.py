"""DuckDB reference SQL for feature preparation and scoring, used in tests to validate the Spark jobs."""

from duecourse.models.sql import parse_timestamp_sql

_MODEL_CATEGORICAL_FEATURES = (
    "shipping_mode",
    "market",
    "order_region",
    "customer_segment",
    "department_name",
)
_MODEL_NUMERIC_FEATURES = (
    "days_for_shipment_scheduled",
    "order_item_quantity",
    "order_item_discount_rate",
    "order_item_profit_ratio",
)
_CATEGORICAL_FEATURES = (
    "shipping_mode market order_region order_country order_state customer_segment customer_country department_name "
    "product_category_id payment_type"
).split()
_NUMERIC_FEATURES = (
    "days_for_shipment_scheduled order_item_quantity order_item_discount_rate order_item_product_price "
    "order_item_profit_ratio sales order_item_total order_day_of_week order_month"
).split()

_ITEMS_SQL = f"""
SELECT DISTINCT ON (order_item_id) *, type AS payment_type, {parse_timestamp_sql("order_date")} AS ordered_at,
    dayofweek(ordered_at)::INT AS order_day_of_week, (year(ordered_at) * 12 + month(ordered_at) - 1)::INT AS order_month
FROM raw_supply_chain WHERE late_delivery_risk IN (0, 1)
"""


def _category_sql(name: str) -> str:
    return f"coalesce({name}::VARCHAR, 'None')"


CANDIDATE_FEATURES_SQL = f"""
SELECT order_item_id, late_delivery_risk, {", ".join(f"{_category_sql(name)} AS {name}" for name in _CATEGORICAL_FEATURES)},
    {", ".join(_NUMERIC_FEATURES)}
FROM ({_ITEMS_SQL})
"""

_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, '{"categorical" if name in _CATEGORICAL_FEATURES else "numeric"}' AS kind,
        count(*) - count({name}) AS null_count,
        count(DISTINCT {_category_sql(name) if name in _CATEGORICAL_FEATURES else name}) AS distinct_count FROM items"""
    for name in _CATEGORICAL_FEATURES + _NUMERIC_FEATURES
)
FEATURE_PROFILE_SQL = f"""
WITH items AS ({_ITEMS_SQL})
SELECT *, distinct_count > 1 AND (kind = 'categorical' OR null_count = 0) AS kept FROM ({_PROFILES_SQL})
"""

CLASS_BALANCE_SQL = f"""
WITH items AS ({_ITEMS_SQL})
SELECT late_delivery_risk AS label, count(*) AS item_count, count(*) / (SELECT count(*) FROM items) AS item_share,
    if(label = 0, 1, (SELECT count(*) FROM items WHERE late_delivery_risk = 0) / count(*)) AS class_weight
FROM items GROUP BY 1
"""

_ENCODED_CATEGORY_EXPRS = (
    f"(dense_rank() OVER (ORDER BY {_category_sql(name)}) - 1)::INT AS {name}_encoded"
    for name in _MODEL_CATEGORICAL_FEATURES
)
ENCODED_ITEMS_SQL = f"""
SELECT order_item_id, late_delivery_risk, {", ".join(_ENCODED_CATEGORY_EXPRS)}, {", ".join(_MODEL_NUMERIC_FEATURES)} FROM ({_ITEMS_SQL})
"""

TIME_SPLIT_SQL = f"""
WITH items AS ({_ITEMS_SQL}),
orders AS (
    SELECT order_id, min(ordered_at) AS order_time, rank() OVER (ORDER BY min(ordered_at)) - 1 AS earlier_orders,
        count(*) OVER () AS all_orders
    FROM items WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY order_id
)
SELECT order_item_id, order_id, order_time,
    CASE WHEN order_time IS NULL THEN 'unassigned' WHEN 10 * earlier_orders < 6 * all_orders THEN 'train'
        WHEN 10 * earlier_orders < 8 * all_orders THEN 'validation' ELSE 'test' END AS split
FROM items LEFT JOIN orders USING (order_id)
"""


def _tree_traversal_sql(input_sql: str, keys: str) -> str:
    """Build SQL that traverses every tree per ``input_sql`` row, returning ``keys``, ``tree_no`` and ``leaf_value``."""
    left_branch_cases = " ".join(
        [
            f"WHEN '{name}' THEN list_contains(left_values, {name})"
            for name in _MODEL_CATEGORICAL_FEATURES
        ]
        + [f"WHEN '{name}' THEN {name} < threshold" for name in _MODEL_NUMERIC_FEATURES]
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({input_sql}),
    walk AS (
        SELECT {keys}, unnest((SELECT list(DISTINCT tree_no) FROM model_nodes)) AS tree_no, 1 AS node_no FROM inputs
        UNION ALL
        SELECT {keys}, tree_no, 2 * node_no + if(coalesce(CASE feature {left_branch_cases} END, missing_left), 0, 1)
        FROM walk JOIN inputs USING ({keys}) JOIN model_nodes USING (tree_no, node_no) WHERE feature != 'leaf'
    )
    SELECT {keys}, tree_no, leaf_value FROM walk JOIN model_nodes USING (tree_no, node_no) WHERE feature = 'leaf'
    """


DAILY_SCORES_SQL = f"""
SELECT order_item_id, snapshot_date, 1 / (1 + exp(-sum(leaf_value))) AS score,
    snapshot_date + INTERVAL 6 HOUR AS scored_at, 'stored' AS model_version
FROM ({_tree_traversal_sql("SELECT DISTINCT * FROM open_orders", "order_item_id, snapshot_date")}) GROUP BY 1, 2
"""

LOSS_BY_TREE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best
FROM (
    SELECT tree_no, count(*) AS item_count, avg(-ln(if(late_delivery_risk = 1, p, 1 - p))) AS log_loss,
        avg(p) AS mean_probability
    FROM (
        SELECT *, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY order_item_id ORDER BY tree_no))) AS p
        FROM ({_tree_traversal_sql(_ITEMS_SQL, "order_item_id, late_delivery_risk")})
    ) GROUP BY tree_no
)
"""
