"""DuckDB batch queries for the final output of each streaming job, used as reference results in tests."""

from duecourse.ml.sql import DAILY_SCORES_SQL
from duecourse.models.sql import parse_timestamp_sql
from duecourse.sources.feeds import ORDERS
from duecourse.sources.sql import build_parsed_records_sql

LATEST_ORDER_ITEMS_SQL = f"""
WITH records AS MATERIALIZED ({build_parsed_records_sql(ORDERS)})
SELECT order_item_id, folder, min(folder) OVER (PARTITION BY order_item_id) AS first_folder,
    order_status, delivery_status, late_delivery_risk, order_city, sales
FROM records WHERE sound AND folder != 'data' AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY folder DESC, file_name DESC, line_no DESC) = 1
"""

HOURLY_VISITS_SQL = f"""
SELECT date_trunc('hour', {parse_timestamp_sql("date_timestamp")}) AS window_start, department AS department_name,
    count(*) AS total_visits, count(DISTINCT ip_address) AS unique_visitors
FROM raw_web_traffic WHERE window_start IS NOT NULL GROUP BY ALL
"""

DAILY_DELIVERY_SQL = f"""
SELECT {parse_timestamp_sql("order_date")}::DATE AS order_day, shipping_mode, market, count(*) AS total_order_items,
    count(*) FILTER (late_delivery_risk = 1) AS late_items, 100 * late_items / total_order_items AS late_item_rate_pct,
    coalesce(sum(sales), 0) AS total_sales, coalesce(sum(sales) FILTER (late_delivery_risk = 1), 0) AS sales_at_risk
FROM (SELECT DISTINCT * FROM raw_supply_chain) WHERE order_day IS NOT NULL GROUP BY 1, 2, 3
"""

ITEM_RISK_SQL = f"""
SELECT order_item_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    last(score ORDER BY snapshot_date) AS current_score, max(score) AS peak_score
FROM ({DAILY_SCORES_SQL}) GROUP BY order_item_id
"""

MATCHED_SCORES_SQL = """
SELECT DISTINCT order_item_id, model_version, scored_at, reported_at, score, late_delivery_risk,
    (score > 0.5)::INT = late_delivery_risk AS is_correct
FROM risk_scores JOIN delivery_outcomes USING (order_item_id)
WHERE score BETWEEN 0 AND 1 AND late_delivery_risk IN (0, 1)
    AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOUR
"""
