"""DuckDB reference SQL that builds the models from the raw tables, used in tests to validate the Spark jobs."""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses the string ``column`` as a timestamp, returning null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d')"
    )
    return f"if({matches_format}, try_strptime({column}, '%m/%d/%Y %H:%M'), NULL)"


def _rounded_percent_sql(numerator: str) -> str:
    return f"(sign({numerator}) * floor(abs({numerator}) * 10000 / count(*) + 0.5) / 100)::DOUBLE"


_ITEM_DETAIL_COLUMNS = """late_delivery_risk, delivery_status, shipping_mode, days_for_shipping_real,
    days_for_shipment_scheduled"""
_AMOUNT_COLUMNS = """order_status, order_item_quantity, sales, order_item_total, order_profit_per_order, benefit_per_order,
    sales_per_customer, order_item_discount, order_item_discount_rate, order_item_product_price,
    order_item_profit_ratio"""
_DESTINATION_COLUMNS = "market, order_region, order_country, order_state, order_city"
_VOLUME_MEASURES = (
    "count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items"
)
_VALUE_MEASURES = "sum(sales) AS total_sales, sum(benefit_per_order) AS total_benefit"
_LATE_COUNT = "count(*) FILTER (late_delivery_risk = 1)"
_DELIVERY_MEASURES = f"""{_LATE_COUNT} AS total_late_deliveries,
    count(*) FILTER (late_delivery_risk IS DISTINCT FROM 1) AS total_ontime_deliveries"""
_LATE_RISK_MEASURES = f"""sum(late_delivery_risk)::BIGINT AS total_late, total_order_items - total_late AS total_not_late,
    {_rounded_percent_sql("total_late")} AS late_delivery_rate_pct"""
_DELIVERY_PERFORMANCE_MEASURES = """count(*) FILTER (delivery_performance = 'Late') AS count_late,
    count(*) FILTER (delivery_performance = 'On Time') AS count_on_time,
    count(*) FILTER (delivery_performance = 'Early') AS count_early"""

STAGED_ORDERS_SQL = f"""
SELECT order_item_id, order_id, order_customer_id AS customer_id,
    {parse_timestamp_sql("order_date")} AS order_date, {parse_timestamp_sql("shipping_date")} AS shipping_date,
    {_ITEM_DETAIL_COLUMNS}, days_for_shipping_real - days_for_shipment_scheduled AS days_late, type AS payment_type,
    {_AMOUNT_COLUMNS}, product_card_id, product_category_id, order_item_cardprod_id, {_DESTINATION_COLUMNS},
    customer_city, customer_state, customer_country, customer_segment, department_id, department_name
FROM raw_supply_chain
"""

STAGED_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_fname AS customer_first_name, customer_lname AS customer_last_name,
    COLUMNS('^customer_(segment|city|state|country|zipcode)$')
FROM raw_supply_chain
"""

STAGED_PRODUCTS_SQL = (
    "SELECT DISTINCT COLUMNS('^(product|category|department)_') FROM raw_supply_chain"
)

STAGED_VISITS_SQL = f"""
SELECT ip_address, url, {parse_timestamp_sql("date_timestamp")} AS visit_timestamp, month AS visit_month, hour AS visit_hour,
    product AS product_name, category AS category_name, department AS department_name
FROM raw_web_traffic
"""

ORDER_FACT_SQL = f"""
SELECT order_item_id, order_id, customer_id, product_card_id, order_date, shipping_date,
    make_date(year(order_date), month(order_date), 1)::TIMESTAMP AS order_month,
    make_date(year(order_date), 1, 1)::TIMESTAMP AS order_year, (isodow(order_date) % 7)::INT AS order_day_of_week,
    {_ITEM_DETAIL_COLUMNS}, days_late,
    CASE sign(days_late) WHEN -1 THEN 'Early' WHEN 0 THEN 'On Time' WHEN 1 THEN 'Late' END AS delivery_performance,
    payment_type, {_AMOUNT_COLUMNS},
    CASE sign(benefit_per_order) WHEN -1 THEN 'Loss' WHEN 0 THEN 'Break Even' ELSE 'Profit' END AS order_profitability,
    {_DESTINATION_COLUMNS}, customer_segment, customer_city, customer_state, customer_country, department_id, department_name
FROM ({STAGED_ORDERS_SQL})
"""

CUSTOMER_DIMENSION_SQL = f"""
SELECT *, if(total_sales >= 999.995, 'High Value', if(total_sales >= 499.995, 'Mid Value', 'Low Value'))
    AS customer_value_tier
FROM ({STAGED_CUSTOMERS_SQL}) LEFT JOIN (
    SELECT customer_id, {_VOLUME_MEASURES}, {_VALUE_MEASURES}, avg(order_item_profit_ratio) AS avg_profit_ratio, {_DELIVERY_MEASURES},
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        {_rounded_percent_sql(_LATE_COUNT)} AS late_delivery_pct
    FROM ({ORDER_FACT_SQL}) GROUP BY customer_id
) USING (customer_id)
"""

PRODUCT_DIMENSION_SQL = f"""
SELECT *, if(product_price >= 500, 'Premium', if(product_price >= 100, 'Mid Range', 'Budget')) AS product_price_tier
FROM ({STAGED_PRODUCTS_SQL}) LEFT JOIN (
    SELECT product_card_id, count(*) AS total_orders, sum(sales) AS total_sales,
        sum(order_item_quantity)::BIGINT AS total_units_sold, avg(order_item_discount_rate) AS avg_discount_rate,
        avg(order_item_profit_ratio) AS avg_profit_ratio, {_DELIVERY_MEASURES},
        {_rounded_percent_sql(_LATE_COUNT)} AS late_delivery_pct
    FROM raw_supply_chain GROUP BY product_card_id
) USING (product_card_id)
"""

GEOGRAPHY_DIMENSION_SQL = f"""
SELECT * FROM (SELECT DISTINCT {_DESTINATION_COLUMNS} FROM raw_supply_chain) LEFT JOIN (
    SELECT order_region, {_VOLUME_MEASURES}, {_VALUE_MEASURES}, {_DELIVERY_MEASURES}, avg(days_late) AS avg_days_late,
        {_rounded_percent_sql(_LATE_COUNT)} AS late_delivery_pct
    FROM ({ORDER_FACT_SQL}) GROUP BY order_region
) USING (order_region)
"""

DELIVERY_REPORT_SQL = f"""
SELECT order_month, order_year, shipping_mode, market, order_region, customer_segment, department_name,
    {_VOLUME_MEASURES}, {_LATE_RISK_MEASURES}, avg(days_for_shipping_real) AS avg_actual_shipping_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_shipping_days, avg(days_late) AS avg_days_late,
    {_VALUE_MEASURES}, avg(order_item_profit_ratio) AS avg_profit_ratio, {_DELIVERY_PERFORMANCE_MEASURES}
FROM ({ORDER_FACT_SQL}) GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

REVENUE_REPORT_SQL = f"""
SELECT order_month, order_year, market, order_region, customer_segment, department_name, shipping_mode, payment_type,
    {_VOLUME_MEASURES}, sum(sales) AS total_sales, avg(sales) AS avg_sales_per_item,
    sum(order_item_total) AS total_order_value, sum(benefit_per_order) AS total_benefit,
    sum(order_profit_per_order) AS total_profit, avg(order_item_profit_ratio) AS avg_profit_ratio,
    sum(order_item_discount) AS total_discount_given, avg(order_item_discount_rate) AS avg_discount_rate,
    count(*) FILTER (benefit_per_order < 0) AS total_loss_orders,
    count(*) FILTER (benefit_per_order > 0 OR benefit_per_order IS NULL) AS total_profit_orders,
    sum(order_item_quantity)::BIGINT AS total_units_sold, avg(order_item_quantity) AS avg_units_per_order,
    sum(if(late_delivery_risk = 1, sales, 0)) AS sales_at_risk,
    sum(if(late_delivery_risk = 0, sales, 0)) AS sales_on_time
FROM ({ORDER_FACT_SQL}) GROUP BY ALL
"""

RISK_REPORT_SQL = f"""
SELECT order_month, order_year, shipping_mode, market, order_region, customer_segment, department_name, payment_type,
    {_VOLUME_MEASURES}, {_LATE_RISK_MEASURES}, avg(days_for_shipping_real) AS avg_actual_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days, avg(days_late) AS avg_days_late, {_DELIVERY_PERFORMANCE_MEASURES},
    sum(if(late_delivery_risk = 1, benefit_per_order, 0)) AS benefit_at_risk,
    avg(order_item_discount_rate) AS avg_discount_rate, avg(order_item_profit_ratio) AS avg_profit_ratio
FROM ({ORDER_FACT_SQL}) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

TRAFFIC_REPORT_SQL = f"""
SELECT visit_month, visit_hour, department_name, category_name, product_name,
    count(*) AS total_visits, count(DISTINCT ip_address) AS unique_visitors,
    CASE WHEN visit_hour < 0 THEN NULL WHEN visit_hour < 6 THEN 'Late Night' WHEN visit_hour < 12 THEN 'Morning'
        WHEN visit_hour < 18 THEN 'Afternoon' WHEN visit_hour < 24 THEN 'Evening' END AS time_of_day
FROM ({STAGED_VISITS_SQL}) GROUP BY ALL
"""

MODEL_SQL = {
    "stg_orders": STAGED_ORDERS_SQL,
    "stg_customers": STAGED_CUSTOMERS_SQL,
    "stg_products": STAGED_PRODUCTS_SQL,
    "stg_web_traffic": STAGED_VISITS_SQL,
    "fct_orders": ORDER_FACT_SQL,
    "dim_customers": CUSTOMER_DIMENSION_SQL,
    "dim_products": PRODUCT_DIMENSION_SQL,
    "dim_geography": GEOGRAPHY_DIMENSION_SQL,
    "rpt_delivery_kpis": DELIVERY_REPORT_SQL,
    "rpt_revenue_analysis": REVENUE_REPORT_SQL,
    "rpt_risk_prediction": RISK_REPORT_SQL,
    "rpt_web_traffic": TRAFFIC_REPORT_SQL,
}


def with_model_ctes(query: str) -> str:
    """Prepend a CTE for each model referenced in ``query``."""
    ctes = ", ".join(
        f"{name} AS ({sql})" for name, sql in MODEL_SQL.items() if name in query
    )
    return f"WITH {ctes} FROM ({query})"
