"""DuckDB reference queries for the dashboard. Tests compare the Spark job outputs against these."""

from duecourse.models.sql import with_model_ctes, parse_timestamp_sql

_FACETS_NOT_NULL = (
    "market IS NOT NULL AND shipping_mode IS NOT NULL AND department_name IS NOT NULL"
)
_ORDERS = "coalesce(sum(total_orders), 0)::BIGINT AS total_orders"
_LATENESS = f"""{_ORDERS}, coalesce(sum(total_order_items), 0)::BIGINT AS total_order_items,
    coalesce(sum(total_late), 0)::BIGINT AS total_late,
    100 * coalesce(sum(total_late), 0) / nullif(sum(total_orders), 0) AS late_items_per_order_pct,
    100 * coalesce(sum(total_late), 0) / nullif(sum(total_order_items), 0) AS late_item_rate_pct"""


def _sum_sql(column: str) -> str:
    return f"coalesce(sum({column}), 0) AS {column}"


def _panel_sql(report: str, key: str, *aggregates: str) -> str:
    return f"SELECT {key}, {', '.join(aggregates)} FROM {report} WHERE {_FACETS_NOT_NULL} AND {key} IS NOT NULL GROUP BY 1"


def _rank_sql(panel_query: str, key: str, rank_col: str, order_by: str) -> str:
    rank_expr = f"(row_number() OVER (ORDER BY {order_by} DESC NULLS LAST, {key}))::INT"
    return f"SELECT {key}, {rank_expr} AS {rank_col}, * EXCLUDE ({key}) FROM ({panel_query})"


def _visitors_sql(key: str) -> str:
    return f"""
    SELECT {key}, sum(total_visits)::BIGINT AS total_visits, sum(unique_visitors)::BIGINT AS summed_unique_visitors,
        (SELECT count(DISTINCT ip_address) FROM stg_web_traffic v WHERE v.{key} = r.{key}) AS distinct_visitors
    FROM rpt_web_traffic r WHERE {key} IS NOT NULL GROUP BY 1
    """


GLOBAL_KPIS_SQL = with_model_ctes(f"""
SELECT {_LATENESS}, (SELECT count(DISTINCT order_id) FROM raw_supply_chain) AS distinct_orders,
    (SELECT coalesce(sum(sales), 0) FROM raw_supply_chain) AS total_revenue,
    (SELECT count(*) FROM raw_web_traffic) AS web_visits
FROM rpt_delivery_kpis
""")

FACET_CHOICES_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{facet}' AS facet, {facet} AS value, (dense_rank() OVER (ORDER BY {facet}))::INT AS position
    FROM raw_supply_chain WHERE {facet} IS NOT NULL"""
    for facet in ("market", "shipping_mode", "department_name")
)

OUTDOOR_EXPORTS_SQL = with_model_ctes("""
SELECT order_month, shipping_mode, market, order_region, customer_segment, department_name,
    total_orders, total_order_items, total_late, total_sales
FROM rpt_delivery_kpis
WHERE market IN ('Europe', 'LATAM') AND shipping_mode IN ('First Class', 'Standard Class')
    AND department_name IN ('Cycling', 'Home Gym', 'Maps, Guides', 'Trail Gear')
""")

LATE_BY_MARKET_SQL = with_model_ctes(
    _panel_sql("rpt_delivery_kpis", "market", _LATENESS)
)

VOLUME_BY_MODE_SQL = with_model_ctes(f"""
SELECT *, 100 * total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share_pct
FROM ({_panel_sql("rpt_delivery_kpis", "shipping_mode", _LATENESS)})
""")

MONTHLY_TREND_SQL = with_model_ctes(
    _panel_sql("rpt_delivery_kpis", "order_month", _LATENESS, _sum_sql("total_sales"))
)

_REGIONS = _panel_sql(
    "rpt_delivery_kpis", "order_region", _LATENESS, _sum_sql("total_benefit")
)
TOP_RISKY_REGIONS_SQL = with_model_ctes(
    _rank_sql(_REGIONS, "order_region", "risk_rank", "late_items_per_order_pct")
    + " QUALIFY risk_rank <= 15"
)

_MARKETS = _panel_sql(
    "rpt_revenue_analysis", "market", _sum_sql("total_sales"), _sum_sql("total_profit")
)
SALES_PROFIT_BY_MARKET_SQL = with_model_ctes(
    _rank_sql(_MARKETS, "market", "sales_rank", "round(total_sales, 2)")
)

_DEPARTMENTS = _panel_sql(
    "rpt_revenue_analysis", "department_name", _sum_sql("total_sales"), _ORDERS
)
SALES_BY_DEPARTMENT_SQL = with_model_ctes(
    _rank_sql(_DEPARTMENTS, "department_name", "sales_rank", "round(total_sales, 2)")
)

PAYMENT_PERFORMANCE_SQL = with_model_ctes(
    _panel_sql(
        "rpt_revenue_analysis",
        "payment_type",
        _sum_sql("total_sales"),
        _ORDERS,
        _sum_sql("total_profit"),
    )
)

DISCOUNT_IMPACT_SQL = with_model_ctes(f"""
FROM (
    SELECT market, avg(avg_discount_rate) AS avg_discount_rate, avg(avg_profit_ratio) AS avg_profit_ratio
    FROM rpt_revenue_analysis WHERE {_FACETS_NOT_NULL} GROUP BY market
) JOIN (
    SELECT market, avg(order_item_discount_rate) AS item_avg_discount_rate,
        avg(order_item_profit_ratio) AS item_avg_profit_ratio, coalesce(sum(sales), 0) AS total_sales
    FROM raw_supply_chain WHERE {_FACETS_NOT_NULL} GROUP BY market
) USING (market)
""")

_HEATMAP_CELLS = (
    f"""coalesce(100 * sum(total_late) FILTER (market = '{market}')
        / nullif(sum(total_orders) FILTER (market = '{market}'), 0), 0) AS {market.lower().replace(" ", "_")}"""
    for market in ("Africa", "Europe", "LATAM", "Pacific Asia", "USCA")
)
RISK_HEATMAP_SQL = with_model_ctes(
    _panel_sql("rpt_risk_prediction", "shipping_mode", *_HEATMAP_CELLS)
)

RISK_BY_SEGMENT_SQL = with_model_ctes(
    _panel_sql(
        "rpt_risk_prediction",
        "customer_segment",
        _LATENESS,
        _sum_sql("benefit_at_risk"),
    )
)

_DEPARTMENT_RISKS = _panel_sql(
    "rpt_risk_prediction", "department_name", _LATENESS, _sum_sql("benefit_at_risk")
)
BENEFIT_AT_RISK_BY_DEPARTMENT_SQL = with_model_ctes(
    _rank_sql(
        _DEPARTMENT_RISKS, "department_name", "risk_rank", "round(benefit_at_risk, 2)"
    )
)

VISITS_BY_HOUR_SQL = with_model_ctes(_visitors_sql("visit_hour"))

VISITS_BY_TIME_OF_DAY_SQL = with_model_ctes("""
SELECT *, 100 * total_visits / sum(total_visits) OVER () AS visit_share_pct FROM (
    SELECT time_of_day, sum(total_visits)::BIGINT AS total_visits
    FROM rpt_web_traffic WHERE time_of_day IS NOT NULL GROUP BY 1
)
""")

TOP_PRODUCTS_TRAFFIC_SQL = with_model_ctes(
    _rank_sql(
        _visitors_sql("product_name"), "product_name", "traffic_rank", "total_visits"
    )
    + " QUALIFY traffic_rank <= 20"
)

_LATE_RATE = "late_items_per_order_pct"
CHART_POINTS_SQL = " UNION ALL ".join(
    f"SELECT '{panel}' AS panel, {label}::VARCHAR AS label, {value}::DOUBLE AS value FROM ({sql})"
    for panel, label, value, sql in (
        ("late_by_market", "market", _LATE_RATE, LATE_BY_MARKET_SQL),
        (
            "monthly_trend",
            "strftime(order_month, '%Y-%m')",
            _LATE_RATE,
            MONTHLY_TREND_SQL,
        ),
        ("top_risky_regions", "order_region", _LATE_RATE, TOP_RISKY_REGIONS_SQL),
        ("risk_by_segment", "customer_segment", _LATE_RATE, RISK_BY_SEGMENT_SQL),
        ("volume_by_mode", "shipping_mode", "total_orders", VOLUME_BY_MODE_SQL),
        ("sales_profit_by_market", "market", "total_sales", SALES_PROFIT_BY_MARKET_SQL),
        (
            "sales_by_department",
            "department_name",
            "total_sales",
            SALES_BY_DEPARTMENT_SQL,
        ),
        ("payment_performance", "payment_type", "total_sales", PAYMENT_PERFORMANCE_SQL),
        ("discount_impact", "market", "avg_discount_rate", DISCOUNT_IMPACT_SQL),
        (
            "benefit_at_risk_by_department",
            "department_name",
            "benefit_at_risk",
            BENEFIT_AT_RISK_BY_DEPARTMENT_SQL,
        ),
        ("visits_by_hour", "visit_hour", "total_visits", VISITS_BY_HOUR_SQL),
        (
            "visits_by_time_of_day",
            "time_of_day",
            "total_visits",
            VISITS_BY_TIME_OF_DAY_SQL,
        ),
        (
            "top_products_traffic",
            "product_name",
            "total_visits",
            TOP_PRODUCTS_TRAFFIC_SQL,
        ),
    )
)

DELIVERY_ROLLUP_SQL = """
SELECT (3 - grouping(market) - grouping(order_region) - grouping(order_country))::INT AS level,
    market, order_region, order_country, count(DISTINCT order_id) AS distinct_orders, count(*) AS total_order_items,
    count(*) FILTER (late_delivery_risk = 1) AS late_items, 100 * late_items / total_order_items AS late_item_rate_pct,
    sum(sales) AS total_sales, avg(days_for_shipping_real - days_for_shipment_scheduled) AS avg_days_late
FROM raw_supply_chain GROUP BY ROLLUP (market, order_region, order_country) HAVING count(*) > 0
"""

PRODUCT_TRAFFIC_AND_SALES_SQL = f"""
SELECT *, 100 * total_order_items / nullif(total_visits, 0) AS items_per_100_visits
FROM (
    SELECT lower(trim(name, ' ')) AS product_key, date_trunc('month', {parse_timestamp_sql("date_text")})::DATE AS month_start,
        count(*) FILTER (is_view) AS total_visits, count(DISTINCT ip_address) AS unique_visitors,
        count(*) FILTER (NOT is_view) AS total_order_items, count(*) FILTER (late_delivery_risk = 1) AS late_items,
        coalesce(sum(sales), 0) AS total_sales
    FROM (
        SELECT true AS is_view, product AS name, date_timestamp AS date_text, ip_address FROM raw_web_traffic
        UNION ALL BY NAME
        SELECT false AS is_view, product_name AS name, order_date AS date_text, late_delivery_risk, sales
        FROM raw_supply_chain
    )
    WHERE product_key IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
)
QUALIFY sum(total_visits) OVER (PARTITION BY month_start) > 0
"""

# The exact counts that the sketches estimate.
EXACT_VISITORS_SQL = """
SELECT ['month_department', 'month', 'department', 'all'][grouping(month, department) + 1] AS grain,
    month, department, count(*) AS total_visits, count(DISTINCT ip_address) AS visitors
FROM raw_web_traffic GROUP BY CUBE (month, department)
"""

EXACT_ORDER_COUNTS_SQL = """
SELECT market, shipping_mode, department_name, count(*) AS total_order_items, count(DISTINCT order_id) AS orders
FROM raw_supply_chain WHERE market || shipping_mode || department_name IS NOT NULL
GROUP BY CUBE (market, shipping_mode, department_name)
"""
