"""DuckDB reference queries for the load, build and update jobs. Tests compare the Spark output against these."""

from duecourse.models.sql import MODEL_SQL, with_model_ctes, parse_timestamp_sql
from duecourse.quality.sql import CHECK_RESULTS_SQL
from duecourse.sources.feeds import FEEDS, ORDERS, VISITS
from duecourse.sources.sql import build_raw_table_sql, build_parsed_records_sql

LOADED_ORDERS_SQL = build_raw_table_sql(ORDERS, "2026-02-04")
LOADED_VISITS_SQL = build_raw_table_sql(VISITS, "2026-02-04")

LOADS_BY_RUN_DATE_SQL = " UNION ALL ".join(f"""
    SELECT run_no, '{feed.table}' AS table_name, run_date, folder_used,
        run_date IS NOT NULL AND folder_used = 'data' AS fell_back, count(sound) AS records_read,
        count(*) FILTER (NOT sound) AS records_broken, count(*) FILTER (sound) AS table_rows
    FROM (
        SELECT *, coalesce((SELECT max(folder) FROM {feed.archive} WHERE folder = 'data/' || run_date), 'data')
            AS folder_used
        FROM (VALUES (1, DATE '2026-02-01'), (2, DATE '2026-02-03'), (3, NULL)) AS runs (run_no, run_date)
    ) LEFT JOIN ({build_parsed_records_sql(feed)}) ON folder = folder_used
    GROUP BY ALL
    """ for feed in FEEDS)

_MODEL_COLUMN_COUNTS = dict(
    zip(MODEL_SQL, (37, 8, 9, 8, 40, 19, 18, 13, 21, 24, 22, 8), strict=True)
)

MODEL_SIZES_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, if('{model}' LIKE 'stg%', 'view', 'table') AS materialized,
        count(*) AS row_count, {column_count} AS column_count FROM {model}"""
        for model, column_count in _MODEL_COLUMN_COUNTS.items()
    )
)


def _sizes_after_build_sql(run_date: str) -> str:
    return f"""(
    WITH raw_supply_chain AS MATERIALIZED ({build_raw_table_sql(ORDERS, run_date)}),
    raw_web_traffic AS MATERIALIZED ({build_raw_table_sql(VISITS, run_date)})
    SELECT model AS table_name, materialized, row_count, column_count FROM ({MODEL_SIZES_SQL})
    UNION ALL SELECT 'raw_supply_chain', 'table', count(*), 47 FROM raw_supply_chain
    UNION ALL SELECT 'raw_web_traffic', 'table', count(*), 8 FROM raw_web_traffic
    )"""


DATABASE_CONTENTS_SQL = f"""
SELECT read_no, built.* FROM {_sizes_after_build_sql("2026-02-01")} AS built, (VALUES (1), (2)) AS reads (read_no)
WHERE read_no = 1 OR table_name[:3] NOT IN ('raw', 'stg')
UNION ALL
SELECT 2, * FROM {_sizes_after_build_sql("2026-02-02")} WHERE table_name[:3] IN ('raw', 'stg')
"""


def _after_refresh_sql(run_date: str, query: str) -> str:
    """Wrap ``query`` with CTEs for the raw tables on ``run_date`` and each model's build status (``outcomes``)."""
    return f"""
    WITH raw_supply_chain AS MATERIALIZED ({build_raw_table_sql(ORDERS, run_date)}),
    raw_web_traffic AS MATERIALIZED ({build_raw_table_sql(VISITS, run_date)}),
    checked AS (
        SELECT model, count(*) AS checks, count(*) FILTER (NOT passed) AS failed,
            string_agg(name, ',' ORDER BY name) FILTER (NOT passed) AS names
        FROM (SELECT *, column_name || ':' || check_type AS name FROM ({CHECK_RESULTS_SQL})) GROUP BY model
    ),
    outcomes AS (
        SELECT *, CASE WHEN list_has_any(upstream, (SELECT list(model) FROM checked WHERE failed > 0)) THEN 'skipped'
            WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status
        FROM (
            SELECT *, CASE WHEN model LIKE 'stg%' THEN [] WHEN model = 'rpt_web_traffic' THEN ['stg_web_traffic']
                WHEN model = 'fct_orders' THEN ['stg_orders']
                ELSE ['stg_orders', 'fct_orders', 'stg' || model[4:]] END AS upstream
            FROM checked JOIN ({MODEL_SIZES_SQL}) USING (model)
        )
    )
    FROM ({query})
    """


GATED_BUILD_SQL = _after_refresh_sql(
    "2026-02-04",
    """
    SELECT model, status, if(status = 'skipped', NULL, row_count) AS row_count,
        if(status = 'skipped', NULL, coalesce(names, '')) AS failed_checks
    FROM outcomes
    """,
)

REFRESH_SUMMARY_SQL = _after_refresh_sql(
    "2026-02-02",
    """
    SELECT *, (SELECT bool_and(status = 'passed') FROM outcomes) AND EXISTS (FROM raw_supply_chain) AS run_ok
    FROM (
        SELECT model AS table_name,
            CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'rpt' THEN 'reporting' ELSE 'marts' END AS layer, status,
            if(status = 'skipped', NULL, row_count) AS row_count, if(status = 'skipped', 0, checks)::INT AS checks_run,
            if(status = 'skipped', 0, failed)::INT AS checks_failed
        FROM outcomes
        UNION ALL SELECT 'raw_supply_chain', 'raw', 'loaded', count(*), 0, 0 FROM raw_supply_chain
        UNION ALL SELECT 'raw_web_traffic', 'raw', 'loaded', count(*), 0, 0 FROM raw_web_traffic
    )
    """,
)

_VALID_ORDERS_CTES = f"""
parsed AS MATERIALIZED ({build_parsed_records_sql(ORDERS)}),
records AS (SELECT *, date_trunc('month', {parse_timestamp_sql("order_date")})::TIMESTAMP AS order_month FROM parsed WHERE sound)
"""

# Assumes the drop passes its data quality checks.
FACT_REPORT_RECONCILIATION_SQL = f"""
WITH {_VALID_ORDERS_CTES}
SELECT order_month, market, count(*) AS fact_items, count(*) AS report_items,
    coalesce(sum(late_delivery_risk), 0)::BIGINT AS total_late, coalesce(sum(sales), 0) AS total_sales
FROM records WHERE folder = 'data/2026-02-02' GROUP BY ALL
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {_VALID_ORDERS_CTES},
items AS (
    SELECT *, row({", ".join(ORDERS.schema.names)}) AS content FROM records WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, order_item_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT order_item_id,
    CASE WHEN earlier.folder IS NULL THEN 'inserted' WHEN later.folder IS NULL THEN 'deleted'
        WHEN earlier.content IS DISTINCT FROM later.content THEN 'updated' ELSE 'unchanged' END AS change,
    later.order_status, later.delivery_status, later.late_delivery_risk, later.sales
FROM (FROM items WHERE folder = 'data/2026-02-01') AS earlier
FULL JOIN (FROM items WHERE folder = 'data/2026-02-02') AS later USING (order_item_id)
"""

_REPORT_GRAIN = "order_month, shipping_mode, market, order_region, customer_segment, department_name"

RESTATED_REPORT_SQL = f"""
WITH {_VALID_ORDERS_CTES},
differences AS (
    SELECT order_month FROM records
    GROUP BY {_REPORT_GRAIN}, order_id, late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled, sales,
        benefit_per_order, order_item_profit_ratio
    HAVING count(*) FILTER (folder = 'data/2026-02-01') != count(*) FILTER (folder = 'data/2026-02-02')
)
SELECT *, EXISTS (FROM differences d WHERE d.order_month IS NOT DISTINCT FROM report.order_month) AS restated
FROM (
    SELECT {_REPORT_GRAIN}, count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
        sum(late_delivery_risk)::BIGINT AS total_late, sum(sales) AS total_sales
    FROM records WHERE folder = 'data/2026-02-02' GROUP BY ALL
) AS report
"""
