"""Dashboard extract job that refreshes one table per panel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from duecourse.dashboard import panels
from duecourse.dashboard.facets import Facets, get_facet_choices
from duecourse.operators.rows import union_all
from duecourse.sources.tables import Tables
from duecourse.storage.warehouse import Warehouse

# The measure that each chart plots against the first column of its panel.
PRIMARY_MEASURES = {
    "late_by_market": "late_items_per_order_pct",
    "volume_by_mode": "total_orders",
    "monthly_trend": "late_items_per_order_pct",
    "top_risky_regions": "late_items_per_order_pct",
    "sales_profit_by_market": "total_sales",
    "sales_by_department": "total_sales",
    "discount_impact": "avg_discount_rate",
    "payment_performance": "total_sales",
    "risk_by_segment": "late_items_per_order_pct",
    "benefit_at_risk_by_department": "benefit_at_risk",
    "visits_by_hour": "total_visits",
    "visits_by_time_of_day": "total_visits",
    "top_products_traffic": "total_visits",
}


def publish_panels(
    models: Tables, facets: Facets, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite every panel table. Web panels, global KPIs and filter choices ignore ``facets``.

    Panels are built from the four reports. Only the exact distinct counts and item-level averages shown alongside
    the report metrics read the fact table and the page views.
    """
    all_deliveries = models["rpt_delivery_kpis"]
    all_items = models["fct_orders"]
    traffic = models["rpt_web_traffic"]
    visits = models["stg_web_traffic"]
    delivery = facets.narrow(all_deliveries)
    revenue = facets.narrow(models["rpt_revenue_analysis"])
    risk = facets.narrow(models["rpt_risk_prediction"])
    builders: dict[str, Callable[[], DataFrame]] = {
        "global_kpis": lambda: panels.compute_global_kpis(
            all_deliveries, all_items, traffic
        ),
        "visits_by_hour": lambda: panels.visits_by_hour(traffic, visits),
        "visits_by_time_of_day": lambda: panels.visits_by_time_of_day(traffic),
        "top_products_traffic": lambda: panels.top_products_traffic(traffic, visits),
        "facet_values": lambda: get_facet_choices(all_deliveries),
        "late_by_market": lambda: panels.late_by_market(delivery),
        "volume_by_mode": lambda: panels.volume_by_mode(delivery),
        "monthly_trend": lambda: panels.monthly_trend(delivery),
        "top_risky_regions": lambda: panels.top_risky_regions(delivery),
        "sales_profit_by_market": lambda: panels.sales_profit_by_market(revenue),
        "sales_by_department": lambda: panels.sales_by_department(revenue),
        "discount_impact": lambda: panels.discount_impact(
            revenue, facets.narrow(all_items)
        ),
        "payment_performance": lambda: panels.payment_performance(revenue),
        "risk_heatmap": lambda: panels.risk_heatmap(risk),
        "risk_by_segment": lambda: panels.risk_by_segment(risk),
        "benefit_at_risk_by_department": lambda: panels.benefit_at_risk_by_department(
            risk
        ),
    }
    return warehouse.publish_all(builders)


def build_chart_points(panel_tables: Tables) -> DataFrame:
    """Union all chart data into one long-format table of ``panel``, ``label`` and ``value``."""

    def select_points(name: str, measure: str) -> DataFrame:
        key = panel_tables[name].columns[0]
        label_expr = (
            "date_format(date(order_month), 'yyyy-MM')"
            if key == "order_month"
            else f"string({key})"
        )
        return panel_tables[name].selectExpr(
            f"'{name}' AS panel",
            f"{label_expr} AS label",
            f"double({measure}) AS value",
        )

    return union_all(
        select_points(name, measure) for name, measure in PRIMARY_MEASURES.items()
    )
