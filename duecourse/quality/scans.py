"""Share one scan across several models, for jobs that only compute counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duecourse.models.catalog import DerivedModels
from duecourse.models.reports import build_order_report_totals
from duecourse.sources.tables import Tables

# Maps staging models to the marts that preserve their rows one-to-one, including the checked columns.
DOWNSTREAM_MODELS = {
    "stg_orders": "fct_orders",
    "stg_customers": "dim_customers",
    "stg_products": "dim_products",
}

# Predicates that select each order report's rows from the output of ``build_order_report_totals``.
REPORT_FILTERS = {
    "rpt_delivery_kpis": "NOT by_payment_type",
    "rpt_revenue_analysis": "by_payment_type",
    "rpt_risk_prediction": "by_payment_type",
}


@dataclass(frozen=True)
class Scan:
    """A DataFrame covering one or more ``models``, each mapped to the SQL predicate that selects its rows."""

    rows: DataFrame
    models: Mapping[str, str]


def plan_scans(models: Tables, columns: Mapping[str, Iterable[str]]) -> list[Scan]:
    """Plan the fewest scans that cover the requested ``columns`` of each model.

    Derived models share scans to avoid recomputation from the raw tables. Published models are always read
    directly, since they may have been built from different loads.
    """
    if not isinstance(models, DerivedModels):
        return [Scan(models[name], {name: "true"}) for name in columns]
    scans, remaining = [], list(columns)
    if len(reports := [name for name in remaining if name in REPORT_FILTERS]) > 1:
        totals_df = build_order_report_totals(models["fct_orders"])
        if covered_reports := [
            name for name in reports if set(columns[name]) <= set(totals_df.columns)
        ]:
            scans.append(
                Scan(
                    totals_df, {name: REPORT_FILTERS[name] for name in covered_reports}
                )
            )
            remaining = [name for name in remaining if name not in covered_reports]
    filters_by_source = defaultdict(dict)
    for name in remaining:
        mart = DOWNSTREAM_MODELS.get(name)
        can_share_scan = mart in remaining and set(columns[name]) <= set(
            models[mart].columns
        )
        filters_by_source[mart if can_share_scan else name][name] = "true"
    return [
        *scans,
        *(
            Scan(models[source], filters)
            for source, filters in filters_by_source.items()
        ),
    ]
