"""Registry of models and their dependencies, with access to them as lazy DataFrames or published tables and views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecourse.models import marts, reports, staging
from duecourse.sources.tables import Sources, Tables
from duecourse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A named DataFrame transformation and its input tables, in argument order."""

    name: str
    layer: str
    transform: Callable[..., DataFrame]
    reads: tuple[str, ...]

    @property
    def is_view(self) -> bool:
        return self.layer == "staging"

    def over(self, tables: Tables) -> DataFrame:
        return self.transform(*(tables[name] for name in self.reads))


STAGING_MODELS = (
    Model("stg_orders", "staging", staging.ORDER_ITEMS, ("raw_supply_chain",)),
    Model("stg_customers", "staging", staging.CUSTOMERS, ("raw_supply_chain",)),
    Model("stg_products", "staging", staging.PRODUCTS, ("raw_supply_chain",)),
    Model("stg_web_traffic", "staging", staging.PAGE_VIEWS, ("raw_web_traffic",)),
)
FACT_MODEL = Model("fct_orders", "marts", marts.build_order_fact, ("stg_orders",))
DIMENSION_MODELS = (
    Model(
        "dim_customers",
        "marts",
        marts.build_customer_dimension,
        ("stg_customers", "fct_orders"),
    ),
    Model(
        "dim_products",
        "marts",
        marts.build_product_dimension,
        ("stg_products", "fct_orders"),
    ),
    Model("dim_geography", "marts", marts.build_geography_dimension, ("fct_orders",)),
)
REPORT_MODELS = (
    Model(
        "rpt_delivery_kpis", "reporting", reports.build_delivery_report, ("fct_orders",)
    ),
    Model(
        "rpt_revenue_analysis",
        "reporting",
        reports.build_revenue_report,
        ("fct_orders",),
    ),
    Model(
        "rpt_risk_prediction", "reporting", reports.build_risk_report, ("fct_orders",)
    ),
    Model(
        "rpt_web_traffic",
        "reporting",
        reports.build_traffic_report,
        ("stg_web_traffic",),
    ),
)

# Models within a step depend only on earlier steps, so they can be built in parallel.
BUILD_STEPS = (STAGING_MODELS, (FACT_MODEL,), DIMENSION_MODELS + REPORT_MODELS)
MODELS = {model.name: model for step in BUILD_STEPS for model in step}


class DerivedModels:
    """Models as lazy DataFrames over the raw tables. Spark computes only the columns and rows that a query uses."""

    def __init__(self, raw_tables: Tables) -> None:
        self._raw = raw_tables
        self._plans: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> DerivedModels:
        return cls(Sources(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = (
                MODELS[name].over(self) if name in MODELS else self._raw[name]
            )
        return self._plans[name]


class PublishedModels:
    """Models published to a warehouse. Raw tables are read from the same warehouse unless ``raw_tables`` is given.

    Views are session-scoped, so they are created on first access, over the raw tables as of that time.
    """

    def __init__(self, warehouse: Warehouse, raw_tables: Tables | None = None) -> None:
        self.warehouse = warehouse
        self._raw = warehouse if raw_tables is None else raw_tables
        self._opened: dict[str, DataFrame] = {}

    def publish(self, model: Model) -> DataFrame:
        """Build ``model`` from its published dependencies and replace its view or table."""
        publish_fn = (
            self.warehouse.publish_view if model.is_view else self.warehouse.publish
        )
        self._opened[model.name] = publish_fn(model.name, model.over(self))
        return self._opened[model.name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._opened:
            return self._opened[name]
        if name not in MODELS:
            return self._opened.setdefault(name, self._raw[name])
        return (
            self.publish(MODELS[name]) if MODELS[name].is_view else self.warehouse[name]
        )
