"""Tests for physical plan properties that go unnoticed on small tables but determine performance at scale."""

import re

import pytest

from duecourse.dashboard import queries as dashboard
from duecourse.models.catalog import MODELS, DerivedModels
from duecourse.monitoring import queries as monitoring
from duecourse.quality import queries as quality
from duecourse.quality.findings import run_checks
from duecourse.quality.suite import get_checks_for_model
from duecourse.session import session_defaults
from duecourse.sources import queries as sources
from duecourse.sources.csv_archive import get_valid_records
from duecourse.sources.feeds import ORDERS
from tests.support import NO_BROADCAST_SETTINGS


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with session_defaults(spark, NO_BROADCAST_SETTINGS):
        yield explain


def assert_plan_is_scalable(plan):
    """Assert that the plan has no Cartesian products, broadcasts or Python UDFs."""
    assert not re.search(
        "CartesianProduct|Broadcast|EvalPython|MapInArrow|InPandas", plan
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_aggregate_before_every_shuffle(spark, shop_dir, plan_of, name):
    plan = plan_of(DerivedModels.of(spark, shop_dir)[name])
    assert_plan_is_scalable(plan)
    shuffle_inputs = re.findall(
        r"Exchange .*\n(?:.*- (?:Project|Coalesce) .*\n)*(.*)", plan
    )
    assert all("HashAggregate" in operator for operator in shuffle_inputs)


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_suite,
        quality.dq_relationships,
        quality.report_reconciliation,
        dashboard.global_kpis,
        dashboard.product_traffic_and_sales,
        monitoring.binary_metrics,
        monitoring.feature_drift,
        sources.csv_type_inference,
    ],
)
def test_queries_avoid_python_udfs_and_forced_broadcasts(
    spark, shop_dir, plan_of, query
):
    assert_plan_is_scalable(plan_of(query(spark, shop_dir)))


def test_fact_table_requires_no_shuffle(spark, shop_dir, plan_of):
    assert "Exchange" not in plan_of(DerivedModels.of(spark, shop_dir)["fct_orders"])


def test_widest_projections_stay_below_jit_method_size_limit(spark, shop_dir, plan_of):
    models = DerivedModels.of(spark, shop_dir)
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            models["fct_orders"],
            get_valid_records(models[ORDERS.archive], ORDERS, "data"),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")),
                    )
                )
                < 8000
            )


def test_facet_filters_are_pushed_down(spark, shop_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*), ReadSchema",
        plan_of(dashboard.facet_filter(spark, shop_dir)),
    )
    assert set(re.findall(r"In\((\w+)", pushed_filters)) == {
        "market",
        "shipping_mode",
        "department_name",
    }


def test_panel_prunes_columns_and_shuffles_items_once(spark, shop_dir, plan_of):
    plan = plan_of(dashboard.late_by_market(spark, shop_dir))
    (columns,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 8
    assert ["order_id" in keys for keys in re.findall("Exchange (.*)", plan)] == [
        False,
        True,
    ]


def test_model_checks_share_one_scan(spark, shop_dir, plan_of):
    assert (
        plan_of(
            run_checks(
                DerivedModels.of(spark, shop_dir), get_checks_for_model("stg_orders")
            )
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "query", [quality.quality_suite, quality.dq_not_null, quality.dq_accepted_values]
)
def test_derived_model_checks_use_at_most_eight_scans(spark, shop_dir, plan_of, query):
    assert plan_of(query(spark, shop_dir)).count("FileScan") <= 8


def test_intervention_queue_applies_window_group_limit_before_shuffle(
    spark, shop_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(monitoring.intervention_queue(spark, shop_dir)),
    )
