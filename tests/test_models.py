"""Tests for staging views, marts and reports."""

from duecourse.models import queries, sql
from duecourse.models.catalog import BUILD_STEPS, MODELS, DerivedModels
from tests.rows import make_late_item, make_order_item
from tests.support import assert_matches_sql, assert_rows_equal, make_source_df


def build_derived_models(spark, *orders):
    return DerivedModels(
        {"raw_supply_chain": make_source_df(spark, "raw_supply_chain", orders)}
    )


def test_build_steps_are_in_dependency_order():
    available_tables = {"raw_supply_chain", "raw_web_traffic"}
    for step in BUILD_STEPS:
        assert all(set(model.reads) <= available_tables for model in step)
        available_tables |= {model.name for model in step}
    assert MODELS.keys() == sql.MODEL_SQL.keys()


def test_rebuild_overwrites_table(spark, shop_dir, awkward_dir, warehouse):
    queries.dim_products(spark, shop_dir, warehouse.root.uri)
    queries.dim_products(spark, awkward_dir, warehouse.root.uri)
    assert_matches_sql(
        warehouse["dim_products"], sql.PRODUCT_DIMENSION_SQL, awkward_dir
    )


def test_customer_variants_share_ordering_customer_metrics(spark):
    models = build_derived_models(
        spark,
        make_order_item(1),
        make_late_item(2, customer_city="Moved"),
        make_order_item(3, customer_id=2),
    )
    columns = (
        "customer_id",
        "total_order_items",
        "late_delivery_pct",
        "customer_value_tier",
    )
    expected = [
        (1, 3, 33.33, "Low Value"),
        (1, 3, 33.33, "Low Value"),
        (2, None, None, "Low Value"),
    ]
    assert_rows_equal(models["dim_customers"].select(*columns), expected)


def test_city_rows_have_region_level_metrics(spark):
    models = build_derived_models(
        spark,
        make_order_item(1),
        make_order_item(2, order_city="Other"),
        make_order_item(3, order_region=None),
    )
    expected = [
        ("North", "Ålby", 200.0),
        ("North", "Other", 200.0),
        (None, "Ålby", None),
    ]
    assert_rows_equal(
        models["dim_geography"].select("order_region", "order_city", "total_sales"),
        expected,
    )


def test_cancelled_shipment_is_late_by_shipping_days_but_not_by_risk_flag(spark):
    cancelled_item = make_order_item(
        2, order_id=1, delivery_status="Shipping canceled", days_for_shipping_real=6
    )
    report_df = build_derived_models(spark, make_late_item(1), cancelled_item)[
        "rpt_delivery_kpis"
    ]
    assert_rows_equal(
        report_df.select(
            "total_orders", "total_order_items", "total_late", "count_late"
        ),
        [(1, 2, 1, 2)],
    )
