"""Tests for data quality checks, quarantine and reconciliation."""

from collections import Counter

import pytest

from duecourse.models.catalog import MODELS, DerivedModels
from duecourse.quality import queries
from duecourse.quality.checks import (
    DataQualityError,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from duecourse.quality.findings import (
    get_failing_rows,
    assert_checks_passed,
    run_checks,
)
from duecourse.quality.reconciliation import verify_row_counts
from duecourse.quality.suite import CHECKS, get_checks_for_model
from duecourse.sources.tables import inline_table
from tests.rows import make_late_item, make_order_item, make_visit
from tests.support import assert_rows_equal, make_source_df, write_sources


def test_suite_declares_86_distinct_checks():
    generic_check_counts = {
        "unique": 6,
        "not_null": 56,
        "accepted_values": 20,
        "relationships": 2,
    }
    assert Counter(check.kind for check in set(CHECKS)) == generic_check_counts | {
        "late_risk_status": 1,
        "shipping_days_range": 1,
    }


def test_strict_mode_passes_on_valid_rows(spark, tmp_path):
    data_dir = write_sources(
        tmp_path,
        raw_supply_chain=[make_order_item(1), make_late_item(2)],
        raw_web_traffic=[make_visit()],
    )
    assert queries.quality_suite(spark, data_dir, strict=True).count() == 86


def test_strict_mode_raises_on_empty_load(spark, empty_dir):
    with pytest.raises(DataQualityError, match="'has_rows': False"):
        queries.dq_row_counts(spark, empty_dir, strict=True)


@pytest.mark.parametrize(
    ("fault", "failed"),
    [
        ({"order_item_id": 1}, ("order_item_id", "unique")),
        ({"market": None}, ("market", "not_null")),
        ({"market": "europe"}, ("market", "accepted_values")),
        ({"order_date": "2/30/2025 10:15"}, ("order_date", "not_null")),
        ({"late_delivery_risk": 1}, ("late_delivery_risk", "late_risk_status")),
        (
            {"days_for_shipping_real": 7},
            ("days_for_shipping_real", "shipping_days_range"),
        ),
    ],
)
def test_single_violation_fails_only_matching_check(spark, fault, failed):
    orders_df = make_source_df(
        spark, "raw_supply_chain", [make_order_item(1), make_order_item(2) | fault]
    )
    results_df = run_checks(
        DerivedModels({"raw_supply_chain": orders_df}),
        get_checks_for_model("stg_orders"),
    )
    assert_rows_equal(
        results_df.filter("NOT passed").select("column_name", "check_type", "failures"),
        [(*failed, 1)],
    )


def test_shared_scans_match_per_model_check_results(spark, awkward_dir):
    models = DerivedModels.of(spark, awkward_dir)
    unshared_checks = [
        not_null("stg_orders", "product_category_id"),
        not_null("rpt_risk_prediction", "avg_days_late"),
    ]
    checks = [*CHECKS, *unshared_checks]
    assert_rows_equal(
        run_checks(models, checks),
        run_checks({name: models[name] for name in MODELS}, checks),
    )


def test_get_failing_rows_for_each_check_type(spark):
    tables = {
        "child": inline_table(
            spark, [("it's",), ("b",), ("b",), ("c",), (None,), (None,)], "key string"
        ),
        "parent": inline_table(spark, [("it's",), ("it's",), (None,)], "key string"),
    }
    assert_rows_equal(
        get_failing_rows(tables, unique("child", "key")), [("b",), ("b",)]
    )
    assert_rows_equal(
        get_failing_rows(tables, relationship("child", "key", "parent")),
        [("b",), ("b",), ("c",)],
    )
    assert_rows_equal(
        get_failing_rows(tables, accepted_values("child", "key", ["it's", "b"])),
        [("c",)],
    )


def test_row_count_verification_fails_when_staging_drops_rows(spark):
    tables = {
        "raw_supply_chain": spark.range(3),
        "raw_web_traffic": spark.range(0),
        "stg_orders": spark.range(2),
    }
    assert_rows_equal(verify_row_counts(tables), [(3, 0, 2, True, False, False)])


def test_rejected_items_are_quarantined_once_and_clean_table_passes_checks(
    spark, shop_dir, warehouse
):
    validated_df = queries.order_quarantine(spark, shop_dir, warehouse.root.uri)
    clean_df = warehouse["clean_orders"]
    quarantined_df = warehouse["quarantined_orders"]
    assert_rows_equal(
        clean_df.select("order_item_id"),
        validated_df.filter("accepted").select("order_item_id"),
    )
    assert (
        quarantined_df.filter("reasons != ''").count()
        == validated_df.filter("NOT accepted").count()
        > 0
    )
    assert_checks_passed(
        run_checks({"stg_orders": clean_df}, get_checks_for_model("stg_orders"))
    )
