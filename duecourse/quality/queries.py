"""Data quality entry points for the models derived from the raw tables in ``data_dir``.

Those that return pass/fail results accept ``strict``, which makes them raise ``DataQualityError`` on any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.models.catalog import DerivedModels, PublishedModels
from duecourse.operators.rows import union_all
from duecourse.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
)
from duecourse.quality.findings import (
    get_failing_rows,
    compute_violations,
    find_duplicate_keys,
    assert_checks_passed,
    run_checks,
)
from duecourse.quality.quarantine import quarantine_orders
from duecourse.quality.reconciliation import reconcile_with_fact, verify_row_counts
from duecourse.quality.suite import (
    CHECKS,
    LATE_RISK_STATUS,
    SHIPPING_DAYS_RANGE,
    get_checks_by_kind,
)
from duecourse.session import run_concurrently
from duecourse.sources.tables import Sources
from duecourse.storage.scratch import materialize
from duecourse.storage.warehouse import Warehouse


def _enforce_if_strict(results_df: DataFrame, strict: bool) -> DataFrame:
    if strict:
        results_df = materialize(results_df, "verdicts")
        assert_checks_passed(results_df)
    return results_df


def quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run all declared checks on staging, marts and reports, and return one result per check."""
    return _enforce_if_strict(
        run_checks(DerivedModels.of(spark, data_dir), CHECKS).drop("rows_checked"),
        strict,
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in columns declared unique."""
    models = DerivedModels.of(spark, data_dir)
    return union_all(
        find_duplicate_keys(models, check) for check in get_checks_by_kind(UNIQUE)
    ).drop("check_type")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each required column."""
    return run_checks(
        DerivedModels.of(spark, data_dir), get_checks_by_kind(NOT_NULL)
    ).drop("check_type", "passed")


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value outside its column's accepted values, with its row count."""
    violations_df = compute_violations(
        DerivedModels.of(spark, data_dir), get_checks_by_kind(ACCEPTED_VALUES)
    )
    return violations_df.filter("bad_value IS NOT NULL").drop(
        "check_type", "rows_checked"
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose customer or product has no staged record."""
    models = DerivedModels.of(spark, data_dir)

    def find_orphan_rows(check: Check) -> DataFrame:
        return get_failing_rows(models, check).selectExpr(
            f"'{check.column}' AS column_name",
            "order_item_id",
            f"{check.column} AS missing_value",
        )

    return union_all(
        run_concurrently(spark, find_orphan_rows, get_checks_by_kind(RELATIONSHIPS))
    )


def dq_late_risk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items flagged as late whose delivery status contradicts the flag."""
    failing_df = get_failing_rows(DerivedModels.of(spark, data_dir), LATE_RISK_STATUS)
    return failing_df.select("order_item_id", "late_delivery_risk", "delivery_status")


def dq_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose actual shipping days are outside the range 0 to 6."""
    failing_df = get_failing_rows(
        DerivedModels.of(spark, data_dir), SHIPPING_DAYS_RANGE
    )
    return failing_df.select("order_item_id", "days_for_shipping_real")


def dq_row_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Verify that the raw orders table is non-empty and the published staging view has the same row count."""
    models = PublishedModels(
        Warehouse.at(spark, warehouse_dir), Sources(spark, data_dir)
    )
    return _enforce_if_strict(verify_row_counts(models), strict)


def order_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split order items into clean and quarantine tables, and return each item's quarantine reasons."""
    return quarantine_orders(
        Sources(spark, data_dir)["raw_supply_chain"], Warehouse.at(spark, warehouse_dir)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dimension and order report totals with the fact table to show which are additive."""
    return reconcile_with_fact(DerivedModels.of(spark, data_dir))
