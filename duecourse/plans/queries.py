"""Entry points that run the load, build and update jobs on the tables and archived drops in ``data_dir``.

Each writes to ``warehouse_dir``, which is a new scratch warehouse by default.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duecourse.functions.partitions import month_partition
from duecourse.models.catalog import MODELS, DerivedModels, PublishedModels
from duecourse.models.reports import DELIVERY_OVERVIEW_COLUMNS
from duecourse.plans.build import SKIPPED, build_unchecked, describe_models
from duecourse.plans.database import describe_database, publish_database
from duecourse.plans.incremental import (
    ITEM_ID_COL,
    REPORT_INPUT_COLUMNS,
    merge_snapshot,
    deduplicate_snapshot,
    update_delivery_report,
)
from duecourse.plans.inputs import JobInputs
from duecourse.plans.ledger import RETRY_DELAY
from duecourse.plans.load import load_drop, load_feed
from duecourse.plans.production import run_daily_pipeline, get_scoring_status
from duecourse.plans.refresh import RefreshResult, reconcile_fact_with_report, refresh
from duecourse.session import run_concurrently
from duecourse.sources.csv_archive import get_valid_records
from duecourse.sources.drops import archived_drops
from duecourse.sources.feeds import FEEDS, ORDERS, VISITS, Feed, dated_folder
from duecourse.sources.tables import Sources, inline_table
from duecourse.storage.scratch import materialize
from duecourse.storage.warehouse import Warehouse


def _ingest(
    feed: Feed,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_date: date,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    with archived_drops(Sources(spark, data_dir)) as drops:
        load_feed(drops, feed, run_date, warehouse)
    return warehouse[feed.table]


def ingest_orders_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2026, 2, 4),
) -> DataFrame:
    """Load a day's order files into the raw order table, renaming and casting columns and dropping sensitive ones."""
    return _ingest(ORDERS, spark, data_dir, warehouse_dir, run_date)


def ingest_web_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2026, 2, 4),
) -> DataFrame:
    """Load a day's web log files into the raw web table, renaming and casting columns."""
    return _ingest(VISITS, spark, data_dir, warehouse_dir, run_date)


def ingest_by_run_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Sequence[date | None] = (date(2026, 2, 1), date(2026, 2, 3), None),
) -> DataFrame:
    """Run the loader once per run date into the same raw tables, and report the folder and counts of each load."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    rows = []
    with archived_drops(Sources(spark, data_dir)) as drops:
        for run_no, run_date in enumerate(run_dates, start=1):
            for table_name, *load_stats in map(
                astuple, load_drop(drops, run_date, warehouse)
            ):
                rows.append((run_no, table_name, run_date, *load_stats))
    return inline_table(
        spark,
        rows,
        "run_no int, table_name string, run_date date, folder_used string, fell_back boolean, "
        "records_read bigint, records_broken bigint, table_rows bigint",
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all staging views, marts and reports from the raw tables, without checks, and return a summary."""
    models = PublishedModels(
        Warehouse.at(spark, warehouse_dir), Sources(spark, data_dir)
    )
    build_unchecked(models)
    return describe_models(models)


def warehouse_sql_access(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    build_date: date = date(2026, 2, 1),
    load_date: date = date(2026, 2, 2),
) -> DataFrame:
    """Publish the warehouse as ``database`` (a new one by default) and query its table sizes from another session.

    The first read follows a load and a build. The second follows another load without a build: raw tables and
    staging views reflect it immediately, while marts and reports remain stale until the next build.
    """
    warehouse, database = (
        Warehouse.at(spark, warehouse_dir),
        database or f"shop_{uuid.uuid4().hex[:8]}",
    )
    table_names = [*(feed.table for feed in FEEDS), *MODELS]
    with archived_drops(Sources(spark, data_dir)) as drops:
        load_drop(drops, build_date, warehouse)
        build_unchecked(PublishedModels(warehouse))
        publish_database(warehouse, database)
        rows = [
            (1, *table_stats)
            for table_stats in describe_database(spark, database, table_names)
        ]
        load_drop(drops, load_date, warehouse)
        rows += [
            (2, *table_stats)
            for table_stats in describe_database(spark, database, table_names)
        ]
    schema = "read_no int, table_name string, materialized string, row_count bigint, column_count int"
    return inline_table(spark, rows, schema)


def _run_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_date: date,
    strict: bool,
) -> RefreshResult:
    with archived_drops(Sources(spark, data_dir)) as drops:
        result = refresh(drops, run_date, Warehouse.at(spark, warehouse_dir))
    if strict:
        result.require_ok()
    return result


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2026, 2, 2),
    strict: bool = False,
) -> DataFrame:
    """Run the full daily job: load the day's files, build and check all models, and verify row counts.

    With ``strict``, a failed run raises ``DataQualityError`` after all runnable tasks have completed.
    """
    return _run_refresh(spark, data_dir, warehouse_dir, run_date, strict).summary(spark)


def gated_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2026, 2, 4),
    strict: bool = False,
) -> DataFrame:
    """Refresh from a drop and report which quality checks failed and which downstream models were skipped.

    Any failed check is logged and marks the run as failed. With ``strict`` it also raises ``DataQualityError``.
    """
    refresh_result = _run_refresh(spark, data_dir, warehouse_dir, run_date, strict)
    rows = []
    for name, model_result in refresh_result.outcomes.items():
        failed_checks = (
            None
            if model_result.status == SKIPPED
            else ",".join(model_result.failed_checks)
        )
        rows.append((name, model_result.status, model_result.row_count, failed_checks))
    return inline_table(
        spark,
        rows,
        "model string, status string, row_count bigint, failed_checks string",
    )


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    previous_date: date = date(2026, 2, 1),
    run_date: date = date(2026, 2, 2),
) -> DataFrame:
    """Simulate recovery: stop a refresh after the fact table, resume it, and reconcile with the delivery report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    with archived_drops(Sources(spark, data_dir)) as drops:
        refresh(drops, previous_date, warehouse)
        refresh(drops, run_date, warehouse, until="fct_orders")
        refresh(drops, run_date, warehouse)
    return reconcile_fact_with_report(warehouse)


def _read_order_snapshot(
    spark: SparkSession, data_dir: str, snapshot_date: date
) -> DataFrame:
    return get_valid_records(
        Sources(spark, data_dir)[ORDERS.archive], ORDERS, dated_folder(snapshot_date)
    )


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    previous_date: date = date(2026, 2, 1),
    run_date: date = date(2026, 2, 2),
) -> DataFrame:
    """Merge two daily order item snapshots in sequence and return each item's change type and merged values."""
    table = Warehouse.at(spark, warehouse_dir).table("order_items")
    previous_df, current_df = run_concurrently(
        spark,
        lambda day: _read_order_snapshot(spark, data_dir, day),
        (previous_date, run_date),
    )
    merge_snapshot(table, deduplicate_snapshot(previous_df))
    changes_df = merge_snapshot(table, deduplicate_snapshot(current_df))
    merged_df = table.read().select(
        ITEM_ID_COL, "order_status", "delivery_status", "late_delivery_risk", "sales"
    )
    return changes_df.join(merged_df, ITEM_ID_COL, "left")


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    previous_date: date = date(2026, 2, 1),
    run_date: date = date(2026, 2, 2),
) -> DataFrame:
    """Incrementally update the delivery report from one daily snapshot to the next, flagging restated months."""

    def build_report_inputs(snapshot_date: date) -> DataFrame:
        fact_df = DerivedModels(
            {ORDERS.table: _read_order_snapshot(spark, data_dir, snapshot_date)}
        )["fct_orders"]
        return materialize(
            fact_df.select("order_month", "days_late", *REPORT_INPUT_COLUMNS),
            "report-inputs",
        )

    table = Warehouse.at(spark, warehouse_dir).table("rpt_delivery_kpis")
    previous_df, current_df = run_concurrently(
        spark, build_report_inputs, (previous_date, run_date)
    )
    update_delivery_report(table, previous_df)
    restated_months = update_delivery_report(table, current_df)
    return table.read().select(
        *DELIVERY_OVERVIEW_COLUMNS,
        month_partition("order_month").isin(restated_months).alias("restated"),
    )
