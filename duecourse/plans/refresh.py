"""Daily refresh: load the raw tables, build models with the quality gate, and verify row counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from duecourse.models.catalog import MODELS, DerivedModels, PublishedModels
from duecourse.operators.rows import union_all
from duecourse.plans.build import PASSED, ModelBuildResult, build_with_quality_gate
from duecourse.plans.ledger import RETRY_DELAY, RunLedger
from duecourse.plans.load import LoadResult, load_feed
from duecourse.quality.checks import DataQualityError
from duecourse.quality.reconciliation import verify_row_counts
from duecourse.session import run_concurrently
from duecourse.sources.drops import DropZone
from duecourse.sources.feeds import FEEDS, Feed
from duecourse.sources.tables import inline_table
from duecourse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Result of the final row count reconciliation between raw and staged orders."""

    raw_order_rows: int
    raw_web_rows: int
    staged_order_rows: int
    has_rows: bool
    counts_match: bool
    passed: bool


@dataclass(frozen=True)
class RefreshResult:
    """Load, build and reconciliation results of a refresh. ``row_counts`` is ``None`` if ``until`` stopped it early."""

    loads: list[LoadResult]
    outcomes: dict[str, ModelBuildResult]
    row_counts: RowCounts | None

    @property
    def problems(self) -> list[str]:
        model_errors = [
            f"{name} {result.status}"
            for name, result in self.outcomes.items()
            if result.status != PASSED
        ]
        return (
            model_errors
            if self.row_counts and self.row_counts.passed
            else [*model_errors, "row counts not verified"]
        )

    @property
    def ok(self) -> bool:
        return not self.problems

    def require_ok(self) -> None:
        """Raise ``DataQualityError`` unless all models and the row count reconciliation passed."""
        if not self.ok:
            raise DataQualityError("refresh failed: " + ", ".join(self.problems))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per raw table and model with its status, row count and check counts."""
        rows = [
            (load.table_name, "raw", "loaded", load.table_rows, 0, 0, self.ok)
            for load in self.loads
        ]
        for name, result in self.outcomes.items():
            check_counts = result.checks_run, len(result.failed_checks)
            rows.append(
                (
                    name,
                    MODELS[name].layer,
                    result.status,
                    result.row_count,
                    *check_counts,
                    self.ok,
                )
            )
        return inline_table(
            spark,
            rows,
            "table_name string, layer string, status string, row_count bigint, checks_run int, checks_failed int, "
            "run_ok boolean",
        )


def refresh(
    drops: DropZone,
    run_date: date | None,
    warehouse: Warehouse,
    until: str | None = None,
    retry_pause: timedelta = RETRY_DELAY,
) -> RefreshResult:
    """Refresh the warehouse from the drop for ``run_date``. A task that raises is retried once after ``retry_pause``.

    Each task is checkpointed on completion. After a crash, or an early stop at the model ``until``, rerunning with
    the same date executes only the remaining tasks. Rerunning after a completed run executes all tasks again.
    """
    if until is not None and until not in MODELS:
        raise ValueError(f"cannot stop at {until}: the models are {', '.join(MODELS)}")
    ledger = RunLedger.open(warehouse, run_date, retry_pause)
    models = PublishedModels(warehouse)

    def run_load_task(feed: Feed) -> LoadResult:
        return ledger.run(
            feed.table, LoadResult, lambda: load_feed(drops, feed, run_date, warehouse)
        )

    load_results = run_concurrently(warehouse.spark, run_load_task, FEEDS)
    build_results = build_with_quality_gate(models, ledger, until)
    if until is not None:
        return RefreshResult(load_results, build_results, None)
    row_counts = ledger.run(
        "row_counts",
        RowCounts,
        lambda: RowCounts(**verify_row_counts(models).first().asDict()),
    )
    result = RefreshResult(load_results, build_results, row_counts)
    ledger.finish(result.ok)
    if not result.ok:
        log.error("the refresh for %s failed: %s", run_date, ", ".join(result.problems))
    return result


def reconcile_fact_with_report(warehouse: Warehouse) -> DataFrame:
    """Return item counts by month and market from the published fact table and delivery report.

    The counts match when both tables come from the same load. A table that was never published is treated as empty.
    """

    def read_or_empty(name: str) -> DataFrame:
        return (
            warehouse[name]
            if name in warehouse
            else DerivedModels(warehouse)[name].filter("false")
        )

    group_keys = ("order_month", "market")
    input_dfs = [
        read_or_empty("fct_orders").selectExpr(*group_keys, "1L AS fact_items"),
        read_or_empty("rpt_delivery_kpis").selectExpr(
            *group_keys,
            "total_order_items AS report_items",
            "total_late",
            "total_sales",
        ),
    ]
    measure_columns = ("fact_items", "report_items", "total_late", "total_sales")
    return (
        union_all(input_dfs)
        .groupBy(*group_keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in measure_columns))
    )
