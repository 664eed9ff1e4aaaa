"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duecourse.dashboard.extract import publish_panels
from duecourse.dashboard.facets import Facets
from duecourse.dashboard.model_page import publish_model_panels
from duecourse.ml import workflows
from duecourse.ml.learners import TreeSettings
from duecourse.ml.metrics import (
    TEST_PREDICTIONS_SCHEMA,
    predictions_to_scores,
    compute_classification_metrics,
)
from duecourse.ml.predictions import STORED_MODEL_VERSION, score_with_version
from duecourse.ml.registry import ModelRegistry
from duecourse.models.catalog import STAGING_MODELS, PublishedModels
from duecourse.monitoring.report import publish_monitoring_tables
from duecourse.monitoring.retraining import RetrainingPolicy, retrain_if_needed
from duecourse.plans.build import build_unchecked, describe_models
from duecourse.plans.inputs import JobInputs
from duecourse.plans.ledger import get_unsuccessful_latest_run
from duecourse.plans.load import load_drop
from duecourse.plans.production import run_daily_pipeline
from duecourse.plans.refresh import refresh
from duecourse.quality.checks import DataQualityError
from duecourse.quality.findings import assert_checks_passed, run_checks
from duecourse.quality.quarantine import quarantine_orders
from duecourse.quality.suite import CHECKS
from duecourse.sources.drops import DropZone, delivered_drops
from duecourse.storage.exports import export_csv, export_statement, read_export
from duecourse.storage.paths import SharedPath
from duecourse.streaming.jobs import start_job

MAX_ROWS_SHOWN = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_ROWS_SHOWN, truncate=False)


def _open_landing_zone(
    inputs: JobInputs, args: Namespace
) -> AbstractContextManager[DropZone]:
    patterns = {"orders": args.order_files, "visits": args.visit_files}
    return delivered_drops(SharedPath(inputs.warehouse.spark, args.drops), patterns)


def _tree_settings(args: Namespace) -> TreeSettings:
    return TreeSettings(trees=args.trees, depth=args.depth, seed=args.seed)


def _resolve_model_version(inputs: JobInputs, args: Namespace) -> str:
    return (
        args.model
        or ModelRegistry(inputs.warehouse).promoted_version()
        or STORED_MODEL_VERSION
    )


def _require_successful_refresh(inputs: JobInputs, args: Namespace) -> None:
    if not args.force and (run := get_unsuccessful_latest_run(inputs.warehouse)):
        raise DataQualityError(
            f"refresh {run} failed or is unfinished; use --force to go on anyway"
        )


def load(inputs: JobInputs, args: Namespace) -> None:
    """Overwrite both raw tables from a day's CSV files."""
    with _open_landing_zone(inputs, args) as landing_zone:
        print(*load_drop(landing_zone, args.date, inputs.warehouse), sep="\n")


def daily_refresh(inputs: JobInputs, args: Namespace) -> None:
    """Load, build and validate the warehouse, resuming the day's run if it was interrupted."""
    with _open_landing_zone(inputs, args) as landing_zone:
        run = refresh(
            landing_zone,
            args.date,
            inputs.warehouse,
            retry_pause=timedelta(seconds=args.retry_pause),
        )
    _show(run.summary(inputs.warehouse.spark))
    run.require_ok()


def production_day(inputs: JobInputs, args: Namespace) -> None:
    """Refresh the warehouse and, only if its checks pass, score that day's open orders."""
    version = _resolve_model_version(inputs, args)
    retry_delay = timedelta(seconds=args.retry_pause)
    with _open_landing_zone(inputs, args) as landing_zone:
        run = run_daily_pipeline(landing_zone, args.date, inputs, version, retry_delay)
    _show(run.summary(inputs.warehouse.spark))
    run.require_ok()


def build(inputs: JobInputs, args: Namespace) -> None:
    """Build and publish all models from the raw tables without running data quality checks."""
    models = PublishedModels(inputs.warehouse, inputs)
    build_unchecked(models)
    _show(describe_models(models))


def check(inputs: JobInputs, args: Namespace) -> None:
    """Run all data quality checks on the published models and write the check_results table."""
    results = run_checks(PublishedModels(inputs.warehouse, inputs), CHECKS)
    assert_checks_passed(inputs.warehouse.publish("check_results", results))
    print(f"all {len(CHECKS)} checks passed")


def quarantine(inputs: JobInputs, args: Namespace) -> None:
    """Split order items into the clean_orders and quarantined_orders tables."""
    validated_items = quarantine_orders(inputs["raw_supply_chain"], inputs.warehouse)
    _show(
        validated_items.groupBy("accepted", "reasons")
        .count()
        .orderBy("count", ascending=False)
    )


def dashboard(inputs: JobInputs, args: Namespace) -> None:
    """Write a table per dashboard panel from the published reports and the latest test predictions."""
    warehouse = inputs.warehouse
    facets = Facets(args.market, args.mode, args.department)
    published = publish_panels(PublishedModels(warehouse, inputs), facets, warehouse)
    if args.predictions:
        predictions = read_export(
            warehouse.spark,
            args.predictions,
            StructType.fromDDL(TEST_PREDICTIONS_SCHEMA),
        )
        published |= publish_model_panels(predictions, warehouse)
    elif "test_predictions" in warehouse:
        published |= publish_model_panels(warehouse["test_predictions"], warehouse)
    print("published " + ", ".join(published))


def select_features(inputs: JobInputs, args: Namespace) -> None:
    """Rank the candidate features by attribution and record which are selected."""
    _require_successful_refresh(inputs, args)
    order_history = inputs["raw_supply_chain"]
    settings = _tree_settings(args)
    _show(
        workflows.rank_candidates(
            order_history, args.min_ratio, settings, inputs.warehouse
        ).orderBy("importance_rank")
    )


def train(inputs: JobInputs, args: Namespace) -> None:
    """Train two classifiers and promote the better one unless the production model performs at least as well."""
    _require_successful_refresh(inputs, args)
    order_history = inputs["raw_supply_chain"]
    settings = _tree_settings(args)
    if args.by_time:
        best_model = workflows.select_train_and_test(
            order_history, args.min_ratio, settings, inputs.warehouse
        )
    else:
        best_model = workflows.train_and_promote(
            order_history, settings, inputs.warehouse
        )
    _show(
        compute_classification_metrics(
            predictions_to_scores(best_model.predictions), "model"
        )
    )


def score(inputs: JobInputs, args: Namespace) -> None:
    """Score open orders and write the results to the risk_predictions table."""
    _require_successful_refresh(inputs, args)
    version = _resolve_model_version(inputs, args)
    score_with_version(inputs, inputs.warehouse, version, args.date)
    print(f"scored {args.date or 'all days'} with {version}")


def monitor(inputs: JobInputs, args: Namespace) -> None:
    """Write the monitoring tables for freshness, drift, model quality and orders that need follow-up."""
    published = publish_monitoring_tables(
        inputs, _resolve_model_version(inputs, args), args.at, inputs.warehouse
    )
    print("published " + ", ".join(published))


def retrain(inputs: JobInputs, args: Namespace) -> None:
    """Retrain on drift or performance degradation, and promote the new model only if it is better."""
    _require_successful_refresh(inputs, args)
    registry = ModelRegistry(inputs.warehouse)
    policy = RetrainingPolicy(min_auc_gain=args.min_auc_gain)
    version = _resolve_model_version(inputs, args)
    print(
        retrain_if_needed(
            inputs, registry, version, args.at, _tree_settings(args), policy
        )
    )


def models(inputs: JobInputs, args: Namespace) -> None:
    """List the trained model bundles with their metrics, optionally promoting one first."""
    registry = ModelRegistry(inputs.warehouse)
    if args.promote:
        registry.promote(args.promote, "promoted by hand")
    _show(registry.history())


def stream(inputs: JobInputs, args: Namespace) -> None:
    """Run a streaming job on the files added to its inbox directory since its last run."""
    start_job(
        args.job, SharedPath(inputs.warehouse.spark, args.inbox), inputs
    ).awaitTermination()


def export(inputs: JobInputs, args: Namespace) -> None:
    """Write a table as CSV files."""
    export_csv(inputs[args.table], args.folder)


def unused(inputs: JobInputs, args: Namespace) -> None:
    """List the directories of superseded table versions for a retention job to remove."""
    for name in inputs.warehouse.table_names():
        for folder in inputs.warehouse.table(name).unused_folders():
            print(folder)


def sql(inputs: JobInputs, args: Namespace) -> None:
    """Run a SQL query against the warehouse tables and staging views."""
    for name in inputs.warehouse.table_names():
        inputs.warehouse.publish_view(name, inputs[name])
    for model in STAGING_MODELS:
        if all(name in inputs for name in model.reads):
            inputs.warehouse.publish_view(model.name, model.over(inputs))
    if args.output:
        export_statement(
            inputs.warehouse.spark, args.statement, args.output, args.format
        )
    else:
        _show(inputs.warehouse.spark.sql(args.statement))
