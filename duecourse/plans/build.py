"""Build and publish the twelve models, with or without the quality gate."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from duecourse.models.catalog import BUILD_STEPS, MODELS, Model, PublishedModels
from duecourse.operators.rows import union_all
from duecourse.plans.ledger import RunLedger
from duecourse.quality.findings import run_checks
from duecourse.quality.suite import get_checks_for_model
from duecourse.session import run_concurrently

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelBuildResult:
    """Build status and check results for one model. ``failed_checks`` holds sorted ``column:kind`` names."""

    model: str
    status: str
    row_count: int | None = None
    checks_run: int = 0
    failed_checks: list[str] = field(default_factory=list)


def build_unchecked(models: PublishedModels) -> None:
    """Publish every model without running data quality checks."""
    for step in BUILD_STEPS:
        run_concurrently(models.warehouse.spark, models.publish, step)


def describe_models(models: PublishedModels) -> DataFrame:
    """Return each model's materialization, row count and column count."""
    return union_all(
        models[name].select(
            lit(name).alias("model"),
            lit("view" if model.is_view else "table").alias("materialized"),
            count("*").alias("row_count"),
            lit(len(models[name].columns)).alias("column_count"),
        )
        for name, model in MODELS.items()
    )


def publish_and_check(models: PublishedModels, model: Model) -> ModelBuildResult:
    """Publish a model, then run its checks on the published data. Failed checks do not roll it back."""
    models.publish(model)
    check_results = run_checks(models, get_checks_for_model(model.name)).collect()
    failed_checks = sorted(
        f"{result.column_name}:{result.check_type}"
        for result in check_results
        if not result.passed
    )
    if failed_checks:
        log.warning("%s failed its checks: %s", model.name, ", ".join(failed_checks))
    row_count = max(result.rows_checked for result in check_results)
    return ModelBuildResult(
        model.name,
        FAILED if failed_checks else PASSED,
        row_count,
        len(check_results),
        failed_checks,
    )


def build_with_quality_gate(
    models: PublishedModels, ledger: RunLedger, until: str | None = None
) -> dict[str, ModelBuildResult]:
    """Publish and check models in dependency order, stopping after the step containing the model ``until``, if given.

    Models downstream of a failed or skipped model are skipped and keep their existing tables. Independent branches
    still run.
    """
    results: dict[str, ModelBuildResult] = {}

    def build_or_skip(model: Model) -> ModelBuildResult:
        if any(
            results[upstream].status != PASSED
            for upstream in model.reads
            if upstream in results
        ):
            return ModelBuildResult(model.name, SKIPPED)
        return ledger.run(
            model.name, ModelBuildResult, lambda: publish_and_check(models, model)
        )

    for step in BUILD_STEPS:
        results |= {
            result.model: result
            for result in run_concurrently(models.warehouse.spark, build_or_skip, step)
        }
        if until in results:
            break
    return results
