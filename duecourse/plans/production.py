"""Daily production pipeline: refresh the warehouse and, only if its checks pass, score the day's open items."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from duecourse.ml.features import ITEM_ID_COL
from duecourse.ml.predictions import PREDICTIONS_TABLE, score_with_version
from duecourse.plans.inputs import JobInputs
from duecourse.plans.ledger import RETRY_DELAY, run_with_retry
from duecourse.plans.refresh import RefreshResult, refresh
from duecourse.sources.drops import DropZone

log = logging.getLogger(__name__)

PREDICTION_COLUMN_TYPES = {
    "score": "double",
    "scored_at": "timestamp_ntz",
    "model_version": "string",
}


def run_daily_pipeline(
    drops: DropZone,
    run_date: date,
    inputs: JobInputs,
    model_version: str,
    retry_pause: timedelta = RETRY_DELAY,
) -> RefreshResult:
    """Refresh the warehouse from the drop for ``run_date``, then score that day with ``model_version``.

    A failed data quality or row count check blocks scoring without a retry and leaves the predictions table
    unchanged. A task that raises is retried once after ``retry_pause``.
    """
    result = refresh(drops, run_date, inputs.warehouse, retry_pause=retry_pause)
    if result.ok:
        run_with_retry(
            "scoring",
            lambda: score_with_version(
                inputs, inputs.warehouse, model_version, run_date
            ),
            retry_pause,
        )
    else:
        log.warning("scoring for %s is held", run_date)
    return result


def get_scoring_status(
    inputs: JobInputs, results_by_date: Mapping[date, RefreshResult]
) -> DataFrame:
    """Return each open item on the given dates as ``scored`` with its prediction, or ``held`` if the refresh failed."""

    def is_snapshot_date_in(dates: list[date]) -> Column:
        return col("snapshot_date").isin([day.isoformat() for day in dates])

    refresh_passed = is_snapshot_date_in(
        [day for day, result in results_by_date.items() if result.ok]
    )
    items_df = (
        inputs["open_orders"]
        .filter(is_snapshot_date_in(list(results_by_date)))
        .select(ITEM_ID_COL, "snapshot_date")
        .distinct()
    )
    items_df = items_df.withColumn(
        "status", when(refresh_passed, "scored").otherwise("held")
    )
    if PREDICTIONS_TABLE not in inputs.warehouse:
        return items_df.withColumns(
            {
                name: lit(None).cast(sql_type)
                for name, sql_type in PREDICTION_COLUMN_TYPES.items()
            }
        )
    predictions_df = inputs.warehouse[PREDICTIONS_TABLE].filter(refresh_passed)
    return items_df.join(predictions_df, [ITEM_ID_COL, "snapshot_date"], "left").select(
        *items_df.columns, *PREDICTION_COLUMN_TYPES
    )
