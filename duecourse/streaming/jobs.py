"""Streaming jobs that read live inboxes, each named after its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duecourse.ml.scoring import read_ensemble
from duecourse.plans.inputs import JobInputs
from duecourse.sources.schemas import SOURCE_SCHEMAS
from duecourse.storage.paths import SharedPath
from duecourse.streaming.figures import start_daily_delivery, start_hourly_visits
from duecourse.streaming.inbox import read_inbox
from duecourse.streaming.ingest import start_order_ingest
from duecourse.streaming.risk import start_item_risk, start_score_matching

JOBS = (
    "live_order_items",
    "hourly_visits",
    "daily_delivery",
    "item_risk",
    "judged_scores",
)


def start_job(
    job_name: str, inbox_root: SharedPath, inputs: JobInputs
) -> StreamingQuery:
    """Start the named job from its checkpoint. ``inbox_root`` holds one folder of Parquet files per source table."""
    table = inputs.warehouse.table(job_name)

    def read_source(source: str) -> DataFrame:
        return read_inbox(inbox_root / source, SOURCE_SCHEMAS[source])

    match job_name:
        case "live_order_items":
            return start_order_ingest(
                read_source("order_csv_records"),
                table,
                inputs.warehouse.table(f"{job_name}_broken"),
            )
        case "hourly_visits":
            return start_hourly_visits(read_source("raw_web_traffic"), table)
        case "daily_delivery":
            return start_daily_delivery(read_source("raw_supply_chain"), table)
        case "item_risk":
            return start_item_risk(
                read_source("open_orders"), read_ensemble(inputs["model_nodes"]), table
            )
        case "judged_scores":
            return start_score_matching(
                read_source("risk_scores"), read_source("delivery_outcomes"), table
            )
    raise ValueError(
        f"there is no streaming job {job_name}: the jobs are {', '.join(JOBS)}"
    )
