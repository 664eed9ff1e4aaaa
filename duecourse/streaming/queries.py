"""Entry points that replay the tables in ``data_dir`` through a streaming job and return its output table.

Each replay starts with empty state in a new scratch warehouse. To process live inboxes, see ``duecourse stream``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecourse.ml.scoring import read_ensemble
from duecourse.sources.tables import Sources
from duecourse.storage.warehouse import Warehouse
from duecourse.streaming import figures
from duecourse.streaming.inbox import replay
from duecourse.streaming.ingest import filter_dated_records, start_order_ingest
from duecourse.streaming.risk import start_item_risk, start_score_matching


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dated order drops as a stream and upsert each item's latest version into one table."""
    warehouse = Warehouse.at(spark, None)
    items_table = warehouse.table("live_order_items")
    errors_table = warehouse.table("live_order_items_broken")
    records = filter_dated_records(Sources(spark, data_dir)["order_csv_records"])
    replay(partial(start_order_ingest, items=items_table, broken=errors_table), records)
    detail_columns = (
        "order_status",
        "delivery_status",
        "late_delivery_risk",
        "order_city",
        "sales",
    )
    return items_table.read().select(
        "order_item_id", "folder", "first_folder", *detail_columns
    )


def stream_hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of page views into hourly visit and distinct visitor counts per department."""
    table = Warehouse.at(spark, None).table("hourly_visits")
    visits = Sources(spark, data_dir)["raw_web_traffic"].select(
        *figures.HOURLY_VISIT_INPUTS
    )
    replay(partial(figures.start_hourly_visits, table=table), visits)
    return table.read()


def stream_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a deduplicated stream of order items into daily delivery metrics per shipping mode and market."""
    table = Warehouse.at(spark, None).table("daily_delivery")
    orders = Sources(spark, data_dir)["raw_supply_chain"].select(
        *figures.DAILY_DELIVERY_INPUTS
    )
    replay(partial(figures.start_daily_delivery, table=table), orders)
    return table.read()


def stream_open_order_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of open items with the stored model and track each item's current and peak risk."""
    sources = Sources(spark, data_dir)
    table = Warehouse.at(spark, None).table("item_risk")
    ensemble = read_ensemble(sources["model_nodes"])
    snapshots = sources["open_orders"].select(
        "order_item_id", "snapshot_date", *ensemble.features
    )
    replay(partial(start_item_risk, ensemble=ensemble, table=table), snapshots)
    return table.read()


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and delivery outcome streams to evaluate predictions as their labels arrive."""
    sources = Sources(spark, data_dir)
    table = Warehouse.at(spark, None).table("judged_scores")
    replay(
        partial(start_score_matching, table=table),
        sources["risk_scores"],
        sources["delivery_outcomes"],
    )
    return table.read()
