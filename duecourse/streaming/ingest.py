"""Streaming ingestion of records from dated order drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from duecourse.sources.csv_archive import RECORD_KEY, parse_records
from duecourse.sources.feeds import DEFAULT_FOLDER, ORDERS
from duecourse.storage.warehouse import Table
from duecourse.streaming.sinks import write_batch, start_stream

_DETAIL_COLUMNS = [
    *RECORD_KEY,
    *(name for name in ORDERS.schema.names if name != "order_item_id"),
]

LATEST_VERSION_MERGE_QUERY = f"""
SELECT order_item_id, first_folder, newest.*
FROM (
    SELECT order_item_id, min(first_folder) AS first_folder,
        max_by(struct({", ".join(_DETAIL_COLUMNS)}), struct({", ".join(RECORD_KEY)})) AS newest
    FROM {{rows}}
    GROUP BY order_item_id
)
"""


def filter_dated_records(records: DataFrame) -> DataFrame:
    return records.filter(col("folder") != DEFAULT_FOLDER)


def start_order_ingest(
    records: DataFrame, items: Table, broken: Table
) -> StreamingQuery:
    """Upsert each item's latest valid record into ``items``, and log malformed records to ``broken``.

    Records are ordered by folder, file and line, not by arrival time. Items missing from later drops are not deleted.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch_df, ORDERS).persist()
        try:
            valid = parsed.filter("fault IS NULL AND order_item_id IS NOT NULL")
            write_batch(
                items,
                valid.withColumn("first_folder", col("folder")),
                batch_id,
                LATEST_VERSION_MERGE_QUERY,
            )
            write_batch(
                broken,
                parsed.filter("fault IS NOT NULL").select(*RECORD_KEY, "fault"),
                batch_id,
            )
        finally:
            parsed.unpersist()

    return start_stream(
        filter_dated_records(records).writeStream.foreachBatch(ingest_batch),
        items.location,
    )
