"""Helpers for starting streaming queries and writing their micro-batches to tables exactly once.

Write cost is proportional to batch size: each batch adds a folder to the table, and folders are merged by key on read.
The newest folders are periodically compacted into one, which keeps both folder count and write amplification low.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duecourse.session import session_defaults
from duecourse.storage.paths import SharedPath
from duecourse.storage.warehouse import MERGE_QUERY, UNPARTITIONED, Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MIN_FOLDERS_TO_COMPACT = 4

_start_lock = threading.Lock()


def start_stream(writer: DataStreamWriter, location: SharedPath) -> StreamingQuery:
    """Start a query that processes all data that has arrived since the last run, then stops.

    The checkpoint is stored under the output ``location`` to keep the two in sync. A query copies the session config
    at startup, so the state store settings are applied only during startup, and only if not already configured.
    """
    with _start_lock, session_defaults(location.spark, STATE_SETTINGS):
        return writer.trigger(availableNow=True).start(
            checkpointLocation=(location / "checkpoint").uri
        )


def select_folders_to_compact(folder_sizes: Mapping[str, int]) -> list[str]:
    """Return the first folder no larger than all newer ones combined, plus those folders. Expects oldest first."""
    folders = list(folder_sizes)
    remaining_bytes = sum(folder_sizes.values())
    for index, folder in enumerate(folders[: 1 - MIN_FOLDERS_TO_COMPACT]):
        remaining_bytes -= folder_sizes[folder]
        if folder_sizes[folder] <= remaining_bytes:
            return folders[index:]
    return []


def write_batch(
    table: Table, rows: DataFrame, batch_id: int, merge_query: str | None = None
) -> None:
    """Append a micro-batch to ``table``, or upsert it if ``merge_query`` is given.

    The query reduces ``{rows}`` to one row per key, and must give the same result when reapplied to its own output.
    The batch ID is committed atomically with the data, so retrying a batch after a crash is idempotent.
    A retried batch is still evaluated, because streaming state is only saved when the batch is consumed.
    """

    def merge_by_key(df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(merge_query, rows=df) if merge_query else df

    def stage_folder(df: DataFrame) -> dict[str, int]:
        folder = table.stage(df)[UNPARTITIONED]
        return {folder: (table.location / folder).size()}

    changes = merge_by_key(rows)
    staged_sizes = stage_folder(changes)
    version = table.current()
    if version.properties.get("batch_id", -1) >= batch_id:
        return
    folder_sizes = (
        version.properties.get("folder_bytes")
        or dict.fromkeys(version.folders.values(), 0)
    ) | staged_sizes
    if folders_to_compact := select_folders_to_compact(folder_sizes):
        retained_sizes = {
            folder: size
            for folder, size in folder_sizes.items()
            if folder not in folders_to_compact
        }
        folder_sizes = retained_sizes | stage_folder(
            merge_by_key(table.scan(folders_to_compact, changes.schema))
        )
    properties = {
        "batch_id": batch_id,
        "folder_bytes": folder_sizes,
        MERGE_QUERY: merge_query,
    }
    table.commit(
        changes.schema, {folder: folder for folder in folder_sizes}, properties
    )


def start_upserts(stream: DataFrame, table: Table, merge_query: str) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch into ``table``."""
    sink = partial(write_batch, table, merge_query=merge_query)
    return start_stream(
        stream.writeStream.outputMode("update").foreachBatch(sink), table.location
    )


def start_appends(stream: DataFrame, table: Table) -> StreamingQuery:
    """Start a streaming query that appends each micro-batch to ``table``."""
    return start_stream(
        stream.writeStream.outputMode("append").foreachBatch(
            partial(write_batch, table)
        ),
        table.location,
    )
