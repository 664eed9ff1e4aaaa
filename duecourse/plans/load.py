"""Load a daily CSV drop into the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from duecourse.operators.rows import union_all
from duecourse.session import run_concurrently
from duecourse.sources.csv_files import Layout, locate_parse_errors, read_fields
from duecourse.sources.drops import DropZone, choose_folder
from duecourse.sources.feeds import DEFAULT_FOLDER, FEEDS, Feed, apply_types
from duecourse.storage.catalog import list_databases, register_table
from duecourse.storage.warehouse import UNPARTITIONED, Table, Warehouse

log = logging.getLogger(__name__)

# Each header layout adds a branch to the query plan. Drops with more layouts than this are written in several jobs.
LAYOUTS_PER_WRITE = 16

PROVENANCE_SCHEMA = "path string, position bigint, fault string"


@dataclass(frozen=True)
class LoadResult:
    """Source folder and record counts for a single feed load."""

    table_name: str
    folder_used: str
    fell_back: bool
    records_read: int
    records_broken: int
    table_rows: int


def _stage_records(
    layouts: Sequence[Layout], feed: Feed, table: Table
) -> tuple[dict[str, str], int, int]:
    """Parse, count and stage the records in one pass without a shuffle.

    Returns the uncommitted folders of the valid (``sound``) and malformed (``broken``) records, the total record
    count and the malformed record count.
    """
    staging_folder = table.new_folder()
    staged_folders = {}
    read_count = 0
    malformed_count = 0
    for batch in batched(layouts, LAYOUTS_PER_WRITE):
        records_df = apply_types(
            union_all(
                read_fields(table.location.spark, layout, feed) for layout in batch
            ),
            feed,
        )
        metrics = Observation()
        records_df = records_df.observe(
            metrics, count("*").alias("read"), count("fault").alias("broken")
        )
        staged_folders = table.stage(
            records_df,
            expr("if(fault IS NULL, 'sound', 'broken')"),
            rebalance=False,
            into=staging_folder,
        )
        read_count = read_count + metrics.get["read"]
        malformed_count = malformed_count + metrics.get["broken"]
    return staged_folders, read_count, malformed_count


def load_feed(
    drops: DropZone, feed: Feed, run_date: date | None, warehouse: Warehouse
) -> LoadResult:
    """Overwrite the feed's raw table with the day's valid records, and ``<table>_broken`` with the parse errors.

    The new version is committed only if the staged row count matches the number of valid records. The table is then
    re-registered in every database the warehouse is published under, so their staging views update immediately.
    """
    table = warehouse.table(feed.table)
    source_folder, layouts = choose_folder(drops, feed, run_date)
    staged_folders, read_count, malformed_count = _stage_records(layouts, feed, table)

    valid_folders = (
        {UNPARTITIONED: staged_folders["sound"]} if "sound" in staged_folders else {}
    )
    row_count = table.scan(valid_folders.values(), feed.schema).count()
    if row_count != read_count - malformed_count:
        raise OSError(
            f"{feed.table}: {read_count - malformed_count} sound records, but {row_count} written"
        )
    provenance_df = table.scan(
        staged_folders.values(), StructType.fromDDL(PROVENANCE_SCHEMA)
    )
    errors_df = locate_parse_errors(
        provenance_df if malformed_count else provenance_df.limit(0)
    )
    warehouse.publish(
        f"{feed.table}_broken",
        errors_df.select(lit(source_folder).alias("folder"), "*"),
    )
    table.commit(feed.schema, valid_folders)
    for database in list_databases(warehouse):
        register_table(warehouse, database, feed.table)

    log.info(
        "loaded %d rows into %s from %s; %d records are broken",
        row_count,
        feed.table,
        source_folder,
        malformed_count,
    )
    return LoadResult(
        feed.table,
        source_folder,
        run_date is not None and source_folder == DEFAULT_FOLDER,
        read_count,
        malformed_count,
        row_count,
    )


def load_drop(
    drops: DropZone, run_date: date | None, warehouse: Warehouse
) -> list[LoadResult]:
    """Overwrite both raw tables from the folder for ``run_date``, falling back to the default folder."""
    return run_concurrently(
        warehouse.spark, lambda feed: load_feed(drops, feed, run_date, warehouse), FEEDS
    )
