"""Tests for crash recovery and time window boundaries in streaming jobs."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from duecourse.plans.database import publish_database
from duecourse.sources.csv_archive import get_malformed_records
from duecourse.sources.feeds import ORDERS
from duecourse.sources.schemas import RAW_ORDERS, RISK_SCORES, SOURCE_SCHEMAS
from duecourse.sources.tables import Sources
from duecourse.storage.warehouse import Table
from duecourse.streaming import inbox as inboxes
from duecourse.streaming.figures import start_daily_delivery
from duecourse.streaming.inbox import read_inbox, replay
from duecourse.streaming.ingest import start_order_ingest
from duecourse.streaming.risk import start_score_matching
from duecourse.streaming.sinks import (
    write_batch,
    select_folders_to_compact,
    start_appends,
)
from tests.rows import make_archive_rows, to_csv_lines, make_late_item, make_order_item
from tests.support import assert_rows_equal, make_source_df

SCORED_AT = datetime(2026, 3, 4, 23, 30)
TOTALS_MERGE_QUERY = "SELECT id, sum(amount) AS amount FROM {rows} GROUP BY id"


@pytest.fixture(params=[False, True], ids=["before the commit", "after the commit"])
def crash_in(request, monkeypatch):
    """Return a context manager that makes commits to the given table raise and expects the stream to fail."""

    @contextmanager
    def inject_commit_failure(target_table):
        def fail_commit(table, *args, original_commit=Table.commit):
            if request.param or table != target_table:
                original_commit(table, *args)
            if table == target_table:
                raise OSError("storage is away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="storage is away"
        ):
            patch.setattr(Table, "commit", fail_commit)
            yield

    return inject_commit_failure


def score(item_id, **overrides):
    return {
        "order_item_id": item_id,
        "model_version": "v2",
        "scored_at": SCORED_AT,
        "score": 0.5,
    } | overrides


def make_outcome(item_id, **overrides):
    return {
        "order_item_id": item_id,
        "reported_at": SCORED_AT + timedelta(1),
        "late_delivery_risk": 0,
    } | overrides


def deliver_to_inbox(warehouse, source, rows):
    make_source_df(warehouse.spark, source, rows).write.mode("append").parquet(
        (warehouse.root / "inbox" / source).uri
    )
    return read_inbox(warehouse.root / "inbox" / source, SOURCE_SCHEMAS[source])


def test_batch_is_counted_exactly_once_after_crash(warehouse, crash_in):
    table = warehouse.table("daily_delivery")

    def deliver_and_run(*rows):
        start_daily_delivery(
            deliver_to_inbox(warehouse, "raw_supply_chain", rows), table
        ).awaitTermination()

    deliver_and_run(make_order_item(1))
    with crash_in(table):
        deliver_and_run(make_order_item(1), make_late_item(2))
    deliver_and_run(make_late_item(2), make_order_item(3))
    assert_rows_equal(
        table.read().select("total_order_items", "late_items", "total_sales"),
        [(3, 1, 300.0)],
    )


def test_joined_rows_are_appended_exactly_once_after_crash(warehouse, crash_in):
    table = warehouse.table("pairs")

    def deliver_and_run(scores, outcomes):
        streams = deliver_to_inbox(warehouse, "risk_scores", scores), deliver_to_inbox(
            warehouse, "delivery_outcomes", outcomes
        )
        start_score_matching(*streams, table).awaitTermination()

    with crash_in(table):
        deliver_and_run([score(1), score(2)], [make_outcome(1)])
    deliver_and_run([score(1)], [make_outcome(2)])
    assert_rows_equal(table.read().select("order_item_id"), [(1,), (2,)])


def test_ingest_crash_between_table_commits_causes_no_data_loss_or_duplicates(
    warehouse, crash_in
):
    items_table = warehouse.table("items")
    malformed_table = warehouse.table("broken")

    def deliver_and_run(day, *rows):
        records = make_archive_rows(
            f"data/2026-02-0{day}", "orders.csv", to_csv_lines(ORDERS, rows)
        )
        start_order_ingest(
            deliver_to_inbox(warehouse, ORDERS.archive, records),
            items_table,
            malformed_table,
        ).awaitTermination()

    with crash_in(malformed_table):
        deliver_and_run(2, make_order_item(1, sales=2.0), "cut,short")
    deliver_and_run(
        1, "cut,short", make_order_item(1, sales=1.0), make_order_item(2, sales=1.0)
    )
    assert_rows_equal(
        items_table.read().select("order_item_id", "sales"), [(1, 2.0), (2, 1.0)]
    )
    assert_rows_equal(
        malformed_table.read().select("folder", "line_no"),
        [("data/2026-02-01", 1), ("data/2026-02-02", 2)],
    )


def test_small_batches_are_visible_to_all_readers_without_rewriting_base_data(
    spark, warehouse
):
    table = warehouse.table("totals")
    write_batch(
        table,
        spark.range(200_000).selectExpr("id", "10L AS amount"),
        0,
        TOTALS_MERGE_QUERY,
    )
    (base_folder,) = table.current().folders
    for batch_id in range(1, 7):
        write_batch(
            table,
            spark.range(1).selectExpr("id", "1L AS amount"),
            batch_id,
            TOTALS_MERGE_QUERY,
        )
    folder_sizes = table.current().properties["folder_bytes"]
    assert len(folder_sizes) <= 4 and folder_sizes[base_folder] > 0.99 * sum(
        folder_sizes.values()
    )

    publish_database(warehouse, "streamed")
    for df in (warehouse["totals"], spark.newSession().table("streamed.totals")):
        assert_rows_equal(df.groupBy("amount").count(), [(10, 199_999), (16, 1)])


def test_compaction_bounds_folder_count_and_write_amplification():
    folder_sizes, rewritten_bytes = {}, 0
    for batch_id in range(10_000):
        folder_sizes[f"batch {batch_id}"] = 1
        if folders_to_compact := select_folders_to_compact(folder_sizes):
            folder_sizes[f"compacted {batch_id}"] = sum(
                map(folder_sizes.pop, folders_to_compact)
            )
            rewritten_bytes += folder_sizes[f"compacted {batch_id}"]
        assert len(folder_sizes) <= 16
    assert rewritten_bytes < 10 * 10_000


def test_replay_splits_large_deliveries_into_bounded_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(inboxes, "MAX_BYTES_PER_BATCH", 1)
    table = warehouse.table("copied")
    df = spark.range(0, 300, 1, 3)
    replay(partial(start_appends, table=table), df, deliveries=2)
    assert table.current().number == 6
    assert_rows_equal(table.read(), df)


def test_score_matching_distributes_skewed_key_across_tasks(spark, warehouse):
    scores = [
        score(n if n % 3 else 0, scored_at=SCORED_AT - timedelta(seconds=n))
        for n in range(3000)
    ]
    source_dfs = make_source_df(spark, "risk_scores", scores), make_source_df(
        spark, "delivery_outcomes", map(make_outcome, range(3000))
    )
    table = warehouse.table("pairs")
    replay(partial(start_score_matching, table=table), *source_dfs, deliveries=1)
    assert_rows_equal(table.read().select(RISK_SCORES.names), source_dfs[0])
    counts_by_task_df = (
        table.read().filter("order_item_id = 0").groupBy("_metadata.file_name").count()
    )
    assert (
        counts_by_task_df.count() >= 4
        and counts_by_task_df.groupBy().max("count").first()[0] < 450
    )


def test_ingest_preserves_loaded_columns_and_reports_malformed_records(
    spark, awkward_dir, warehouse
):
    items_table = warehouse.table("items")
    malformed_table = warehouse.table("broken")
    records_df = Sources(spark, awkward_dir)[ORDERS.archive]
    replay(
        partial(start_order_ingest, items=items_table, broken=malformed_table),
        records_df,
        deliveries=2,
    )
    assert set(items_table.read().columns) == {
        *RAW_ORDERS.names,
        "folder",
        "file_name",
        "line_no",
        "first_folder",
    }
    assert_rows_equal(
        malformed_table.read(),
        get_malformed_records(records_df.filter("folder != 'data'"), ORDERS).drop(
            "feed"
        ),
    )


def test_outcomes_match_within_inclusive_seven_day_window_after_scoring(
    spark, warehouse
):
    # The window spans a daylight saving time transition in the session time zone.
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    outcomes = [
        make_outcome(1, reported_at=SCORED_AT + delay)
        for delay in (-microsecond, timedelta(), week, week + microsecond)
    ]
    table = warehouse.table("pairs")
    source_dfs = make_source_df(
        spark, "risk_scores", [score(1), score(1)]
    ), make_source_df(spark, "delivery_outcomes", outcomes)
    replay(partial(start_score_matching, table=table), *source_dfs, deliveries=1)
    assert_rows_equal(
        table.read().select("reported_at", "is_correct"),
        [(SCORED_AT, True), (SCORED_AT + week, True)],
    )
