"""Incrementally update tables from daily snapshots, rewriting only the partitions that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr

from duecourse.functions.partitions import id_partition, month_partition
from duecourse.models.reports import BUSINESS_LINE_COLUMNS, build_delivery_report
from duecourse.operators.rows import latest_per_key
from duecourse.sources.csv_archive import RECORD_KEY
from duecourse.storage.scratch import materialize
from duecourse.storage.warehouse import Table

ITEM_ID_COL = "order_item_id"

# Input columns of the delivery report, excluding the month.
REPORT_INPUT_COLUMNS = (
    "shipping_mode",
    *BUSINESS_LINE_COLUMNS,
    "order_id",
    "late_delivery_risk",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "sales",
    "benefit_per_order",
    "order_item_profit_ratio",
)


def deduplicate_snapshot(records_df: DataFrame) -> DataFrame:
    """Deduplicate a drop's valid records by item ID, keeping the last by file and line. Null IDs are excluded."""
    return latest_per_key(
        records_df.filter(f"{ITEM_ID_COL} IS NOT NULL"), [ITEM_ID_COL], RECORD_KEY
    ).drop(*RECORD_KEY)


def merge_snapshot(table: Table, snapshot_df: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes so that ``table`` matches ``snapshot_df``; return each item's ``change``.

    The merge is idempotent: merging the same snapshot again writes nothing.
    """
    if not table.exists():
        table.replace(snapshot_df, id_partition(ITEM_ID_COL))
        return table.read().selectExpr(ITEM_ID_COL, "'inserted' AS change")
    change_expr = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
        "WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change"
    )
    diff_df = table.read().selectExpr(ITEM_ID_COL, "struct(*) AS old")
    diff_df = diff_df.join(
        snapshot_df.selectExpr(ITEM_ID_COL, "struct(*) AS new"), ITEM_ID_COL, "full"
    )
    changes_df = materialize(
        diff_df.selectExpr(ITEM_ID_COL, change_expr, "if(old = new, NULL, new) AS new"),
        "item-changes",
    )

    modified_df = changes_df.filter("change != 'unchanged'")
    if affected_partitions := [
        name
        for (name,) in modified_df.select(id_partition(ITEM_ID_COL))
        .distinct()
        .collect()
    ]:
        unchanged_df = table.read(affected_partitions).join(
            modified_df.select(ITEM_ID_COL), ITEM_ID_COL, "left_anti"
        )
        upserts_df = modified_df.filter("change != 'deleted'").select("new.*")
        table.replace_partitions(
            unchanged_df.unionByName(upserts_df),
            id_partition(ITEM_ID_COL),
            cleared=affected_partitions,
        )
    return changes_df.select(ITEM_ID_COL, "change")


def _row_hash(seed: int) -> Column:
    """Hash a row's report input columns.

    Spark's hash skips nulls, so null flags are hashed too; otherwise (1, null) would collide with (null, 1).
    """
    hash_args = ", ".join(
        f"{column}, isnull({column})" for column in REPORT_INPUT_COLUMNS
    )
    return expr(f"cast(xxhash64({seed}, {hash_args}) AS decimal(28, 0))")


def compute_month_fingerprints(fact_df: DataFrame) -> dict[str, str]:
    """Return an order-independent fingerprint of each month's report inputs: row count and two sums of 64-bit hashes."""
    fingerprint = concat_ws(":", count("*"), F.sum(_row_hash(1)), F.sum(_row_hash(2)))
    return dict(
        fact_df.groupBy(month_partition("order_month")).agg(fingerprint).collect()
    )


def update_delivery_report(table: Table, fact_df: DataFrame) -> list[str]:
    """Update the delivery report in ``table`` from ``fact_df`` and return the months that were rewritten or removed.

    Fingerprints are committed together with the report, so change detection does not need the previous snapshot,
    and only the rows of changed months are shuffled.
    """
    old_fingerprints = table.current().properties.get("month_fingerprints", {})
    new_fingerprints = compute_month_fingerprints(fact_df)
    restated_months = sorted(
        month
        for month in {*table.current().folders, *new_fingerprints}
        if old_fingerprints.get(month, "") != new_fingerprints.get(month)
    )
    if restated_months or not table.exists():
        partition_col = month_partition("order_month")
        report_df = build_delivery_report(
            fact_df.filter(partition_col.isin(restated_months))
        )
        table.replace_partitions(
            report_df,
            partition_col,
            cleared=restated_months,
            properties={"month_fingerprints": new_fingerprints},
        )
    return restated_months
