"""Prioritize open orders for intervention by expected late sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from duecourse.ml.features import ITEM_ID_COL
from duecourse.monitoring.outcomes import VERSION, get_daily_scores
from duecourse.operators.rows import join_as_of

QUEUE_LENGTH = 10


def prioritize_orders(
    open_orders: DataFrame, scores: DataFrame, version: str, top: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the ``top`` orders by expected late sales for each day and market.

    Each item uses its latest score from ``version`` as of the end of that day. Spark limits the ranking to ``top``
    rows within each task before the shuffle, so a large market does not become a bottleneck.
    """
    items = open_orders.filter("market IS NOT NULL").select(
        ITEM_ID_COL, "snapshot_date", "market", "order_id", "sales"
    )
    score_history = get_daily_scores(
        scores.filter(col(VERSION) == version)
    ).withColumnRenamed("score_date", "snapshot_date")
    rounded_late_sales = F.round("expected_late_sales", 6)
    priority_window = Window.partitionBy("snapshot_date", "market").orderBy(
        rounded_late_sales.desc(), "order_id"
    )
    return (
        join_as_of(
            items.distinct(), score_history, ITEM_ID_COL, "snapshot_date", "score"
        )
        .filter("score IS NOT NULL")
        .groupBy("snapshot_date", "market", "order_id")
        .agg(
            count("*").alias("item_count"),
            F.max("score").alias("max_score"),
            expr("sum(score * coalesce(sales, 0)) AS expected_late_sales"),
        )
        .withColumn("priority", row_number().over(priority_window))
        .filter(col("priority") <= top)
        .select(
            "snapshot_date",
            "market",
            "order_id",
            "priority",
            "item_count",
            "max_score",
            "expected_late_sales",
        )
    )
