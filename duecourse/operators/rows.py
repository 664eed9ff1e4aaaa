"""Helpers for deduplicating, unioning, joining and ranking rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import last, lit, max_by, min_by, row_number, struct

UNBOUNDED_PARTITION_COUNT = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(totals)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before expensive per-row work, where size-based partitioning gives too few tasks."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("chosen")).select(*keys, "chosen.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def rank_summary(
    summary: DataFrame, rank_col: str, *order_by: Column | str, top: int | None = None
) -> DataFrame:
    """Number rows from 1 by ``order_by``, inserting ``rank_col`` as the second column.

    Without ``top``, use this only on small summaries, such as one row per market or department. With ``top``, each
    task emits only its own top rows, so the input can be any size.
    """
    if top is not None:
        summary = summary.orderBy(*order_by).limit(top)
    key, *measures = summary.columns
    return summary.select(
        key, row_number().over(Window.orderBy(*order_by)).alias(rank_col), *measures
    )


def join_totals(
    df: DataFrame, totals: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Left join ``df`` to an aggregate with one row per ``join_key``, handling skew from hot or null keys.

    By default, Spark reuses the aggregate's partitioning for the join, and adaptive query execution cannot split
    those partitions. A no-op coalesce hides that partitioning. This costs an extra shuffle of the totals but enables
    skew join optimization, and Spark can still eliminate the join if a query uses none of the totals.
    """
    return df.join(totals.coalesce(UNBOUNDED_PARTITION_COUNT), join_key, "left")


def join_as_of(
    df: DataFrame, history: DataFrame, join_key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add the latest non-null ``value_col`` from ``history`` for each row's key, at or before its ``time_col``.

    Both sides are unioned and forward-filled per key, which avoids join fan-out. Callers first reduce both to one
    row per key and period, so each window partition is bounded by the number of periods.
    """
    timeline = union_all(
        [
            history.select(join_key, time_col, value_col, lit(False).alias("is_row")),
            df.withColumn("is_row", lit(True)),
        ]
    )
    fill_window = (
        Window.partitionBy(join_key)
        .orderBy(time_col, "is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            value_col, last(value_col, ignorenulls=True).over(fill_window)
        )
        .filter("is_row")
        .drop("is_row")
    )
