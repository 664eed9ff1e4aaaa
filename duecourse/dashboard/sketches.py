"""Approximate distinct counts for any filter combination, using stored, mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from duecourse.session import session_defaults
from duecourse.storage.warehouse import Table

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14

# By default a task falls back to sort-based aggregation beyond 128 groups. 4096 sketches take 64 MB.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def write_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, table: Table
) -> DataFrame:
    """Write and return the ``row_count`` and a ``sketch`` of non-null ``value_col`` values, grouped by ``keys``."""
    hashed = when(col(value_col).isNotNull(), xxhash64(value_col))
    sketch = hll_sketch_agg(hashed, SKETCH_BITS)
    with session_defaults(df.sparkSession, SKETCH_SETTINGS):
        table.replace(
            df.groupBy(*keys).agg(count("*").alias("row_count"), sketch.alias("sketch"))
        )
    return table.read()


def estimate_all_grains(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into a ``row_count`` and a distinct-count ``estimate`` for every subset of ``keys``.

    Rolled-up keys are null and have their bit set in the ``grouping_id`` bitmask.
    """
    merged_df = sketches_df.cube(*keys).agg(
        grouping_id().alias("grouping_id"),
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on insertion order. A self-union forces the register-based
    # estimator, which depends only on the set of values.
    return merged_df.withColumn(
        "estimate", hll_sketch_estimate(hll_union("sketch", "sketch"))
    ).drop("sketch")
