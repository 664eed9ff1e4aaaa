"""Exact-size random sampling that depends only on the ids and the seed, not on row order or partitioning.

Rows are selected by the 64-bit hash of their id. The hash is one-to-one on integers, so there are no ties.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    when,
    xxhash64,
)

from duecourse.storage.scratch import materialize

BITS_PER_PASS = 16


def _sampling_hash(id_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_col)


def _lookup_by_stratum(stratum_col: str, values: dict[Any, int]) -> Column:
    lookup_expr = lit(None).cast("bigint")
    for key, value in values.items():
        lookup_expr = when(col(stratum_col).eqNullSafe(key), value).otherwise(
            lookup_expr
        )
    return lookup_expr


def sample_exactly(rows: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` distinct rows uniformly without replacement, or all of them if there are fewer.

    Rows that share an id must be exact duplicates. The rows with the lowest hashes are selected. The scan is filtered
    by a hash threshold that keeps about twice the sample size, so the shuffle and sort volume depends only on
    ``size``. If too few rows pass, the threshold is raised.
    """
    # Hash twice, so the sample is independent of a split made with the same seed.
    row_hash = xxhash64(_sampling_hash(id_col, seed))
    (population_size,) = rows.agg(approx_count_distinct(id_col)).first()
    fraction = (2 * size + 1) / max(population_size, 1)
    while fraction < 1:
        candidates = materialize(
            rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct(), "shortlist"
        )
        if candidates.count() >= size:
            return candidates.orderBy(row_hash).limit(size)
        fraction *= 4
    return rows.distinct().orderBy(row_hash).limit(size)


def stratified_sample_predicate(
    rows: DataFrame, id_col: str, stratum_col: str, fraction: Fraction, seed: int
) -> Column:
    """Build a predicate that selects exactly ``fraction`` of each stratum, rounded to the nearest row.

    Ids must be unique and ``stratum_col`` must have low cardinality, like a class label. The predicate compares each
    row's hash with its stratum's threshold. The threshold is refined 16 bits per pass from a histogram of the
    hashes, so only histograms are sorted, and passes after the first read only one bucket per stratum.
    """
    row_hash = _sampling_hash(id_col, seed)
    stratum_window = Window.partitionBy(stratum_col)
    doubled_numerator = F.sum("count").over(stratum_window) * (2 * fraction.numerator)
    target_count = call_function(
        "div", doubled_numerator + fraction.denominator, lit(2 * fraction.denominator)
    )
    thresholds, candidates = {}, rows
    for shift in range(64 - BITS_PER_PASS, -1, -BITS_PER_PASS):
        bucket = shiftright(row_hash, shift)
        boundary_buckets = (
            candidates.groupBy(stratum_col, bucket.alias("cell"))
            .count()
            .withColumn(
                "missing",
                target_count
                - F.sum("count").over(stratum_window.orderBy("cell"))
                + col("count"),
            )
            .filter("missing BETWEEN 1 AND count")
            .collect()
        )
        thresholds |= {
            row[stratum_col]: ((row.cell + 1) << shift) - 1 for row in boundary_buckets
        }
        buckets_to_refine = [
            row for row in boundary_buckets if row.missing < row["count"]
        ]
        if not buckets_to_refine:
            break
        target_count = _lookup_by_stratum(
            stratum_col, {row[stratum_col]: row.missing for row in buckets_to_refine}
        )
        candidates = rows.filter(
            bucket
            == _lookup_by_stratum(
                stratum_col, {row[stratum_col]: row.cell for row in buckets_to_refine}
            )
        )
    return coalesce(row_hash <= _lookup_by_stratum(stratum_col, thresholds), lit(False))
