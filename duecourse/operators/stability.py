"""Population stability index (PSI), a measure of distribution drift from a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, log, struct

from duecourse.operators.rows import join_totals

# Bin shares are clipped to this minimum, so an empty bin contributes a large but finite PSI term.
MIN_SHARE = 0.0001
DRIFT_THRESHOLD = 0.2


def _psi_term(current_share: Column, baseline_share: Column) -> Column:
    current = greatest(current_share, lit(MIN_SHARE))
    baseline = greatest(baseline_share, lit(MIN_SHARE))
    return (current - baseline) * log(current / baseline)


def _with_shares(histograms: DataFrame, keys: list[str]) -> DataFrame:
    """Add each bin's ``share`` of its histogram. Totals are joined back, so a histogram need not fit in one task."""
    totals = histograms.groupBy(*keys).agg(F.sum("count").alias("total"))
    return join_totals(histograms, totals, keys).withColumn(
        "share", col("count") / col("total")
    )


def compute_psi(
    baseline: DataFrame,
    current: DataFrame,
    group_col: str,
    period_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``item_count``, any ``extra_aggs`` over the bins, ``psi`` and ``drifted`` per group and period.

    Both inputs are histograms with a nullable ``bin`` and a ``count``; ``current`` has one histogram per period.
    The contribution of baseline bins missing from a period is the sum of all empty-bin terms minus those of the bins
    present. This avoids a cross join of periods and bins. Both inputs are read more than once.
    """
    expected = _with_shares(baseline, [group_col]).select(
        group_col,
        struct("bin").alias("bin"),
        col("share").alias("baseline_share"),
        _psi_term(lit(0.0), col("share")).alias("if_empty"),
    )
    empty_bin_totals = expected.groupBy(group_col).agg(
        F.sum("if_empty").alias("if_all_empty"), count("*").alias("bins")
    )
    observed = _with_shares(current, [group_col, period_col]).withColumn(
        "bin", struct("bin")
    )
    missing_bins_psi = expr(
        "if(count(if_empty) < max(bins), max(if_all_empty) - coalesce(sum(if_empty), 0), 0)"
    )
    psi = F.sum(_psi_term(col("share"), col("baseline_share"))) + missing_bins_psi
    return (
        join_totals(
            observed.join(expected, [group_col, "bin"], "left"),
            empty_bin_totals,
            group_col,
        )
        .groupBy(group_col, period_col)
        .agg(F.sum("count").alias("item_count"), *extra_aggs, psi.alias("psi"))
        .withColumn("drifted", col("psi") > DRIFT_THRESHOLD)
    )
