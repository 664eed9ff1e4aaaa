"""Evaluate logged scores against actual delivery outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, min_by, size, struct

from duecourse.functions.dates import period_start, timestamp_literal
from duecourse.ml.features import ITEM_ID_COL
from duecourse.ml.metrics import IS_CORRECT, compare_models
from duecourse.monitoring.outcomes import IS_VALID_SCORE, VERSION, get_latest_labels
from duecourse.operators.roc import roc_auc

# A summary holds this many evenly spaced quantiles, each estimated to a rank error of 1 / SUMMARY_ACCURACY.
# This bounds the CDF error at 0.0006 and the error of an AUC computed from two summaries at 0.0012,
# even when the scores are tightly clustered.
SUMMARY_QUANTILE_COUNT = 1000
SUMMARY_ACCURACY = 10_000


def compare_on_common_items(
    labelled_scores: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Return each candidate version's AUC on the items scored by all candidates. Earlier candidates win ties."""
    common_scores = (
        labelled_scores.filter(col(VERSION).isin(list(candidates)))
        .groupBy(ITEM_ID_COL, "label")
        .agg(collect_list(struct(VERSION, "score")).alias("one_per_candidate"))
        .filter(size("one_per_candidate") == len(candidates))
        .selectExpr("label", "inline(one_per_candidate)")
    )
    results = compare_models(common_scores, VERSION, candidates)
    return results.selectExpr(
        VERSION, "tp + fp + tn + fn AS item_count", "auc_roc", "is_best"
    )


def compute_weekly_performance(
    scores: DataFrame, outcomes: DataFrame, check_time: datetime
) -> DataFrame:
    """Compute metrics per model version and week of first scoring, using only data available at ``check_time``.

    Each item is evaluated on its first score, because that score leaves the most time to intervene.
    """
    check_ts = timestamp_literal(check_time)
    first_scores = (
        scores.filter(IS_VALID_SCORE)
        .filter(col("scored_at") <= check_ts)
        .groupBy(VERSION, ITEM_ID_COL)
        .agg(
            min_by("score", "scored_at").alias("score"),
            F.min("scored_at").alias("scored_at"),
        )
        .withColumn("week_start", period_start("scored_at", "week"))
    )
    scored_items = first_scores.join(
        get_latest_labels(outcomes.filter(col("reported_at") <= check_ts)),
        ITEM_ID_COL,
        "left",
    )
    sum_exprs = {
        "scored_items": "count(*)",
        "labelled_items": "count(label)",
        "score_sum": "sum(score) FILTER (WHERE label IS NOT NULL)",
        "squared_errors": "sum((score - label) * (score - label))",
        "correct": f"count_if({IS_CORRECT})",
    }
    metric_numerators = {
        "late_rate": "positives",
        "mean_score": "score_sum",
        "brier_score": "squared_errors",
        "accuracy": "correct",
    }
    return roc_auc(scored_items, [VERSION, "week_start"], sum_exprs).selectExpr(
        VERSION,
        "week_start",
        "scored_items",
        "labelled_items",
        *(
            f"try_divide({numerator}, labelled_items) AS {name}"
            for name, numerator in metric_numerators.items()
        ),
        "auc_roc",
    )


def summarize_scores(labelled_scores: DataFrame) -> DataFrame:
    """Return the exact ``item_count`` and a fixed number of score ``quantiles`` per model version and label."""
    midpoints = ", ".join(
        f"{(i + 0.5) / SUMMARY_QUANTILE_COUNT}D" for i in range(SUMMARY_QUANTILE_COUNT)
    )
    return labelled_scores.groupBy(VERSION, "label").agg(
        count("*").alias("item_count"),
        expr(
            f"percentile_approx(score, array({midpoints}), {SUMMARY_ACCURACY}) AS quantiles"
        ),
    )


def estimate_auc_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate each version's AUC by ranking the score quantiles of late items against those of non-late items."""
    quantile_scores = summaries.selectExpr(
        VERSION, "label", "item_count", "posexplode(quantiles) AS (place, score)"
    )
    count_exprs = {
        "late_items": "sum(if(place = 0 AND label = 1, item_count, 0))",
        "not_late_items": "sum(if(place = 0 AND label = 0, item_count, 0))",
    }
    return roc_auc(quantile_scores, [VERSION], count_exprs).selectExpr(
        VERSION, *count_exprs, "auc_roc AS approx_auc"
    )
