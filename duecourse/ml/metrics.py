"""Binary classification metrics. Inputs have a ``score`` from 0 to 1 and a ``label``, where 1 means late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc_nulls_last, expr, row_number

from duecourse.functions.numbers import percent, probability_bin
from duecourse.ml.features import LABEL_COL
from duecourse.operators.roc import roc_auc
from duecourse.sources.tables import inline_table

# An item is predicted late if its score exceeds this threshold.
LATE_THRESHOLD = 0.5
PREDICTED_LATE = f"score > {LATE_THRESHOLD}"
IS_CORRECT = f"({PREDICTED_LATE}) = (label = 1)"

METRICS = ("accuracy", "precision", "recall", "f1_score", "auc_roc")
HISTOGRAM_BINS = 50

# Columns required to evaluate a training job's test predictions.
TEST_PREDICTIONS_SCHEMA = (
    f"model_used string, late_probability double, actual_{LABEL_COL} int"
)


def predictions_to_scores(predictions: DataFrame) -> DataFrame:
    """Map a training job's test predictions to the metric input columns: ``model``, ``score`` and ``label``."""
    return predictions.selectExpr(
        "model_used AS model",
        "late_probability AS score",
        f"actual_{LABEL_COL} AS label",
    )


def compute_classification_metrics(scores: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion matrix counts and the five metrics per ``group_col``. Ratios with a zero denominator are 0."""
    ratios = {
        "accuracy": ("tp + tn", "tp + fp + tn + fn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    }
    count_exprs = {
        "tp": f"count_if({PREDICTED_LATE} AND label = 1)",
        "fp": f"count_if({PREDICTED_LATE} AND label = 0)",
    }
    return (
        roc_auc(scores, [group_col], count_exprs)
        .selectExpr(
            group_col,
            "tp",
            "fp",
            "negatives - fp AS tn",
            "positives - tp AS fn",
            "auc_roc",
        )
        .withColumns(
            {
                name: expr(f"coalesce(try_divide({num}, {denom}), 0)")
                for name, (num, denom) in ratios.items()
            }
        )
        .select(group_col, "tp", "fp", "tn", "fn", *METRICS)
    )


def compare_models(
    scores: DataFrame, model_col: str, candidates: Sequence[str]
) -> DataFrame:
    """Return one row of metrics per candidate model, including those without scores.

    ``is_best`` marks the highest ``auc_roc``. Ties go to the candidate listed first.
    """
    candidates_df = inline_table(
        scores.sparkSession,
        list(enumerate(candidates)),
        f"preference int, {model_col} string",
    )
    metrics_df = candidates_df.join(
        compute_classification_metrics(scores, model_col), model_col, "left"
    )
    rank_window = Window.orderBy(desc_nulls_last("auc_roc"), "preference")
    return (
        metrics_df.fillna(0, [name for name in metrics_df.columns if name != "auc_roc"])
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("preference")
    )


def summarize_accuracy(scores: DataFrame, model_col: str) -> DataFrame:
    """Return the test row count, correct prediction count and accuracy percentage per model."""
    return (
        scores.groupBy(model_col)
        .agg(
            count("*").alias("test_rows"),
            expr(f"count_if({IS_CORRECT}) AS correct_rows"),
        )
        .withColumn("accuracy_pct", percent("correct_rows", "test_rows"))
    )


def compute_score_histogram(
    scores: DataFrame, model_col: str, *extra_aggs: Column, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the item count and any ``extra_aggs`` per model, score bin and actual label."""
    group_keys = (
        model_col,
        probability_bin("score", bins).alias("bin"),
        col("label").alias("actual_label"),
    )
    return scores.groupBy(*group_keys).agg(count("*").alias("item_count"), *extra_aggs)
