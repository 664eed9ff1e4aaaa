"""Panels for the dashboard's model page, built from the tables published by the latest training job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from duecourse.ml.metrics import (
    summarize_accuracy,
    predictions_to_scores,
    compute_score_histogram,
)
from duecourse.operators.rows import union_all
from duecourse.sources.tables import Tables
from duecourse.storage.warehouse import Warehouse

# Maps each chart to its panel table and the expressions for its series, label, item count and plotted value.
CHARTS = {
    "effects": ("model_effects", "feature", "feature_value", "item_count", "mean_shap"),
    "importance": (
        "model_importance",
        "feature",
        "'all'",
        "item_count",
        "mean_abs_shap",
    ),
    "histogram": (
        "probability_histogram",
        "actual_label",
        "bin",
        "item_count",
        "mean_probability",
    ),
    "accuracy": ("prediction_accuracy", "'all'", "'all'", "test_rows", "accuracy_pct"),
}


def _summarize(attributions: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
    grouped = attributions.groupBy(col("model_used").alias("model"), *keys)
    return grouped.agg(count("*").alias("item_count"), *map(expr, agg_exprs))


def publish_model_panels(
    predictions: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite each model panel table, without training or scoring a model.

    Accuracy and the histogram are computed from the test ``predictions``. Feature effects and importance are published
    if the warehouse has ``test_attributions``, and the candidate feature ranking if feature selection has run.
    """
    scores = predictions_to_scores(predictions)
    mean_probability = avg("score").alias("mean_probability")
    builders: dict[str, Callable[[], DataFrame]] = {
        "prediction_accuracy": lambda: summarize_accuracy(scores, "model"),
        "probability_histogram": lambda: compute_score_histogram(
            scores, "model", mean_probability
        ),
    }
    if "test_attributions" in warehouse:
        attributions = warehouse["test_attributions"]
        shap_aggs = [
            f"{stat}(shap_value) AS {stat}_shap" for stat in ("mean", "min", "max")
        ]
        builders["model_effects"] = lambda: _summarize(
            attributions, ["feature", "feature_value"], *shap_aggs
        )
        builders["model_importance"] = lambda: _summarize(
            attributions, ["feature"], "mean(abs(shap_value)) AS mean_abs_shap"
        )
    if "feature_importance" in warehouse:
        builders["feature_ranking"] = lambda: warehouse["feature_importance"]
    return warehouse.publish_all(builders)


def build_model_chart_points(panel_tables: Tables) -> DataFrame:
    """Union the four charts into one long-format table of panel, series, label, item_count, value and model_used."""
    return union_all(
        panel_tables[table].selectExpr(
            f"'{panel}' AS panel",
            f"string({series}) AS series",
            f"string({label}) AS label",
            f"{item_count} AS item_count",
            f"{value} AS value",
            "model AS model_used",
        )
        for panel, (table, series, label, item_count, value) in CHARTS.items()
    )
