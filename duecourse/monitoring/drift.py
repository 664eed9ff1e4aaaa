"""Feature drift and score drift, measured against baseline distributions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, struct, when

from duecourse.functions.dates import period_start
from duecourse.functions.numbers import probability_bin
from duecourse.ml.bundle import Bundle
from duecourse.ml.features import (
    ITEM_ID_COL,
    MODEL_FEATURES,
    get_all_items,
    unpivot_features_sql,
    count_stored_feature_values,
    count_feature_values,
)
from duecourse.ml.registry import ModelRegistry
from duecourse.monitoring.outcomes import VERSION, get_daily_scores
from duecourse.operators.quantiles import exact_quantiles
from duecourse.operators.rows import earliest_per_key
from duecourse.operators.stability import compute_psi
from duecourse.sources.tables import Tables
from duecourse.storage.paths import escape_glob
from duecourse.storage.scratch import materialize

BASELINE = "baseline"

# Continuous features are binned by baseline deciles. All other features get one bin per distinct value.
CONTINUOUS_FEATURES = [
    name for name, sql_type in MODEL_FEATURES.items() if sql_type == "double"
]
DECILES = range(10, 100, 10)

SCORE_BINS = 10
BASELINE_DAYS = 7


def save_baseline(items: DataFrame, bundle: Bundle) -> None:
    """Save the feature histograms of ``items`` as the drift baseline for ``bundle``."""
    count_feature_values(items, MODEL_FEATURES).write.parquet(
        (bundle.location / BASELINE).uri
    )


def compute_history_baseline(
    raw_orders: DataFrame, load_stored_items: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Compute feature histograms over the full order history. Pass ``load_stored_items`` to avoid rescanning it."""
    if load_stored_items:
        return materialize(
            count_stored_feature_values(load_stored_items(), MODEL_FEATURES),
            "feature-values",
        )
    return materialize(
        count_feature_values(get_all_items(raw_orders), MODEL_FEATURES),
        "feature-values",
    )


def get_serving_baseline(
    sources: Tables,
    registry: ModelRegistry,
    load_stored_items: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return the promoted bundle's baseline. A model without one is assumed to be trained on the order history."""
    version = registry.promoted_version()
    if version and (baseline_path := registry.location(version) / BASELINE).exists():
        return baseline_path.spark.read.parquet(escape_glob(baseline_path.uri))
    return compute_history_baseline(sources["raw_supply_chain"], load_stored_items)


def compute_weekly_feature_drift(
    baseline_counts: DataFrame, open_orders: DataFrame
) -> DataFrame:
    """Compute each model feature's PSI against the baseline, grouping items by the week they opened."""
    continuous_counts = baseline_counts.filter(
        col("feature").isin(CONTINUOUS_FEATURES)
    ).drop("text")
    bin_edges = exact_quantiles(continuous_counts, ["feature"], "number", DECILES)

    numeric_bin = col("number")
    for name in CONTINUOUS_FEATURES:
        bin_index_sql = " + ".join(
            [
                "0 * number",
                *(f"int(number > {edge!r}D)" for edge in bin_edges.get((name,), [])),
            ]
        )
        numeric_bin = when(col("feature") == name, expr(bin_index_sql)).otherwise(
            numeric_bin
        )
    value_bin = struct("text", numeric_bin.alias("number")).alias("bin")

    snapshots = open_orders.select(ITEM_ID_COL, "snapshot_date", *MODEL_FEATURES)
    current = materialize(
        earliest_per_key(snapshots, [ITEM_ID_COL], ["snapshot_date"])
        .select(
            period_start("snapshot_date", "week").alias("week_start"),
            expr(unpivot_features_sql(MODEL_FEATURES)),
        )
        .groupBy("feature", "week_start", value_bin)
        .count(),
        "weekly-histograms",
    )
    baseline = baseline_counts.groupBy("feature", value_bin).agg(
        F.sum("count").alias("count")
    )
    return compute_psi(baseline, current, "feature", "week_start").select(
        "week_start", "feature", "item_count", "psi", "drifted"
    )


def compute_daily_score_drift(scores: DataFrame) -> DataFrame:
    """Compute the daily PSI of each model version's scores, using its first week as the baseline."""
    histograms = materialize(
        get_daily_scores(scores)
        .groupBy(
            VERSION, "score_date", probability_bin("score", SCORE_BINS).alias("bin")
        )
        .agg(count("*").alias("count"), F.sum("score").alias("score_sum")),
        "score-histograms",
    )
    age_days = datediff(
        "score_date", F.min("score_date").over(Window.partitionBy(VERSION))
    )
    first_week = histograms.withColumn("age", age_days).filter(
        col("age") < BASELINE_DAYS
    )
    baseline = first_week.groupBy(VERSION, "bin").agg(F.sum("count").alias("count"))
    return compute_psi(
        baseline,
        histograms,
        VERSION,
        "score_date",
        expr("sum(score_sum) / sum(count) AS mean_score"),
    )
