"""Deduplicate the score log and carrier delivery reports to one value per item.

Both logs contain duplicates, corrections and invalid values. Each is aggregated before any join, so items with
many rows do not cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, to_date

from duecourse.ml.features import IS_LABELLED, ITEM_ID_COL, LABEL_COL

IS_VALID_SCORE = "score BETWEEN 0 AND 1"
VERSION = "model_version"


def get_latest_labels(outcomes: DataFrame) -> DataFrame:
    """Return the latest valid ``label`` (0 or 1) reported for each item."""
    return (
        outcomes.filter(IS_LABELLED)
        .groupBy(ITEM_ID_COL)
        .agg(max_by(LABEL_COL, "reported_at").alias("label"))
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` per model version and item."""
    return (
        scores.filter(IS_VALID_SCORE)
        .groupBy(VERSION, ITEM_ID_COL)
        .agg(max_by("score", "scored_at").alias("score"))
    )


def get_daily_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` per model version, item and ``score_date``."""
    return (
        scores.filter(IS_VALID_SCORE)
        .groupBy(VERSION, ITEM_ID_COL, to_date("scored_at").alias("score_date"))
        .agg(max_by("score", "scored_at").alias("score"))
    )


def get_labelled_scores(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join the latest ``score`` per model version and item to the item's latest ``label``."""
    return get_latest_scores(scores).join(get_latest_labels(outcomes), ITEM_ID_COL)
