"""Daily batch scoring of open items into a predictions table partitioned by day."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from duecourse.ml.bundle import Bundle
from duecourse.ml.features import (
    ITEM_ID_COL,
    MODEL_FEATURES,
    FeatureSchema,
    build_open_order_features,
)
from duecourse.ml.registry import ModelRegistry
from duecourse.ml.scoring import read_ensemble, with_score
from duecourse.ml.trees import Ensemble
from duecourse.sources.schemas import require_columns
from duecourse.sources.tables import Tables
from duecourse.storage.warehouse import Table, Warehouse

PREDICTIONS_TABLE = "risk_predictions"
STORED_MODEL_VERSION = "stored"
SCORING_HOUR = 6


@dataclass(frozen=True)
class Scorer:
    """Model interface for the scoring job. ``apply`` adds the ``score`` and ``unseen_categories`` columns."""

    version: str
    features: FeatureSchema
    apply: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_stored_model(cls, ensemble: Ensemble) -> Scorer:
        """Wrap a stored model. Its node table does not record training categories, so ``unseen_categories`` is null."""

        def score_items(items: DataFrame) -> DataFrame:
            return with_score(items, ensemble).withColumn(
                "unseen_categories", lit(None).cast("int")
            )

        return cls(STORED_MODEL_VERSION, ensemble.features, score_items)

    @classmethod
    def of_bundle(cls, bundle: Bundle) -> Scorer:
        def score_items(items: DataFrame) -> DataFrame:
            return bundle.score(items).withColumnRenamed("late_probability", "score")

        return cls(bundle.version, bundle.features, score_items)


def score_open_orders(
    open_orders: DataFrame,
    scorer: Scorer,
    predictions_table: Table,
    run_date: date | None = None,
) -> None:
    """Score open items for ``run_date``, or for all days, overwriting only the partitions of the scored days."""
    required_schema = {
        ITEM_ID_COL: "bigint",
        "snapshot_date": "date",
        **scorer.features,
    }
    require_columns(
        open_orders, required_schema, f"the feature schema of model {scorer.version}"
    )
    if run_date is not None:
        open_orders = open_orders.filter(col("snapshot_date") == run_date.isoformat())
    scored_df = scorer.apply(open_orders.select(*required_schema).distinct())
    predictions_df = scored_df.select(
        ITEM_ID_COL,
        "snapshot_date",
        "score",
        expr(
            f"cast(snapshot_date AS timestamp_ntz) + INTERVAL {SCORING_HOUR} HOURS AS scored_at"
        ),
        lit(scorer.version).alias("model_version"),
        "unseen_categories",
    )
    partitions_to_clear = [] if run_date is None else [run_date.isoformat()]
    predictions_table.replace_partitions(
        predictions_df, col("snapshot_date").cast("string"), partitions_to_clear
    )


def score_with_version(
    sources: Tables, warehouse: Warehouse, version: str, run_date: date | None = None
) -> None:
    """Score open items with bundle ``version``, or the stored model, and write to the warehouse's predictions table.

    Order details are read only if the model needs features beyond the nine in ``MODEL_FEATURES``.
    """
    if version == STORED_MODEL_VERSION:
        scorer = Scorer.of_stored_model(read_ensemble(sources["model_nodes"]))
    else:
        scorer = Scorer.of_bundle(ModelRegistry(warehouse).load(version))
    items_df = sources["open_orders"]
    if scorer.features.keys() - MODEL_FEATURES.keys():
        items_df = build_open_order_features(items_df, sources["open_order_details"])
    score_open_orders(items_df, scorer, warehouse.table(PREDICTIONS_TABLE), run_date)
