"""Retrain on monitoring alerts and promote the challenger only if it outperforms the serving model."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    to_date,
    when,
)

from duecourse.functions.dates import timestamp_literal
from duecourse.ml.bundle import Bundle
from duecourse.ml.features import (
    IS_LABELLED,
    ITEM_ID_COL,
    LABEL_COL,
    MODEL_FEATURES,
    get_items_with_label_arrays,
)
from duecourse.ml.learners import BOOSTED, TreeSettings
from duecourse.ml.registry import ModelRegistry
from duecourse.ml.splits import split_by_time
from duecourse.ml.training import ITEM_WEIGHT, fit_bundles
from duecourse.monitoring.drift import (
    compute_daily_score_drift,
    save_baseline,
    get_serving_baseline,
    compute_weekly_feature_drift,
)
from duecourse.monitoring.outcomes import VERSION, get_latest_labels, get_latest_scores
from duecourse.monitoring.performance import (
    compare_on_common_items,
    compute_weekly_performance,
)
from duecourse.operators.rows import latest_per_key, union_all
from duecourse.session import run_concurrently
from duecourse.sources.tables import Tables, inline_table
from duecourse.storage.scratch import materialize

# The latest labelled orders are held out to compare the two models. The next retraining run trains on them.
RECENT_SPLIT_BOUNDS = {"train": 70, "validation": 100}

# Saved with every challenger: the timestamp of the latest delivery report available at training time.
LABEL_CUTOFF_FILE = "label_cutoff.json"


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for retraining triggers, sample weighting and promotion.

    After an attempt, retraining is skipped until ``min_new_labels`` items have a newer report. Recent items are
    upweighted to at least ``recent_share`` of the total training weight, so a long history does not dominate.
    """

    max_auc_drop: float = 0.05
    min_labelled_items: int = 30
    min_new_labels: int = 30
    recent_share: float = 0.2
    min_auc_gain: float = 0.0


@dataclass(frozen=True)
class RetrainingDecision:
    """Result of a retraining check. ``reasons`` is empty if no alert fired."""

    reasons: str
    incumbent_version: str
    new_labels: int | None = None
    retrained: bool = False
    challenger_version: str | None = None
    train_items: int | None = None
    validation_items: int | None = None
    incumbent_auc: float | None = None
    challenger_auc: float | None = None
    promoted: bool = False

    def as_table(self, spark: SparkSession) -> DataFrame:
        return inline_table(
            spark,
            [astuple(self)],
            "reasons string, incumbent_version string, new_labels bigint, retrained boolean, "
            "challenger_version string, train_items bigint, validation_items bigint, incumbent_auc double, "
            "challenger_auc double, promoted boolean",
        )


def _get_sources_as_of(
    sources: Tables, version: str, check_time: datetime
) -> dict[str, DataFrame]:
    """Return the sources as of ``check_time``, with scores filtered to ``version``."""
    check_ts = timestamp_literal(check_time)
    return {
        "raw_supply_chain": sources["raw_supply_chain"],
        "open_orders": sources["open_orders"].filter(
            col("snapshot_date") <= to_date(check_ts)
        ),
        "risk_scores": sources["risk_scores"].filter(
            (col(VERSION) == version) & (col("scored_at") <= check_ts)
        ),
        "delivery_outcomes": sources["delivery_outcomes"].filter(
            col("reported_at") <= check_ts
        ),
    }


def get_retraining_reasons(
    sources: Tables, baseline: DataFrame, check_time: datetime, policy: RetrainingPolicy
) -> list[str]:
    """Return the active alerts: drift in the latest week or day, and AUC decay relative to the first week."""
    scores = sources["risk_scores"]

    def check_feature_drift() -> list[str]:
        drift = compute_weekly_feature_drift(baseline, sources["open_orders"])
        latest_drift = latest_per_key(drift, ["feature"], ["week_start"])
        return [
            f"feature_drift:{row.feature}"
            for row in latest_drift.filter("drifted").collect()
        ]

    def check_score_drift() -> list[str]:
        (drifted,) = (
            compute_daily_score_drift(scores)
            .agg(max_by("drifted", "score_date"))
            .first()
        )
        return ["score_drift"] if drifted else []

    def check_auc_decay() -> list[str]:
        weekly_metrics = compute_weekly_performance(
            scores, sources["delivery_outcomes"], check_time
        )
        eligible_weeks = weekly_metrics.filter(
            f"auc_roc IS NOT NULL AND labelled_items >= {policy.min_labelled_items}"
        )
        (auc_drop,) = eligible_weeks.selectExpr(
            "min_by(auc_roc, week_start) - max_by(auc_roc, week_start)"
        ).first()
        return (
            ["auc_decay"]
            if auc_drop is not None and auc_drop > policy.max_auc_drop
            else []
        )

    alerts_per_check = run_concurrently(
        scores.sparkSession,
        lambda check: check(),
        (check_feature_drift, check_score_drift, check_auc_decay),
    )
    return sorted(alert for alerts in alerts_per_check for alert in alerts)


def _count_new_labels(
    outcomes: DataFrame, registry: ModelRegistry
) -> tuple[int, datetime | None]:
    """Return the number of items labelled after the latest challenger's cutoff, and their latest report time."""
    reports = outcomes.filter(IS_LABELLED)
    cutoff_paths = (
        registry.location(version) / LABEL_CUTOFF_FILE
        for version in reversed(registry.versions())
    )
    if cutoff_path := next((path for path in cutoff_paths if path.exists()), None):
        reports = reports.filter(
            col("reported_at")
            > timestamp_literal(datetime.fromisoformat(cutoff_path.read_json()))
        )
    return tuple(reports.agg(count_distinct(ITEM_ID_COL), F.max("reported_at")).first())


def _get_recent_items(sources: Tables) -> DataFrame:
    """Return the latest open-order snapshot of each labelled item, with a time-based train/validation split."""
    snapshots = sources["open_orders"].select(
        ITEM_ID_COL, "snapshot_date", "order_id", "order_date", *MODEL_FEATURES
    )
    labels = get_latest_labels(sources["delivery_outcomes"]).withColumnRenamed(
        "label", LABEL_COL
    )
    items = latest_per_key(snapshots, [ITEM_ID_COL], ["snapshot_date"]).join(
        labels, ITEM_ID_COL
    )
    return materialize(
        split_by_time(materialize(items, "recent-items"), RECENT_SPLIT_BOUNDS),
        "timed-items",
    )


def _score_with_bundle(bundle: Bundle, items: DataFrame) -> DataFrame:
    return (
        bundle.score(items)
        .selectExpr(ITEM_ID_COL, "late_probability AS score")
        .withColumn(VERSION, lit(bundle.version))
    )


def _build_training_set(
    historical_items: DataFrame, recent_items: DataFrame, recent_share: float
) -> DataFrame:
    """Union the history with the recent training split. Overlapping items count as recent to prevent leakage."""
    labelled_items = historical_items.select(
        ITEM_ID_COL, explode("labels").alias(LABEL_COL), *MODEL_FEATURES
    )
    history = labelled_items.join(
        recent_items.select(ITEM_ID_COL), ITEM_ID_COL, "left_anti"
    )
    recent_train = recent_items.filter("split = 'train'").select(
        *history.columns, "split"
    )
    items = materialize(union_all([history, recent_train]), "training-items")
    is_recent = col("split").isNotNull()
    recent_count, history_count = items.agg(
        count_if(is_recent), count_if(~is_recent)
    ).first()
    recent_weight = max(
        1.0, recent_share / (1 - recent_share) * history_count / max(recent_count, 1)
    )
    return items.withColumn(ITEM_WEIGHT, when(is_recent, recent_weight).otherwise(1.0))


def retrain_if_needed(
    sources: Tables,
    registry: ModelRegistry,
    logged_version: str,
    check_time: datetime,
    settings: TreeSettings,
    policy: RetrainingPolicy,
) -> RetrainingDecision:
    """If any alert fires, train a challenger on historical and recent items, holding out the latest for validation.

    The incumbent is the registry's promoted bundle or, if there is none, the external model whose scores are
    logged as ``logged_version``. Both models are evaluated on the same items, and the incumbent wins ties.

    To avoid a retraining loop, a promoted challenger uses its own drift baseline, and training is skipped until
    new labels arrive, even if alerts are still active.
    """
    promoted_version = registry.promoted_version()
    incumbent_version = promoted_version or logged_version
    sources_as_of = _get_sources_as_of(sources, incumbent_version, check_time)
    # Materialize the history lazily, so the baseline and the challenger share one shuffle that runs only if needed.
    load_historical_items = cache(
        lambda: materialize(
            get_items_with_label_arrays(sources_as_of["raw_supply_chain"]), "past-items"
        )
    )
    reasons = ",".join(
        get_retraining_reasons(
            sources_as_of,
            get_serving_baseline(sources_as_of, registry, load_historical_items),
            check_time,
            policy,
        )
    )
    if not reasons:
        return RetrainingDecision(reasons, incumbent_version)

    new_label_count, latest_report_time = _count_new_labels(
        sources_as_of["delivery_outcomes"], registry
    )
    if new_label_count < max(policy.min_new_labels, 1):
        return RetrainingDecision(reasons, incumbent_version, new_label_count)
    recent_items = _get_recent_items(sources_as_of)
    validation = recent_items.filter("split = 'validation'")
    if (validation_count := validation.count()) < policy.min_labelled_items:
        return RetrainingDecision(
            reasons,
            incumbent_version,
            new_label_count,
            validation_items=validation_count,
        )

    train = _build_training_set(
        load_historical_items(), recent_items, policy.recent_share
    )
    (challenger,) = fit_bundles(
        train,
        MODEL_FEATURES,
        [BOOSTED],
        settings,
        registry.new_run(f"retraining: {reasons}"),
    )
    save_baseline(recent_items, challenger)

    if promoted_version:
        incumbent_scores = _score_with_bundle(
            registry.load(promoted_version), validation
        )
    else:
        incumbent_scores = get_latest_scores(sources_as_of["risk_scores"])
    labelled_scores = incumbent_scores.unionByName(
        _score_with_bundle(challenger, validation)
    ).join(validation.selectExpr(ITEM_ID_COL, f"{LABEL_COL} AS label"), ITEM_ID_COL)
    metrics_by_version = {
        row[VERSION]: row
        for row in compare_on_common_items(
            labelled_scores, [incumbent_version, challenger.version]
        ).collect()
    }
    incumbent_metrics = metrics_by_version[incumbent_version]
    challenger_metrics = metrics_by_version[challenger.version]
    should_promote = (
        challenger_metrics.item_count >= policy.min_labelled_items
        and challenger_metrics.auc_roc is not None
        and challenger_metrics.auc_roc > incumbent_metrics.auc_roc + policy.min_auc_gain
    )
    if should_promote:
        registry.promote(
            challenger.version,
            f"ROC AUC {challenger_metrics.auc_roc:.4f} against {incumbent_metrics.auc_roc:.4f} of {incumbent_version}",
        )
    # Write the cutoff last, so an interrupted attempt is retried.
    (challenger.location / LABEL_CUTOFF_FILE).write_json(latest_report_time.isoformat())
    comparison_stats = (
        challenger.parameters["train_rows"],
        challenger_metrics.item_count,
        incumbent_metrics.auc_roc,
        challenger_metrics.auc_roc,
    )
    return RetrainingDecision(
        reasons,
        incumbent_version,
        new_label_count,
        True,
        challenger.version,
        *comparison_stats,
        should_promote,
    )
