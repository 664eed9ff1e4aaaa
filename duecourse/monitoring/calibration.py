"""Platt scaling: fit a slope and intercept on a score's log-odds to produce a calibrated probability.

All model versions are fitted together by Newton's method. Each iteration runs one aggregation over the distinct
scores and returns six sums per version.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duecourse.functions.numbers import logistic, softplus
from duecourse.monitoring.outcomes import VERSION
from duecourse.sources.tables import inline_table
from duecourse.storage.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 0.001, 0.999
MAX_ITERATIONS = 200

# Newton's method converges quadratically, so after a step this small the next would be within floating-point noise.
STEP_TOLERANCE = 1e-6
LOSS_TOLERANCE = 1e-12


@dataclass
class _FitState:
    """Optimizer state for one model version: the best slope and intercept so far, and the candidate step."""

    best: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    converged: bool = False

    def advance(self, stats: Row) -> None:
        """Accept the candidate step and compute the next, or backtrack by halving it if the loss increased."""
        if stats.loss > self.loss * (1 + LOSS_TOLERANCE):
            self.step /= 2
            return
        self.best, self.loss = self.best + self.step, stats.loss
        hessian = [[stats.weight_xx, stats.weight_x], [stats.weight_x, stats.weight]]
        self.step = np.linalg.solve(hessian, [stats.error_x, stats.error])
        self.converged = bool(
            np.all(np.abs(self.step) <= STEP_TOLERANCE * (1 + np.abs(self.best)))
        )


def _total_loss(log_odds: Column) -> Column:
    return F.sum(
        col("late") * softplus(-log_odds) + col("on_time") * softplus(log_odds)
    )


def _aggregate_newton_stats(
    score_counts_df: DataFrame, candidates: list[tuple]
) -> list[Row]:
    """Compute the loss, negative gradient and Hessian for each candidate. ``x`` is centred for numerical stability."""
    candidates_df = inline_table(
        score_counts_df.sparkSession,
        candidates,
        f"{VERSION} string, centre double, slope double, offset double",
    )
    return (
        score_counts_df.join(candidates_df, VERSION)
        .selectExpr(
            VERSION,
            "late",
            "on_time",
            "x - centre AS x",
            "slope * (x - centre) + offset AS z",
        )
        .withColumns({"p": logistic(col("z")), "q": logistic(-col("z"))})
        .selectExpr(
            "*", "late * q - on_time * p AS error", "(late + on_time) * p * q AS weight"
        )
        .groupBy(VERSION)
        .agg(
            _total_loss(col("z")).alias("loss"),
            expr("sum(error * x) AS error_x"),
            expr("sum(error) AS error"),
            expr("sum(weight * x * x) AS weight_xx"),
            expr("sum(weight * x) AS weight_x"),
            expr("sum(weight) AS weight"),
        )
        .collect()
    )


def _fit_until_converged(
    score_counts_df: DataFrame, version_stats: dict[str, Row]
) -> dict[str, _FitState]:
    fits = {
        name: _FitState(np.array([0.0, math.log(row.late / row.on_time)]))
        for name, row in version_stats.items()
    }
    for _ in range(MAX_ITERATIONS):
        unconverged = {name: fit for name, fit in fits.items() if not fit.converged}
        if not unconverged:
            return fits
        candidates = [
            (name, version_stats[name].centre, *(fit.best + fit.step))
            for name, fit in unconverged.items()
        ]
        for stats in _aggregate_newton_stats(score_counts_df, candidates):
            fits[stats[VERSION]].advance(stats)
    raise RuntimeError(f"calibration did not converge in {MAX_ITERATIONS} steps")


def fit_calibration(labeled_scores_df: DataFrame) -> DataFrame:
    """Return each model version's ``slope``, ``intercept``, and mean log loss before and after calibration.

    If the score ranges of the two classes do not overlap, there is no finite optimum and the fitted values are null.
    """
    clipped_score = f"least(greatest(score, {LOWEST_SCORE}D), {HIGHEST_SCORE}D)"
    score_counts_df = materialize(
        labeled_scores_df.groupBy(
            VERSION, expr(f"ln({clipped_score} / (1 - {clipped_score})) AS x")
        ).agg(
            expr("count_if(label = 1) AS late"), expr("count_if(label = 0) AS on_time")
        ),
        "calibration-points",
    )
    max_exceeds_min = (
        "max(x) FILTER (WHERE {} > 0) > min(x) FILTER (WHERE {} > 0)".format
    )
    version_stats = score_counts_df.groupBy(VERSION).agg(
        expr(
            f"{max_exceeds_min('late', 'on_time')} AND {max_exceeds_min('on_time', 'late')} AS overlaps"
        ),
        expr("sum(x * (late + on_time)) / sum(late + on_time) AS centre"),
        _total_loss(col("x")).alias("loss"),
        F.sum("late").alias("late"),
        F.sum("on_time").alias("on_time"),
    )
    version_stats = {row[VERSION]: row for row in version_stats.collect()}
    fits = _fit_until_converged(
        score_counts_df,
        {name: row for name, row in version_stats.items() if row.overlaps},
    )

    results = []
    for name, row in version_stats.items():
        item_count = row.late + row.on_time
        slope = None
        intercept = None
        loss_after = None
        if fit := fits.get(name):
            slope, offset = fit.best + fit.step
            intercept = offset - slope * row.centre
            loss_after = min(fit.loss, row.loss) / item_count
        results.append(
            (name, item_count, slope, intercept, row.loss / item_count, loss_after)
        )
    return inline_table(
        labeled_scores_df.sparkSession,
        results,
        f"{VERSION} string, item_count bigint, slope double, intercept double, "
        "log_loss_before double, log_loss_after double",
    )
