"""Tests for model quality, drift, freshness, calibration and retraining."""

from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pytest
from duecourse.monitoring import queries, sql
from duecourse.monitoring.calibration import fit_calibration
from duecourse.monitoring.outcomes import get_labelled_scores
from duecourse.monitoring.performance import (
    estimate_auc_from_summaries,
    summarize_scores,
)
from duecourse.sources.tables import Sources, inline_table
from tests.brute_force import pairwise_auc
from tests.support import fetch_duckdb_rows


def make_labelled_scores_df(spark, scores_by_version):
    rows = [
        (version, *row)
        for version, labelled_scores in scores_by_version.items()
        for row in labelled_scores
    ]
    return inline_table(spark, rows, "model_version string, score double, label int")


def assert_is_optimum(fit, labelled_scores):
    """Assert that the fit minimizes log loss. The loss is convex, so a zero gradient is sufficient."""
    scores, labels = np.array(labelled_scores, dtype=float).T
    clipped = scores.clip(0.001, 0.999)
    raw_log_odds = np.log(clipped / (1 - clipped))
    calibrated_log_odds = fit.slope * raw_log_odds + fit.intercept
    residuals = labels - 1 / (1 + np.exp(-calibrated_log_odds))
    assert [residuals.mean(), (residuals * raw_log_odds).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    losses = [
        (np.logaddexp(0, log_odds) - labels * log_odds).mean()
        for log_odds in (raw_log_odds, calibrated_log_odds)
    ]
    assert [fit.log_loss_before, fit.log_loss_after] == pytest.approx(losses, abs=1e-9)
    assert fit.item_count == len(labelled_scores)


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact_auc_sql = f"SELECT model_version, tp + fn, tn + fp, auc_roc FROM ({sql.CLASSIFICATION_METRICS_SQL})"
    expected = [
        (*counts, pytest.approx(auc, abs=0.005))
        for *counts, auc in sorted(fetch_duckdb_rows(exact_auc_sql, data_dir))
    ]
    assert sorted(queries.approx_auc(spark, data_dir).collect()) == expected


def test_approx_auc_handles_tightly_clustered_scores(spark):
    rng = Random(3)
    clustered_scores = [
        (0.5 + 1e-9 * rng.gauss(label, 1), label)
        for label in (0, 1)
        for _ in range(3000)
    ]
    estimates_df = estimate_auc_from_summaries(
        summarize_scores(
            make_labelled_scores_df(
                spark, {"crowded": clustered_scores, "one label": [(0.3, 1)]}
            )
        )
    )
    expected_auc = pytest.approx(pairwise_auc(clustered_scores), abs=0.005)
    assert sorted(estimates_df.collect()) == [
        ("crowded", 3000, 3000, expected_auc),
        ("one label", 1, 0, None),
    ]


def test_calibration_minimizes_log_loss(spark, data_dir):
    sources = Sources(spark, data_dir)
    labelled_rows = get_labelled_scores(
        sources["risk_scores"], sources["delivery_outcomes"]
    ).collect()
    fits = queries.score_calibration(spark, data_dir).collect()
    assert sorted(fit.model_version for fit in fits) == ["v1", "v2", "v3"]
    for fit in fits:
        assert_is_optimum(
            fit,
            [
                (row.score, row.label)
                for row in labelled_rows
                if row.model_version == fit.model_version
            ],
        )


def test_calibration_converges_when_nearly_separable_and_is_null_when_separable(spark):
    overlapping_cases = {
        "barely": [(0.2, 0)] * 500 + [(0.8, 1)] * 500 + [(0.499, 1), (0.501, 0)],
        "reversed": [(0.0, 1)] * 9 + [(1.0, 0)] * 9 + [(0.0, 0), (1.0, 1)],
    }
    separable_cases = {
        "apart": [(0.2, 0), (0.8, 1)],
        "touching": [(0.2, 0), (0.5, 0), (0.5, 1)],
        "one label": [(0.3, 1)],
    }
    fits = {
        fit.model_version: fit
        for fit in fit_calibration(
            make_labelled_scores_df(spark, overlapping_cases | separable_cases)
        ).collect()
    }
    for version, labelled_scores in overlapping_cases.items():
        assert_is_optimum(fits[version], labelled_scores)
    assert {
        (fits[version].slope, fits[version].intercept, fits[version].log_loss_after)
        for version in separable_cases
    } == {(None,) * 3}
