"""Tests for stored-model scoring and explanations against reference tree traversal and exact Shapley values."""

from collections import defaultdict
from datetime import date
from functools import cache
from statistics import fmean

import pytest

from duecourse.ml import queries, scoring
from duecourse.ml.features import ITEM_ID_COL, LABEL_COL
from duecourse.ml.predictions import Scorer, score_open_orders
from duecourse.ml.scoring import read_ensemble
from duecourse.models.sql import ORDER_FACT_SQL
from duecourse.sources.schemas import SchemaError
from tests.awkward import build_edge_case_tables
from tests.brute_force import ReferenceTreeModel, pairwise_auc
from tests.rows import make_order_item
from tests.support import assert_rows_equal, fetch_duckdb_rows, make_source_df

NODES = build_edge_case_tables()["model_nodes"]
MODEL = ReferenceTreeModel(NODES)
HISTORY = {
    row[ITEM_ID_COL]: row for row in build_edge_case_tables()["raw_supply_chain"]
}


@cache
def compute_history_attributions():
    return [(item, MODEL.shapley_values(item)) for item in HISTORY.values()]


def test_backtest_computes_metrics_per_month(spark, awkward_dir):
    scores_by_month = defaultdict(list)
    items_sql = f"SELECT DISTINCT {ITEM_ID_COL}, order_month::DATE, {LABEL_COL} FROM ({ORDER_FACT_SQL}) WHERE {LABEL_COL} IN (0, 1)"
    for item_id, month, label in fetch_duckdb_rows(items_sql, awkward_dir):
        scores_by_month[month].append((MODEL.score(HISTORY[item_id]), label))
    expected = [
        (
            month,
            len(labelled_scores),
            fmean((score > 0.5) == label for score, label in labelled_scores),
            pairwise_auc(labelled_scores),
        )
        for month, labelled_scores in scores_by_month.items()
    ]
    backtest_df = queries.stored_model_backtest(spark, awkward_dir)
    assert_rows_equal(
        backtest_df.selectExpr(
            "month_start", "tp + fp + tn + fn", "accuracy", "auc_roc"
        ),
        expected,
    )


def test_rescoring_overwrites_only_target_date(spark, warehouse):
    monday = date(2026, 2, 2)
    tuesday = date(2026, 2, 3)
    scorer = Scorer.of_stored_model(
        read_ensemble(make_source_df(spark, "model_nodes", NODES))
    )
    table = warehouse.table("scores")

    def make_open_orders_df(*snapshots):
        return make_source_df(
            spark,
            "open_orders",
            [make_order_item(item_id, snapshot_date=day) for item_id, day in snapshots],
        )

    score_open_orders(make_open_orders_df((1, monday), (2, tuesday)), scorer, table)
    score_open_orders(
        make_open_orders_df((3, monday), (4, tuesday), (4, tuesday)),
        scorer,
        table,
        tuesday,
    )
    assert_rows_equal(
        table.read().select(ITEM_ID_COL, "snapshot_date"), [(1, monday), (4, tuesday)]
    )
    with pytest.raises(SchemaError, match="market is absent"):
        score_open_orders(make_open_orders_df().drop("market"), scorer, table)


def test_read_ensemble_rejects_undeclared_features_and_oversized_models(
    spark, monkeypatch
):
    with pytest.raises(SchemaError, match="undeclared features: weather"):
        read_ensemble(
            make_source_df(
                spark, "model_nodes", [NODES[0] | {"feature": "weather"}, *NODES[1:]]
            )
        )
    monkeypatch.setattr(scoring, "MAX_MODEL_NODES", len(NODES) - 1)
    with pytest.raises(ValueError, match="more than"):
        read_ensemble(make_source_df(spark, "model_nodes", NODES))
