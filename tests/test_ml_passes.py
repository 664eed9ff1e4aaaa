"""Use small inputs to test the code paths that avoid recomputation when training on large tables."""

import pytest

from duecourse.ml import queries
from duecourse.ml.features import (
    ITEM_ID_COL,
    LABEL_COL,
    MODEL_FEATURES,
    get_all_items,
    get_items_with_label_arrays,
    get_labelled_items,
    profile_features,
)
from tests.rows import make_order_item
from tests.support import assert_rows_equal, make_source_df


def capture_results(monkeypatch, target, name):
    original_func, results = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: results.append(original_func(*args)) or results[-1]
    )
    return results


def test_items_with_label_arrays_match_all_items_and_labelled_items(spark):
    labels = [(1, 0), (1, 0), (2, 1), (3, None), (4, 7), (5, 0), (5, 1), (5, None)]
    orders_df = make_source_df(
        spark,
        "raw_supply_chain",
        [make_order_item(item_id, **{LABEL_COL: label}) for item_id, label in labels],
    )
    items_df = get_items_with_label_arrays(orders_df)
    assert_rows_equal(items_df.drop("labels"), get_all_items(orders_df))
    assert_rows_equal(
        items_df.selectExpr(
            ITEM_ID_COL, f"explode(labels) AS {LABEL_COL}", *MODEL_FEATURES
        ),
        get_labelled_items(orders_df),
    )
