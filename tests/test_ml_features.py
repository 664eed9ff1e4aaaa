"""Tests for feature preparation, encoding, splitting and sampling."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from duecourse.ml import queries
from duecourse.ml.features import (
    ITEM_ID_COL,
    build_training_features,
    get_labelled_items,
)
from duecourse.sources.schemas import SchemaError
from duecourse.sources.tables import Sources
from tests.rows import make_order_item
from tests.support import make_source_df


def load_labelled_items(spark, data_dir):
    return get_labelled_items(Sources(spark, data_dir)["raw_supply_chain"])


def test_post_shipment_columns_do_not_leak_into_features(spark):
    post_shipment = {
        "days_for_shipping_real": 0,
        "shipping_date": None,
        "delivery_status": "Advance shipping",
    }
    features_df = build_training_features(
        make_source_df(
            spark,
            "raw_supply_chain",
            [make_order_item(1), make_order_item(2, **post_shipment)],
        )
    )
    assert features_df.drop(ITEM_ID_COL).distinct().count() == 1


def test_feature_preparation_rejects_invalid_schema(spark):
    orders_df = (
        make_source_df(spark, "raw_supply_chain", [])
        .drop("market")
        .withColumn("sales", lit("much"))
    )
    with pytest.raises(
        SchemaError, match="sales is string but must be double; market is absent"
    ):
        build_training_features(orders_df)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * 11
    items_pdf = pd.read_parquet(f"{data_dir}/raw_supply_chain.parquet").drop_duplicates(
        ITEM_ID_COL
    )
    for feature in {row.feature for row in estimates}:
        values = sorted(items_pdf[feature].dropna())
        for row in (row for row in estimates if row.feature == feature):
            lower_rank = bisect_left(values, row.approx_value)
            upper_rank = bisect_right(values, row.approx_value)
            assert row.value_count == len(values) and lower_rank < upper_rank
            assert (
                100 * lower_rank / len(values) - 0.5
                <= row.percentile
                <= 100 * upper_rank / len(values) + 0.5
            )
