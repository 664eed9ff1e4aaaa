"""Label and feature definitions for order items. Features use only data available before an item ships.

Rows that share an item id are exact duplicates, so ``distinct()`` on the required columns leaves one row per item.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from duecourse.functions.dates import day_of_week, month_number, parse_timestamp
from duecourse.operators.rows import union_all
from duecourse.sources.schemas import OPEN_ORDER_DETAILS, RAW_ORDERS, require_columns
from duecourse.sources.tables import inline_table

ITEM_ID_COL = "order_item_id"
LABEL_COL = "late_delivery_risk"
IS_LABELLED = f"{LABEL_COL} IN (0, 1)"
NULL_CATEGORY = "None"
SEED = 42

# Maps feature names to SQL types. String features are categorical.
type FeatureSchema = Mapping[str, str]

MODEL_FEATURES = {
    "shipping_mode": "string",
    "market": "string",
    "order_region": "string",
    "customer_segment": "string",
    "department_name": "string",
    "days_for_shipment_scheduled": "int",
    "order_item_quantity": "int",
    "order_item_discount_rate": "double",
    "order_item_profit_ratio": "double",
}

CANDIDATE_FEATURES = {
    "shipping_mode": "string",
    "market": "string",
    "order_region": "string",
    "order_country": "string",
    "order_state": "string",
    "customer_segment": "string",
    "customer_country": "string",
    "department_name": "string",
    "product_category_id": "string",
    "payment_type": "string",
    "days_for_shipment_scheduled": "int",
    "order_item_quantity": "int",
    "order_item_discount_rate": "double",
    "order_item_product_price": "double",
    "order_item_profit_ratio": "double",
    "sales": "double",
    "order_item_total": "double",
    "order_day_of_week": "int",
    "order_month": "int",
}

# Percentiles reported in a feature profile, and the percentile_approx accuracy (a rank error of 0.05 percent).
PROFILE_PERCENTILES = (1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99)
PERCENTILE_ACCURACY = 2000


def get_categorical_features(features: FeatureSchema) -> list[str]:
    """Return the names of the categorical features."""
    return [name for name, sql_type in features.items() if sql_type == "string"]


def get_all_items(
    raw_orders: DataFrame, columns: Sequence[str] = tuple(MODEL_FEATURES)
) -> DataFrame:
    """Return one row per item, labelled or not, with its id and ``columns``."""
    return raw_orders.select(ITEM_ID_COL, *columns).distinct()


def get_labelled_items(
    raw_orders: DataFrame, columns: Sequence[str] = tuple(MODEL_FEATURES)
) -> DataFrame:
    """Return one row per item labelled 0 or 1, with its id, label and ``columns``."""
    return get_all_items(raw_orders.filter(IS_LABELLED), [LABEL_COL, *columns])


def get_items_with_label_arrays(raw_orders: DataFrame) -> DataFrame:
    """Return ``get_all_items`` rows with an array of 0/1 ``labels``. Exploding it gives ``get_labelled_items`` rows."""
    label = when(expr(IS_LABELLED), col(LABEL_COL))
    min_label, max_label = F.min(label), F.max(label)
    labels = when(min_label == max_label, array(min_label)).when(
        min_label < max_label, array(min_label, max_label)
    )
    return raw_orders.groupBy(ITEM_ID_COL, *MODEL_FEATURES).agg(labels.alias("labels"))


def _with_candidate_features(items: DataFrame) -> DataFrame:
    """Add the derived candidate features. Shared by training and scoring."""
    derived_columns = {
        "product_category_id": col("product_category_id").cast("string"),
        "payment_type": col("type"),
        "order_day_of_week": day_of_week("ordered_at"),
        "order_month": month_number("ordered_at"),
    }
    return items.withColumn("ordered_at", parse_timestamp("order_date")).withColumns(
        derived_columns
    )


def _require_raw_columns(df: DataFrame, columns: Iterable[str]) -> None:
    expected_schema = {
        name: RAW_ORDERS[name].dataType.simpleString() for name in columns
    }
    require_columns(df, expected_schema, "the candidate features")


def build_training_features(
    raw_orders: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return labelled items with the 19 candidate features and raw ``extra_columns``. Null categories stay null."""
    input_columns = [
        name
        for name in RAW_ORDERS.names
        if name in (*CANDIDATE_FEATURES, "type", "order_date", *extra_columns)
    ]
    _require_raw_columns(raw_orders, (ITEM_ID_COL, LABEL_COL, *input_columns))
    return _with_candidate_features(
        get_labelled_items(raw_orders, input_columns)
    ).selectExpr(ITEM_ID_COL, LABEL_COL, *CANDIDATE_FEATURES, *extra_columns)


def build_open_order_features(open_orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return open item snapshots with the 19 candidate features. Features from ``details`` are null if unmatched."""
    _require_raw_columns(open_orders, (ITEM_ID_COL, "order_date"))
    _require_raw_columns(details, OPEN_ORDER_DETAILS.names)
    distinct_details_df = details.select(OPEN_ORDER_DETAILS.names).distinct()
    return _with_candidate_features(
        open_orders.distinct().join(distinct_details_df, ITEM_ID_COL, "left")
    )


def count_by_columns(items: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the ``count`` of items for each combination of values in ``columns``.

    Items with identical features get the same prediction, so each group only needs to be scored once. The saving
    depends on the cardinality of the continuous features.
    """
    return items.groupBy(*columns).count()


def unpivot_features_sql(features: FeatureSchema) -> str:
    """Build SQL that unpivots to one row per ``feature``, with categories in ``text`` and numerics in ``number``."""
    stack_args = (
        (
            f"'{name}', {name}, double(NULL)"
            if sql_type == "string"
            else f"'{name}', string(NULL), double({name})"
        )
        for name, sql_type in features.items()
    )
    return f"stack({len(features)}, {', '.join(stack_args)}) AS (feature, text, number)"


def count_feature_values(
    items: DataFrame, features: FeatureSchema, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of items per feature value, including nulls, in a single pass."""
    return (
        items.selectExpr(*group_keys, unpivot_features_sql(features))
        .groupBy(*group_keys, "feature", "text", "number")
        .count()
    )


def count_stored_feature_values(items: DataFrame, features: FeatureSchema) -> DataFrame:
    """Like ``count_feature_values``, for a stored table. Scans each column separately to avoid row explosion."""
    return union_all(
        count_by_columns(items, [name]).selectExpr(
            unpivot_features_sql({name: sql_type}), "count"
        )
        for name, sql_type in features.items()
    )


def profile_features(
    items: DataFrame, features: FeatureSchema, value_counts: DataFrame | None = None
) -> DataFrame:
    """Count nulls and distinct values per feature. Constant features and numeric ones with nulls are not ``kept``.

    Pass the result of ``count_feature_values`` as ``value_counts`` to avoid rescanning the items.
    """
    feature_kind = when(
        col("feature").isin(get_categorical_features(features)), "categorical"
    ).otherwise("numeric")
    is_null_category = f"coalesce(text, '{NULL_CATEGORY}') = '{NULL_CATEGORY}'"
    category_count = f"count_if(NOT {is_null_category}) + int(bool_or({is_null_category} AND count > 0))"
    zero_counts_df = inline_table(
        items.sparkSession,
        [(name, 0) for name in features],
        "feature string, count bigint",
    )
    return (
        union_all(
            [
                (
                    count_feature_values(items, features)
                    if value_counts is None
                    else value_counts
                ),
                zero_counts_df,
            ]
        )
        .withColumn("kind", feature_kind)
        .groupBy("feature", "kind")
        .agg(
            expr("sum(if(text IS NULL AND number IS NULL, count, 0)) AS null_count"),
            expr(
                f"if(kind = 'categorical', {category_count}, count(number)) AS distinct_count"
            ),
        )
        .withColumn(
            "kept",
            expr("distinct_count > 1 AND (kind = 'categorical' OR null_count = 0)"),
        )
    )


def estimate_percentiles(items: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles of numeric features in one pass with bounded-size sketches. Each is an observed value."""
    quantiles_sql = ", ".join(
        f"{percentile / 100}D" for percentile in PROFILE_PERCENTILES
    )
    summary_exprs = (
        f"struct('{name}' AS feature, count({name}) AS value_count, "
        f"percentile_approx(double({name}), array({quantiles_sql}), {PERCENTILE_ACCURACY}) AS estimates)"
        for name in features
    )
    return (
        items.selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "*", f"posexplode(array{PROFILE_PERCENTILES}) AS (place, percentile)"
        )
        .selectExpr(
            "feature", "percentile", "value_count", "estimates[place] AS approx_value"
        )
    )


def compute_class_balance(group_counts: DataFrame) -> DataFrame:
    """Return each label's item count, share and class weight. Weights scale late items to match the on-time total.

    Each row of ``group_counts`` represents ``count`` items.
    """
    global_window = Window.partitionBy()
    item_count = col("item_count")
    negative_count = F.sum(when(col("label") == 0, item_count).otherwise(0)).over(
        global_window
    )
    return (
        group_counts.groupBy(col(LABEL_COL).alias("label"))
        .agg(F.sum("count").alias("item_count"))
        .withColumns(
            {
                "item_share": item_count / F.sum(item_count).over(global_window),
                "class_weight": negative_count / item_count,
            }
        )
    )
