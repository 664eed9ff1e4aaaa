"""DuckDB reference queries for model monitoring. Tests compare the Spark jobs against their results."""

from duecourse.models.sql import parse_timestamp_sql

_CHECK_TIME = "TIMESTAMP '2026-03-01 12:00:00'"


def _latest_labels_sql(condition: str = "true") -> str:
    return f"""
    SELECT DISTINCT ON (order_item_id) order_item_id, late_delivery_risk AS label FROM delivery_outcomes
    WHERE late_delivery_risk IN (0, 1) AND {condition} ORDER BY reported_at DESC
    """


_LABELLED_SCORES_SQL = f"""
FROM (
    SELECT DISTINCT ON (model_version, order_item_id) * FROM risk_scores
    WHERE score BETWEEN 0 AND 1 ORDER BY scored_at DESC
) JOIN ({_latest_labels_sql()}) USING (order_item_id)
"""


def _with_mid_ranks(scores_sql: str, keys: str) -> str:
    """Build SQL that adds each labelled score's rank for the rank-sum AUC formula. Ties get their average rank."""
    return f"""
    SELECT *, count(label) OVER (PARTITION BY {keys} ORDER BY score)
        - (count(label) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
    FROM ({scores_sql})
    """


_AUC_SQL = "(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc_roc"

ACCURACY_SQL = f"""
SELECT model_version, count(*) AS test_rows, count(*) FILTER ((score > 0.5)::INT = label) AS correct_rows,
    100 * correct_rows / test_rows AS accuracy_pct
{_LABELLED_SCORES_SQL} GROUP BY model_version
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT model_version, least(round(score * 1e6)::INT // 20000 + 1, 50) AS bin, label AS actual_label,
    count(*) AS item_count
{_LABELLED_SCORES_SQL} GROUP BY ALL
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT model_version,
    count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn, count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, {_AUC_SQL}
FROM ({_with_mid_ranks(_LABELLED_SCORES_SQL, "model_version")}) GROUP BY model_version
"""

_COMMON_ITEM_SCORES_SQL = f"""
{_LABELLED_SCORES_SQL} WHERE model_version IN ('v2', 'v3') QUALIFY count(*) OVER (PARTITION BY order_item_id) = 2
"""
MODEL_COMPARISON_SQL = f"""
SELECT *, row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model_version) = 1 AS is_best
FROM (
    SELECT model_version, count(label) AS item_count, {_AUC_SQL}
    FROM (VALUES ('v2'), ('v3')) AS candidates (model_version)
    LEFT JOIN ({_with_mid_ranks(_COMMON_ITEM_SCORES_SQL, "model_version")}) USING (model_version)
    GROUP BY model_version
)
"""

_FIRST_SCORES_SQL = f"""
FROM (
    SELECT DISTINCT ON (model_version, order_item_id) *, date_trunc('week', scored_at)::DATE AS week_start
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND scored_at <= {_CHECK_TIME} ORDER BY scored_at
) LEFT JOIN ({_latest_labels_sql(f"reported_at <= {_CHECK_TIME}")}) USING (order_item_id)
"""
WEEKLY_PERFORMANCE_SQL = f"""
SELECT model_version, week_start, count(*) AS scored_items, count(label) AS labelled_items, avg(label) AS late_rate,
    avg(score) FILTER (label IS NOT NULL) AS mean_score, avg((score - label) ** 2) AS brier_score,
    avg(((score > 0.5)::INT = label)::INT) AS accuracy, {_AUC_SQL}
FROM ({_with_mid_ranks(_FIRST_SCORES_SQL, "model_version, week_start")}) GROUP BY model_version, week_start
"""

FRESHNESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (row_time IS NULL) AS undated_rows,
        count(*) FILTER (row_time > {_CHECK_TIME}) AS future_rows,
        max(row_time) FILTER (row_time <= {_CHECK_TIME}) AS newest_time,
        epoch({_CHECK_TIME} - newest_time) / 3600 AS lag_hours, lag_hours IS NULL OR lag_hours > 24 AS is_stale
    FROM (SELECT {event_time}::TIMESTAMP AS row_time FROM {table})
    """
    for table, event_time in (
        ("raw_supply_chain", parse_timestamp_sql("order_date")),
        ("raw_web_traffic", parse_timestamp_sql("date_timestamp")),
        ("open_orders", "snapshot_date"),
        ("risk_scores", "scored_at"),
        ("delivery_outcomes", "reported_at"),
    )
)


def _psi_sql(group_col: str, period_col: str) -> str:
    """Build SQL for the PSI of each period in ``observed`` against ``baseline``. Both have one row per observation."""
    return f"""
    SELECT {group_col}, {period_col}, sum((c - b) * ln(c / b)) AS psi, psi > 0.2 AS drifted
    FROM (
        SELECT {group_col}, {period_col}, greatest(sum(expected) / sum(sum(expected)) OVER whole, 0.0001) AS b,
            greatest(sum(seen) / sum(sum(seen)) OVER whole, 0.0001) AS c
        FROM (
            SELECT {group_col}, {period_col}, bin, NULL AS expected, 1 AS seen FROM observed
            UNION ALL
            SELECT {group_col}, {period_col}, bin, 1, NULL
            FROM (SELECT {group_col}, bin FROM baseline)
            JOIN (SELECT DISTINCT {group_col}, {period_col} FROM observed) USING ({group_col})
        )
        GROUP BY {group_col}, {period_col}, bin WINDOW whole AS (PARTITION BY {group_col}, {period_col})
    ) GROUP BY {group_col}, {period_col}
    """


def _decile_bin_sql(name: str) -> str:
    """Build SQL for a decile bin. A value exceeds the q-quantile iff it exceeds at least a fraction q of the history."""
    count_below_sql = f"(SELECT count(*) FROM history h WHERE h.{name} < item.{name})"
    return f"if(item.{name} IS NULL, NULL, least(10 * {count_below_sql} // (SELECT greatest(count({name}), 1) FROM history), 9))"


_FEATURE_BINS = {
    **{
        name: name
        for name in (
            "shipping_mode",
            "market",
            "order_region",
            "customer_segment",
            "department_name",
        )
    },
    **{name: name for name in ("days_for_shipment_scheduled", "order_item_quantity")},
    **{
        name: _decile_bin_sql(name)
        for name in ("order_item_discount_rate", "order_item_profit_ratio")
    },
}


def _binned_features_sql(items: str) -> str:
    return " UNION ALL ".join(
        f"SELECT week_start, '{name}' AS feature, {value_bin}::VARCHAR AS bin FROM {items} AS item"
        for name, value_bin in _FEATURE_BINS.items()
    )


FEATURE_DRIFT_SQL = f"""
WITH history AS (SELECT DISTINCT *, NULL AS week_start FROM raw_supply_chain),
opened AS (
    SELECT DISTINCT ON (order_item_id) *, date_trunc('week', snapshot_date)::DATE AS week_start
    FROM open_orders ORDER BY snapshot_date
),
baseline AS ({_binned_features_sql("history")}),
observed AS ({_binned_features_sql("opened")})
FROM (SELECT week_start, feature, count(*) AS item_count FROM observed GROUP BY ALL)
JOIN ({_psi_sql("feature", "week_start")}) USING (week_start, feature)
"""

SCORE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT DISTINCT ON (model_version, order_item_id, scored_at::DATE) *, scored_at::DATE AS score_date,
        least(round(score * 1e6)::INT // 100000, 9) AS bin
    FROM risk_scores WHERE score BETWEEN 0 AND 1 ORDER BY scored_at DESC
),
baseline AS (FROM observed QUALIFY score_date <= min(score_date) OVER (PARTITION BY model_version) + 6)
FROM (SELECT model_version, score_date, count(*) AS item_count, avg(score) AS mean_score FROM observed GROUP BY ALL)
JOIN ({_psi_sql("model_version", "score_date")}) USING (model_version, score_date)
"""

INTERVENTION_QUEUE_SQL = """
SELECT snapshot_date, market, order_id,
    (row_number() OVER (PARTITION BY snapshot_date, market ORDER BY round(expected_late_sales, 6) DESC, order_id))::INT
        AS priority,
    item_count, max_score, expected_late_sales
FROM (
    SELECT snapshot_date, market, order_id, count(*) AS item_count, max(score) AS max_score,
        sum(score * coalesce(sales, 0)) AS expected_late_sales
    FROM (SELECT DISTINCT * FROM open_orders WHERE market IS NOT NULL) AS o
    ASOF JOIN (FROM risk_scores WHERE model_version = 'v2' AND score BETWEEN 0 AND 1) AS s
        ON o.order_item_id = s.order_item_id AND o.snapshot_date + INTERVAL 1 DAY > s.scored_at
    GROUP BY ALL
)
QUALIFY priority <= 10
"""
