"""Streaming jobs that score open items and evaluate scores against delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from duecourse.ml.features import IS_LABELLED, ITEM_ID_COL, LABEL_COL
from duecourse.ml.metrics import PREDICTED_LATE
from duecourse.ml.scoring import with_score
from duecourse.ml.trees import Ensemble
from duecourse.monitoring.outcomes import IS_VALID_SCORE, VERSION
from duecourse.storage.warehouse import Table
from duecourse.streaming.deduplication import deduplicate_in_append_mode
from duecourse.streaming.sinks import start_appends, start_upserts

MATCH_WINDOW_DAYS = 7
# The salt is part of the join's state key, so the bucket count must not change for an existing checkpoint.
SCORE_SALT_BUCKETS = 8

ITEM_RISK_MERGE_QUERY = f"""
SELECT {ITEM_ID_COL}, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
    max_by(current_score, last_seen) AS current_score, max(peak_score) AS peak_score
FROM {{rows}}
GROUP BY {ITEM_ID_COL}
"""


def start_item_risk(
    open_orders: DataFrame, ensemble: Ensemble, table: Table
) -> StreamingQuery:
    """Upsert each open item's first and last snapshot dates and its current and peak scores into ``table``.

    Min and max are unaffected by duplicates and arrival order, so no state is needed beyond the table itself.
    """
    scored_snapshots = with_score(open_orders, ensemble).selectExpr(
        ITEM_ID_COL,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
        "score AS current_score",
        "score AS peak_score",
    )
    return start_upserts(scored_snapshots, table, ITEM_RISK_MERGE_QUERY)


def _time_bucket_sql(timestamp_col: str) -> str:
    return f"floor(unix_date(date({timestamp_col})) / {MATCH_WINDOW_DAYS})"


def start_score_matching(
    scores: DataFrame,
    outcomes: DataFrame,
    table: Table,
    num_salts: int = SCORE_SALT_BUCKETS,
) -> StreamingQuery:
    """Join each score to the item's outcomes reported within the next seven days and append the pairs to ``table``.

    The join key includes the item and a seven-day time bucket. Each outcome is assigned to its own bucket and the
    previous one, so only rows close in time are compared. Scores are also salted into ``num_salts`` buckets and
    outcomes replicated to each, which reduces skew from frequently scored items.
    """
    salted_scores = deduplicate_in_append_mode(
        scores.filter(IS_VALID_SCORE)
    ).selectExpr(
        "*",
        f"{_time_bucket_sql('scored_at')} AS period",
        f"pmod(hash({VERSION}, scored_at), {num_salts}) AS salt",
    )
    replicated_outcomes = (
        deduplicate_in_append_mode(
            outcomes.filter(IS_LABELLED).select(ITEM_ID_COL, "reported_at", LABEL_COL)
        )
        .selectExpr(
            "*",
            f"explode(array({_time_bucket_sql('reported_at')} - 1, {_time_bucket_sql('reported_at')})) AS period",
        )
        .selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
    )
    labelled_scores = (
        salted_scores.join(replicated_outcomes, [ITEM_ID_COL, "period", "salt"])
        .filter(
            f"reported_at BETWEEN scored_at AND scored_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS"
        )
        .select(ITEM_ID_COL, VERSION, "scored_at", "reported_at", "score", LABEL_COL)
        .withColumn("is_correct", expr(f"({PREDICTED_LATE}) = ({LABEL_COL} = 1)"))
    )
    return start_appends(labelled_scores, table)
