"""Data freshness checks for the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from duecourse.functions.dates import parse_timestamp, timestamp_literal
from duecourse.operators.rows import union_all
from duecourse.sources.schemas import STRING
from duecourse.sources.tables import Tables

# Event-time column of each source table.
EVENT_TIME_COLUMNS = {
    "raw_supply_chain": "order_date",
    "raw_web_traffic": "date_timestamp",
    "open_orders": "snapshot_date",
    "risk_scores": "scored_at",
    "delivery_outcomes": "reported_at",
}
MAX_LAG_HOURS = 24


def check_freshness(
    sources: Tables, check_time: datetime, max_lag_hours: float = MAX_LAG_HOURS
) -> DataFrame:
    """Return each source's latest event time and lag at ``check_time``, excluding future-dated rows from both."""
    check_ts = timestamp_literal(check_time)

    def summarize_source(name: str, column: str) -> DataFrame:
        df = sources[name]
        event_time = (
            parse_timestamp(column)
            if df.schema[column].dataType == STRING
            else col(column)
        )
        return df.select(
            event_time.cast("timestamp_ntz").alias("row_time"),
            check_ts.alias("check_time"),
        ).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(*) - count(row_time) AS undated_rows",
            "count_if(row_time > check_time) AS future_rows",
            "max(if(row_time <= check_time, row_time, NULL)) AS newest_time",
        )

    lag_seconds = (check_ts - col("newest_time")).cast("decimal(24, 6)").cast("double")
    return (
        union_all(
            summarize_source(name, column)
            for name, column in EVENT_TIME_COLUMNS.items()
        )
        .withColumn("lag_hours", lag_seconds / 3600)
        .withColumn("is_stale", coalesce(col("lag_hours") > max_lag_hours, lit(True)))
    )
