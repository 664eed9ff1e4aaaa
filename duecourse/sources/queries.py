"""Entry points that inspect the archived CSV drops in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.operators.rows import union_all
from duecourse.session import run_concurrently
from duecourse.sources.csv_archive import get_malformed_records
from duecourse.sources.csv_audit import audit_headers, infer_types
from duecourse.sources.feeds import FEEDS
from duecourse.sources.tables import Sources


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its feed's declared columns before loading."""
    sources = Sources(spark, data_dir)
    return union_all(audit_headers(sources[feed.archive], feed) for feed in FEEDS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values in each drop to detect schema drift."""
    sources = Sources(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, lambda feed: infer_types(sources[feed.archive], feed), FEEDS
        )
    )


def csv_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records a load would reject, with file, line number and error, so the sender can fix them."""
    sources = Sources(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda feed: get_malformed_records(sources[feed.archive], feed),
            FEEDS,
        )
    )
