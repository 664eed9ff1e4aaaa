"""Register a warehouse as a catalog database so that other Spark sessions can query it by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from duecourse.models.catalog import STAGING_MODELS
from duecourse.session import run_concurrently
from duecourse.storage.catalog import (
    create_database,
    get_table_type,
    register_table,
    register_view,
)
from duecourse.storage.warehouse import Warehouse


def publish_database(warehouse: Warehouse, database: str) -> None:
    """Register the current version of every table, and the staging models as permanent views over the raw tables."""
    create_database(warehouse, database)
    table_names = warehouse.table_names()
    run_concurrently(
        warehouse.spark,
        lambda name: register_table(warehouse, database, name),
        table_names,
    )
    for model in STAGING_MODELS:
        (raw_table,) = model.reads
        if raw_table in table_names:
            register_view(
                warehouse.spark,
                database,
                model.name,
                model.transform.sql(f"`{database}`.{raw_table}"),
            )


def describe_database(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> list[tuple[str, str, int, int]]:
    """Query each table in a new session and return its name, type (``view`` or ``table``), and row and column counts."""
    client_session = spark.newSession()

    def describe_table(name: str) -> tuple[str, str, int, int]:
        df = client_session.sql(f"SELECT * FROM `{database}`.{name}")
        table_type = (
            "view"
            if get_table_type(client_session, database, name) == "VIEW"
            else "table"
        )
        return name, table_type, df.count(), len(df.columns)

    return run_concurrently(client_session, describe_table, table_names)
