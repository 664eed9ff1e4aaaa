"""Register warehouse tables in the Spark catalog so that SQL clients and BI tools can query them by name.

Catalog entries only reference the warehouse's files. Replacing or dropping one does not delete data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from duecourse.storage.paths import escape_glob
from duecourse.storage.warehouse import Table, Version, Warehouse

DATABASES_FOLDER = "_databases"


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(warehouse: Warehouse, database: str) -> None:
    """Create ``database`` if it does not exist, and record it in the warehouse as a publish target."""
    location = (warehouse.root / DATABASES_FOLDER / database).qualified()
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location.uri)}"
    )
    location.create_folder()


def list_databases(warehouse: Warehouse) -> list[str]:
    """List the databases in this session's catalog that the warehouse has been published to."""
    return [
        name
        for name in (warehouse.root / DATABASES_FOLDER).names()
        if warehouse.spark.catalog.databaseExists(name)
    ]


def get_table_type(spark: SparkSession, database: str, name: str) -> str | None:
    """Return ``VIEW``, ``EXTERNAL`` or ``MANAGED``, or ``None`` if the table is not in the catalog."""
    identifier = _quote_identifier(database, name)
    return (
        spark.catalog.getTable(identifier).tableType
        if spark.catalog.tableExists(identifier)
        else None
    )


def _drop_table_or_view(
    spark: SparkSession, identifier: str, table_type: str | None
) -> None:
    if table_type == "MANAGED":
        raise FileExistsError(
            f"{identifier} is a managed table; replacing it would delete its data"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {identifier}")


def register_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create or replace a permanent view."""
    if (table_type := get_table_type(spark, database, name)) != "VIEW":
        _drop_table_or_view(spark, _quote_identifier(database, name), table_type)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS {query}")


def _build_multi_folder_query(table: Table, version: Version) -> str:
    path_glob = (
        escape_glob(table.location.qualified().uri)
        + "/{"
        + ",".join(version.folders.values())
        + "}"
    )
    query = (
        version.merge_query
        or f"SELECT {', '.join(map(_quote_identifier, version.schema.names))} FROM {{rows}}"
    )
    return query.replace("{rows}", f"parquet.{_quote_identifier(path_glob)}")


def register_table(warehouse: Warehouse, database: str, name: str) -> None:
    """Point the catalog entry ``name`` at the table's current version.

    A single-folder table is registered as an external table, which switches versions atomically. A table that
    spans multiple folders is registered as a view.
    """
    spark = warehouse.spark
    table = warehouse.table(name)
    identifier = _quote_identifier(database, name)
    version = table.current()
    if len(version.folders) > 1:
        register_view(spark, database, name, _build_multi_folder_query(table, version))
        return
    location = (
        table.location / next(iter(version.folders.values()), "no-rows")
    ).qualified()
    location.create_folder()
    table_type = get_table_type(spark, database, name)
    schema = version.schema.toNullable()
    if (
        table_type == "EXTERNAL"
        and spark.table(identifier).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            f"ALTER TABLE {identifier} SET LOCATION {_quote_literal(location.uri)}"
        )
    else:
        _drop_table_or_view(spark, identifier, table_type)
        spark.sql(
            f"CREATE TABLE {identifier} ({schema.toDDL()}) USING parquet LOCATION {_quote_literal(location.uri)}"
        )
