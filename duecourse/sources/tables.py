"""Read source tables by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecourse.sources.schemas import SOURCE_SCHEMAS
from duecourse.storage.paths import SharedPath


class Tables(Protocol):
    """Any lookup from table name to DataFrame: sources, a warehouse, a set of models or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Sources:
    """The source tables in ``data_dir``, each a Parquet file or folder named ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return (
            name in SOURCE_SCHEMAS and SharedPath(self.spark, self.path(name)).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema stored in its files, for jobs that validate their input."""
        return self.spark.read.parquet(self.path(name))


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run summary. Reading it requires no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
