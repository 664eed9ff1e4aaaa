"""Export tables as CSV for spreadsheets and tools that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecourse.storage.paths import escape_glob

# Escape quotes by doubling them, as most CSV readers expect, and preserve leading and trailing whitespace.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as UTF-8 CSV files with headers to ``folder``, which must not exist yet."""
    df.write.csv(folder, mode="errorifexists", **CSV_FORMAT)


def export_statement(
    spark: SparkSession, statement: str, folder: str, file_format: str = "csv"
) -> None:
    """Write the full result of a SQL statement in ``file_format`` to ``folder``, which must not exist yet."""
    spark.sql(statement).write.save(
        folder, file_format, **(CSV_FORMAT if file_format == "csv" else {})
    )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns by name from a CSV export. An empty field is null; ``""`` is an empty string."""
    raw_df = spark.read.csv(
        escape_glob(folder),
        multiLine=True,
        nullValue="\0",
        mode="FAILFAST",
        **CSV_FORMAT,
    )
    return raw_df.select(
        *(raw_df[column.name].cast(column.dataType) for column in schema)
    )
