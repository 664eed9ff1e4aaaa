"""Column expressions shared by all corpus operators, and row filtering based on their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from duecourse.storage.scratch import materialize


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(document_id(), sanitize_text())


def row_key() -> Column:
    """Return a join key that distinguishes rows even with null or duplicate ids. Only duplicate rows share a key."""
    return struct(document_id(), xxhash64(sanitize_text()).alias("text_hash")).alias(
        "row_key"
    )


def filter_by_row_keys(
    documents: DataFrame, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``documents`` per ``row_key`` in ``selected_keys``. ``all_keys`` must hold every row's key.

    Only the keys of dropped or duplicate rows are joined back, which avoids shuffling texts when there are few of them.
    """
    key_flags = all_keys.selectExpr("row_key", "false AS chosen").union(
        selected_keys.selectExpr("row_key", "true")
    )
    key_stats = key_flags.groupBy("row_key").agg(
        expr("any(chosen) AS kept"), expr("count_if(NOT chosen) AS rows")
    )
    dropped_or_duplicate_keys = materialize(
        key_stats.filter("NOT kept OR rows > 1").drop("rows"), "surplus-rows"
    )
    keyed_rows = documents.select(row_key(), struct("*").alias("row"))
    result = keyed_rows.join(dropped_or_duplicate_keys, "row_key", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        result = result.union(
            keyed_rows.join(duplicate_keys, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return result.select("row.*")
