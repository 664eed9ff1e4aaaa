"""Audit archived CSV files for drift from the declared schema before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    concat,
    decode,
    expr,
    lit,
    size,
    sort_array,
)

from duecourse.sources.csv_archive import extract_record_fields
from duecourse.sources.feeds import (
    ENCODING,
    INTEGER_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    Feed,
    parse_header,
    split_fields,
)


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def audit_headers(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's missing, sensitive and unknown columns, and how many records have the wrong field count."""
    required = lit(feed.schema.names)
    sensitive = lit(list(feed.sensitive)).cast("array<string>")
    width_counts_df = records_df.groupBy(
        "folder",
        "file_name",
        "header_line",
        size(split_fields(decode("record_bytes", ENCODING))).alias("width"),
    ).count()
    return (
        width_counts_df.withColumn("names", parse_header(col("header_line"), feed))
        .groupBy("folder", "file_name", "names")
        .agg(
            F.sum("count").alias("record_count"),
            expr("sum(if(width = size(names), 0, count)) AS ragged_records"),
        )
        .select(
            lit(feed.name).alias("feed"),
            "folder",
            "file_name",
            size("names").alias("column_count"),
            _to_sorted_csv(array_except(required, "names")).alias("missing_columns"),
            _to_sorted_csv(array_intersect("names", sensitive)).alias(
                "sensitive_columns"
            ),
            _to_sorted_csv(array_except("names", concat(required, sensitive))).alias(
                "unknown_columns"
            ),
            "record_count",
            "ragged_records",
        )
    )


def infer_types(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Infer the narrowest type (NUMBER, FLOAT or VARCHAR) that fits every value, per folder and column.

    Integer columns with nulls are inferred as FLOAT, matching loaders that infer types. Ragged records are ignored,
    but a folder containing only ragged records still appears in the output.
    """
    kind_expr = f"""CASE
        WHEN ragged THEN NULL
        WHEN text IS NULL OR text IN {NULL_TOKENS} THEN 'missing'
        WHEN text RLIKE r'\\A *+{INTEGER_PATTERN} *+\\z' THEN 'integer'
        WHEN text RLIKE r'\\A *+{NUMBER_PATTERN} *+\\z' THEN 'fraction'
        ELSE 'text' END"""
    return (
        extract_record_fields(records_df, feed)
        .selectExpr("*", "posexplode_outer(places) AS (number, place)")
        .selectExpr("folder", "number", "ragged", "get(fields, place) AS text")
        .selectExpr("folder", "number", f"{kind_expr} AS kind")
        .groupBy("folder", "number")
        .agg(
            expr("count_if(kind != 'missing') AS value_count"),
            expr("count_if(kind = 'missing') AS missing_count"),
            expr(
                "CASE WHEN bool_or(kind = 'text') THEN 'VARCHAR' WHEN bool_or(kind != 'integer') THEN 'FLOAT' "
                "ELSE 'NUMBER' END AS inferred_type"
            ),
        )
        .selectExpr(
            f"'{feed.name}' AS feed",
            "folder",
            f"array{tuple(feed.schema.names)}[number] AS column_name",
            "value_count",
            "missing_count",
            "inferred_type",
        )
    )
