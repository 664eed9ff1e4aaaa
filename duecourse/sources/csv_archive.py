"""Parse and restore the CSV archive: a table with one row per record, holding its raw bytes and file header."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    decode,
    encode,
    lit,
    size,
    transform,
)

from duecourse.sources.csv_files import Layout, group_by_layout
from duecourse.sources.csv_parts import write_parts
from duecourse.sources.feeds import (
    ENCODING,
    Feed,
    apply_types,
    parse_header,
    split_fields,
    normalize_quotes,
)
from duecourse.storage.paths import SharedPath
from duecourse.storage.scratch import materialize

RECORD_KEY = ("folder", "file_name", "line_no")

# Smaller parts would cost more to schedule than to read.
MIN_RECORDS_PER_PART = 2_000


def extract_record_fields(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each record's key, ``ragged`` flag, ``fields`` and ``places`` (the field index of each feed column).

    Each distinct header is parsed once and joined back, so the plan is the same for any number of layouts.
    A column missing from the header has index -1.
    """
    expected_columns = lit(feed.schema.names)
    layouts_df = (
        records_df.select("header_line")
        .distinct()
        .withColumn("names", parse_header(col("header_line"), feed))
        .select(
            "header_line",
            size("names").alias("width"),
            transform(
                expected_columns,
                lambda name: (array_position("names", name) - 1).cast("int"),
            ).alias("places"),
        )
    )
    return (
        records_df.join(materialize(layouts_df, "csv-layouts"), "header_line")
        .withColumn("fields", split_fields(decode("record_bytes", ENCODING)))
        .selectExpr(*RECORD_KEY, "size(fields) != width AS ragged", "fields", "places")
    )


def parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into their key, the feed's typed columns and ``fault``, which is null for valid records."""
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}"
        for index, name in enumerate(feed.schema.names)
    )
    fields_df = extract_record_fields(records_df, feed).selectExpr(
        *RECORD_KEY, "ragged", *field_exprs
    )
    # The generator blocks predicate pushdown. Otherwise a filter on `fault` would re-split the record for each column.
    return apply_types(fields_df, feed).selectExpr("inline_outer(array(struct(*)))")


def get_valid_records(records_df: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Return the valid records of one drop folder, with typed columns and the record key."""
    return (
        parse_records(records_df.filter(col("folder") == folder), feed)
        .filter("fault IS NULL")
        .drop("fault")
    )


def get_malformed_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the key and ``fault`` of each record a load rejects. Content is omitted because it may be sensitive."""
    malformed_df = parse_records(records_df, feed).filter("fault IS NOT NULL")
    return malformed_df.select(lit(feed.name).alias("feed"), *RECORD_KEY, "fault")


def restore_files(
    records_df: DataFrame, feed: Feed, target: SharedPath
) -> list[Layout]:
    """Write the archived records of one drop folder to ``target`` as Latin-1 CSV files.

    Files are split into enough parts to use every core, so that a single task does not bottleneck writes or reads.
    """
    counts_df = records_df.groupBy("header_line").agg(count("*").alias("records"))
    header_stats = counts_df.withColumn(
        "names", parse_header(col("header_line"), feed)
    ).collect()
    if not header_stats:
        return []
    headers, record_counts, columns = zip(*header_stats, strict=True)
    lines_df = records_df.select(
        (array_position(lit(list(headers)), col("header_line")) - 1).alias("layout"),
        col("file_name").alias("file"),
        "line_no",
        col("line_no").alias("position"),
        encode(normalize_quotes(decode("record_bytes", ENCODING)), ENCODING).alias(
            "content"
        ),
    )
    records_per_core = math.ceil(
        sum(record_counts) / records_df.sparkSession.sparkContext.defaultParallelism
    )
    folders = write_parts(
        lines_df, headers, target, max(records_per_core, MIN_RECORDS_PER_PART)
    )
    return group_by_layout(zip(folders, headers, columns, strict=True))
