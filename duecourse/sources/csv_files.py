"""Read a drop folder of Latin-1 CSV files with varying headers."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    rtrim,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from duecourse.sources.csv_parts import PART_PATH_PATTERN
from duecourse.sources.feeds import ENCODING, Feed, parse_header
from duecourse.sources.schemas import STRING, SchemaError
from duecourse.storage.paths import SharedPath, escape_glob
from duecourse.storage.shipping import ship_package
from duecourse.storage.task_files import open_input_stream

MAX_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class CsvFile:
    """An input file with its size in bytes, header row and parsed column names."""

    path: str
    size: int
    header: str
    columns: list[str]

    def __post_init__(self) -> None:
        if (
            "\r" in self.header.removesuffix("\r")
            or len(self.header) >= MAX_HEADER_BYTES
        ):
            raise SchemaError(
                f"{self.path} does not begin with a header row that ends in a line feed"
            )


@dataclass(frozen=True)
class Layout:
    """Files or folders that share the same ordered columns and line ending (CRLF if ``crlf``, otherwise LF)."""

    columns: tuple[str, ...]
    crlf: bool
    paths: list[str]


def group_by_layout(headers: Iterable[tuple[str, str, Sequence[str]]]) -> list[Layout]:
    """Group files or folders, given as (path, header row, columns) tuples, by layout."""
    paths_by_layout = defaultdict(list)
    for path, header, columns in sorted(headers):
        paths_by_layout[tuple(columns), header.endswith("\r")].append(escape_glob(path))
    return [Layout(*layout, paths) for layout, paths in paths_by_layout.items()]


def _read_header_line(path: str) -> str | None:
    """Return the first non-blank line, minus its line feed, without reading the rest of the file."""
    with io.BufferedReader(open_input_stream(path)) as reader:
        non_blank_lines = (
            line
            for line in iter(partial(reader.readline, MAX_HEADER_BYTES), b"")
            if line.strip(b"\r\n")
        )
        return next(
            (line.removesuffix(b"\n").decode(ENCODING) for line in non_blank_lines),
            None,
        )


def _read_header_lines(paths: pa.Array) -> pa.Array:
    return pa.array(map(_read_header_line, paths.to_pylist()), pa.string())


def find_files(folder: SharedPath, pattern: str, feed: Feed) -> list[CsvFile]:
    """List the non-empty files that match ``pattern``. Executors read only their headers."""
    paths = [escape_glob(path) for path in folder.matching(pattern)]
    if not paths:
        return []
    ship_package(folder.spark)
    files_df = (
        folder.spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        .select(
            "path",
            "length",
            arrow_udf(_read_header_lines, STRING)("path").alias("header"),
        )
        .withColumn("columns", parse_header(rtrim("header", lit("\r")), feed))
    )
    return [CsvFile(*row) for row in files_df.collect() if row.header is not None]


def read_fields(spark: SparkSession, layout: Layout, feed: Feed) -> DataFrame:
    """Read the feed's columns as strings, with each record's ``ragged`` flag, ``path`` and ``position``.

    Sensitive and unknown columns get placeholder names and are dropped right after the scan.
    """
    names = [
        name if name in feed.schema.names else f"skipped_{n}"
        for n, name in enumerate(layout.columns)
    ]
    # Disable column pruning so that the parser detects records with too few or too many fields.
    records_df = spark.read.option("columnPruning", False).csv(
        layout.paths,
        schema=StructType(
            [StructField(name, STRING) for name in (*names, "ragged_record")]
        ),
        header=True,
        multiLine=True,
        # With CRLF auto-detection, the parser treats a lone LF inconsistently: as text or as a record delimiter.
        lineSep="\n",
        recursiveFileLookup=True,
        encoding=ENCODING,
        escape='"',
        # The default, NUL, would drop a NUL that precedes a quote. U+FFFF cannot occur in Latin-1.
        charToEscapeQuoteEscaping="\uffff",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="ragged_record",
    )
    if layout.crlf:
        records_df = records_df.withColumn(names[-1], rtrim(names[-1], lit("\r")))
    return records_df.filter(
        r"trim(BOTH '\r\n' FROM ragged_record) IS DISTINCT FROM ''"
    ).selectExpr(
        "_metadata.file_path AS path",
        "monotonically_increasing_id() AS position",
        "ragged_record IS NOT NULL AS ragged",
        *(
            name if name in names else f"string(NULL) AS {name}"
            for name in feed.schema.names
        ),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def locate_parse_errors(records_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``line_no`` and ``fault`` of each malformed record among those already written.

    Line numbers count records from 1, excluding the header. Positions are consecutive within a file, so line
    numbers are derived from each file's minimum position without a sort.
    """
    start_positions_df = records_df.groupBy("path").agg(
        F.min("position").alias("start")
    )
    path = _percent_decode(col("path"))
    first_line = regexp_extract(path, PART_PATH_PATTERN, 2).try_cast("bigint")
    source_file_name = _percent_decode(regexp_extract(path, PART_PATH_PATTERN, 1))
    return (
        records_df.filter("fault IS NOT NULL")
        .join(start_positions_df, "path")
        .select(
            when(first_line.isNull(), substring_index(path, "/", -1))
            .otherwise(source_file_name)
            .alias("file_name"),
            (col("position") - col("start") + coalesce(first_line, lit(1))).alias(
                "line_no"
            ),
            "fault",
        )
    )
