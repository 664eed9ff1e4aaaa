"""Split CSV files into parts that Spark can read in parallel.

Quoted fields may contain newlines, so Spark reads each CSV file in a single task. Each part is a standalone file
with a header, stored under ``file=<name>/first_line=<n>/`` to identify its source file and record offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    count_if,
    decode,
    encode,
    expr,
    last,
    length,
    lit,
    row_number,
    when,
    zeroifnull,
)

from duecourse.sources.feeds import ENCODING, QUOTED_TEXT
from duecourse.storage.paths import SharedPath, escape_glob

PART_PATH_PATTERN = "/file=([^/]+)/first_line=(-?[0-9]+)/[^/]+$"

# Matches a line that starts a record and ends inside a quoted field.
UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'

# About 100 MB of order records.
MAX_RECORDS_PER_PART = 200_000


def write_parts(
    lines_df: DataFrame,
    headers: Sequence[str],
    target: SharedPath,
    records_per_part: int,
) -> list[str]:
    """Write ``lines_df`` as CSV part files and return the output folder for each header.

    Expects the columns ``layout`` (index into ``headers``), ``file`` (source file name), ``line_no`` (record
    number), ``position`` (sort key within the file) and ``content`` (the line as bytes).
    """
    partition_cols = ("layout", "file", "first_line")
    part_size = min(records_per_part, MAX_RECORDS_PER_PART)
    header = concat(encode(lit(list(headers))[col("layout")], ENCODING), lit(b"\n"))
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("position")) == 1
    )
    (
        lines_df.withColumn(
            "first_line", expr(f"line_no - pmod(line_no - 1, {part_size})")
        )
        .withColumn(
            "content",
            when(is_first, concat(header, "content")).otherwise(col("content")),
        )
        .sortWithinPartitions(*partition_cols, "position")
        .select(*partition_cols, col("content").cast("string"))
        .write.partitionBy(*partition_cols)
        .text(target.uri)
    )
    return [(target / f"layout={index}").uri for index in range(len(headers))]


def _quote_state_after(window: WindowSpec, initial: int) -> Column:
    """Return the quote state (1 inside, 0 outside) after the lines or blocks in ``window``, given ``initial``.

    ``exits`` holds each row's exit state for both entry states. A row preserves the state, flips it, or resets it
    to a fixed value, so the result depends only on the last reset and the number of flips since.
    """
    from_outside = col("exits")[0]
    from_inside = col("exits")[1]
    flip_count = count_if(from_outside > from_inside)
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    )
    return (
        coalesce(last_reset.over(window), lit(initial)) + flip_count.over(window)
    ) % 2


def _with_entry_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``entries``: the quote state at the start of each row, for both possible initial states."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flips_df = df.withColumn(
        "flips", expr("count_if(exits[0] > exits[1])").over(preceding)
    )
    return flips_df.withColumn(
        "entries",
        array(_quote_state_after(preceding, 0), _quote_state_after(preceding, 1)),
    )


def _read_lines(file: SharedPath) -> DataFrame:
    text = decode("content", ENCODING)
    exit_states = array(
        text.rlike(UNCLOSED_QUOTE_PATTERN),
        concat(lit('"'), text).rlike(UNCLOSED_QUOTE_PATTERN),
    ).cast("array<int>")
    return (
        file.spark.read.text(escape_glob(file.uri), lineSep="\n")
        .selectExpr(
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row",
            "value",
        )
        .withColumn("content", col("value").cast("binary"))
        .withColumn("blank", length(btrim("content", lit(b"\r"))) == 0)
        .withColumn(
            "exits",
            when(contains("content", lit(b'"')), exit_states).otherwise(lit([0, 1])),
        )
    )


def _number_records(lines_df: DataFrame) -> DataFrame:
    """Assign each line the ``line_no`` of its record, starting at 0 for the header.

    A non-blank line starts a record if it begins outside quotes. Record starts are counted per file block for both
    initial quote states; the preceding blocks determine which count applies.
    """
    block_window = Window.partitionBy("block").orderBy("row")
    file_window = Window.orderBy("block")
    lines_df = _with_entry_states(lines_df, block_window)
    start_counts = [
        expr(f"count_if(NOT blank AND entries[{initial}] = 0)") for initial in (0, 1)
    ]
    exit_states = expr(
        "max_by(array(exits[entries[0]], exits[entries[1]]), row) AS exits"
    )
    blocks_df = _with_entry_states(
        lines_df.groupBy("block").agg(
            exit_states, array(*start_counts).alias("starts")
        ),
        file_window,
    )
    offset = F.sum(expr("starts[entries[0]]")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        lines_df.withColumn(
            "starts", array(*(count.over(running_window) for count in start_counts))
        )
        .join(
            blocks_df.select(
                "block",
                expr("entries[0] AS initial"),
                zeroifnull(offset).alias("before"),
            ),
            "block",
        )
        .selectExpr(
            "before + starts[initial] - 1 AS line_no",
            "struct(block, row) AS position",
            "content",
        )
    )


def split_file(file: SharedPath, header: str, target: SharedPath) -> str:
    """Split a file in parallel, using the same record boundaries as a sequential read.

    Returns the folder containing the part files.
    """
    records_df = _number_records(_read_lines(file)).filter("line_no > 0")
    lines_df = records_df.withColumns(
        {"layout": lit(0), "file": lit(file.uri.rpartition("/")[2])}
    )
    return write_parts(lines_df, [header], target, MAX_RECORDS_PER_PART)[0]
