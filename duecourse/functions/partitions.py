"""Partition keys for incrementally updated tables. The partition count does not scale with the row count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, pmod, shiftright, to_date

ID_BLOCK_BITS = 24
ID_PARTITIONS = 256


def id_partition(id_col: str) -> Column:
    """Assign blocks of 16 million consecutive ids to 256 partitions, round-robin.

    Recent items have nearby ids, so a daily update touches few partitions. Hash partitioning would touch them all.
    """
    return pmod(shiftright(id_col, ID_BLOCK_BITS), lit(ID_PARTITIONS)).cast("string")


def month_partition(timestamp_col: str) -> Column:
    """Return the month as ``yyyy-MM``, or ``undated`` if the timestamp is null."""
    return coalesce(date_format(to_date(timestamp_col), "yyyy-MM"), lit("undated"))
