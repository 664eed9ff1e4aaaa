"""Timestamp parsing and derived calendar fields.

Timestamps are timezone-naive and are never converted to a timezone-aware type here, so neither the session time
zone nor a daylight-saving gap can shift a value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr, lit, month, to_date, trunc, year

# M/d/yyyy H:mm, with or without zero padding. The second alternative is a catch-all for any other input.
TIMESTAMP_PATTERN = r"(?s)\A(?:(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d\d)|.*)\z"


def parse_timestamp_sql(text_col: str) -> str:
    """Return SQL that parses ``text_col`` as ``M/d/yyyy H:mm``. Other formats and invalid timestamps become null."""
    return f"try_cast(regexp_replace({text_col}, r'{TIMESTAMP_PATTERN}', '$3-$1-$2 $4') AS timestamp_ntz)"


def parse_timestamp(text_col: str) -> Column:
    return expr(parse_timestamp_sql(text_col))


def period_start(timestamp: str | Column, period: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``week`` (Monday), ``month`` or ``year``."""
    return trunc(to_date(timestamp), period)


def day_of_week(timestamp: str | Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def month_number(timestamp: str | Column) -> Column:
    """Return the number of months since year 0, a numeric feature that tree models can split on."""
    return year(timestamp) * 12 + month(timestamp) - 1


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would convert from the system to the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
