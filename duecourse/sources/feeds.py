"""Definitions of the two CSV feeds and the rules for parsing them into typed rows.

The same quoting rule applies to files of any size and to archived records: a quote is special only at the start of
a field. Commas and line breaks are then treated as literal text up to the next quote that is not doubled. Anywhere
else, as in ``26" wheel``, a quote is an ordinary character.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from duecourse.sources.schemas import RAW_ORDERS, RAW_VISITS

ENCODING = "ISO-8859-1"
DEFAULT_FOLDER = "data"

# Strings that represent null in the feeds.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Latin-1 whitespace characters.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Latin-1 uppercase letters for ``translate``. ``lower`` takes seconds per executor to load its Unicode tables.
UPPERCASE_LETTERS = "".join(filter(str.isupper, bytes(range(256)).decode(ENCODING)))

INTEGER_PATTERN = "[+-]?[0-9]++"
NUMBER_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"

# Patterns for quoted content and for a complete field. Possessive quantifiers keep matching linear in input length.
QUOTED_TEXT = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{QUOTED_TEXT}")?+[^,]*+'

FIELD_COUNT_ERROR = "field count differs from header"


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition, including its target raw table and its record archive table."""

    name: str
    table: str
    archive: str
    schema: StructType
    sensitive: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)


ORDERS = Feed(
    name="orders",
    table="raw_supply_chain",
    archive="order_csv_records",
    schema=RAW_ORDERS,
    sensitive=(
        "customer_email",
        "customer_password",
        "customer_street",
        "product_description",
        "product_image",
        "order_zipcode",
    ),
)
VISITS = Feed(
    name="visits",
    table="raw_web_traffic",
    archive="visit_csv_records",
    schema=RAW_VISITS,
    aliases={"date": "date_timestamp", "ip": "ip_address"},
)
FEEDS = (ORDERS, VISITS)


def dated_folder(drop_date: date) -> str:
    """Return the landing folder for ``drop_date``."""
    return f"{DEFAULT_FOLDER}/{drop_date.isoformat()}"


def _unquote(text: Column) -> Column:
    """Unquote a field, dropping whitespace after the closing quote. Keep the quotes if any other text follows."""
    pattern = rf'\A"({QUOTED_TEXT})"[\x00- ]*+\z'
    content = replace(regexp_extract(text, pattern, 1), lit('""'), lit('"'))
    return when(text.startswith('"') & text.rlike(pattern), content).otherwise(text)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Most records have no quotes and use a much cheaper plain split."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def normalize_quotes(record: Column) -> Column:
    """Requote a record so that it parses as a single record with the same fields in any file.

    An empty record is written as two quotes, because CSV readers skip empty lines.
    """
    escaped_fields = transform(
        split_fields(record), lambda text: replace(text, lit('"'), lit('""'))
    )
    quoted_record = concat(lit('"'), array_join(escaped_fields, '","'), lit('"'))
    is_plain = (record != "") & ~(
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    return when(is_plain, record).otherwise(quoted_record)


def parse_header(header: Column, feed: Feed) -> Column:
    """Parse a header row into normalized column names, applying the feed's aliases."""

    def normalize_column_name(text: Column) -> Column:
        cleaned = regexp_replace(text, r" \(DateOrders\)|[()]", "")
        name = translate(
            cleaned, UPPERCASE_LETTERS + " ", UPPERCASE_LETTERS.lower() + "_"
        )
        alias_exprs = [
            when(name == alias, canonical_name)
            for alias, canonical_name in feed.aliases.items()
        ]
        return coalesce(*alias_exprs, name)

    return transform(split_fields(header), normalize_column_name)


def _null_if_missing(text: Column) -> Column:
    is_blank = ltrim(text, lit(WHITESPACE)) == ""
    return when(~(is_blank | text.isin(*NULL_TOKENS)), text)


def _parse_numbers(raw_values: Column, sql_type: str) -> Column:
    """Parse each string as ``sql_type``, or null if invalid. A cast alone would accept more formats."""
    pattern = NUMBER_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return transform(
        raw_values,
        lambda text: when(text.rlike(rf"\A{pattern}\z"), text.try_cast(sql_type)),
    )


def _build_numeric_errors(
    names: Sequence[str], raw_values: Column, numbers: Column, sql_type: str
) -> Column:
    """Return an error message for each column whose non-null value did not parse to a finite number."""

    def is_invalid(message: Column, index: Column) -> Column:
        return raw_values[index].isNotNull() & (
            numbers[index].isNull() | numbers[index].isin(math.inf, -math.inf)
        )

    return F.filter(lit([f"{name} is no {sql_type}" for name in names]), is_invalid)


def apply_types(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast string columns to the feed's schema and add ``fault``: one validation error per record, or null if valid.

    ``df`` must have a string column for each feed column and a boolean ``ragged``. Other columns pass through.

    Columns of the same type are processed as one array. Per-column expressions would generate a method too large
    for the JVM to JIT-compile, which runs several times slower.
    """
    columns_by_type = defaultdict(list)
    for column in feed.schema:
        columns_by_type[column.dataType.simpleString()].append(column.name)
    text_arrays, value_arrays, select_exprs, errors = {}, {}, {}, []
    for sql_type, names in columns_by_type.items():
        text_col, value_col = f"{sql_type}_texts", f"{sql_type}_values"
        text_arrays[text_col] = transform(array(*names), _null_if_missing)
        select_exprs |= {
            name: f"{value_col}[{index}] AS {name}" for index, name in enumerate(names)
        }
        if sql_type == "string":
            value_arrays[value_col] = col(text_col)
        else:
            value_arrays[value_col] = _parse_numbers(col(text_col), sql_type)
            errors.append(
                _build_numeric_errors(names, col(text_col), col(value_col), sql_type)
            )
    error = when(col("ragged"), FIELD_COUNT_ERROR).otherwise(array_min(concat(*errors)))
    passthrough_cols = [
        name for name in df.columns if name not in (*select_exprs, "ragged")
    ]
    typed_df = (
        df.withColumns(text_arrays).withColumns(value_arrays).withColumn("fault", error)
    )
    return typed_df.selectExpr(
        *passthrough_cols, *(select_exprs[name] for name in feed.schema.names), "fault"
    )
