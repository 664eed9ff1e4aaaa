"""DuckDB reference SQL for parsing and auditing archived CSV records. Tests compare the Spark jobs against it."""

from duecourse.sources.feeds import FEEDS, Feed

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Decode Latin-1 via JSON: casting a blob escapes special bytes as \xNN, and Latin-1 byte NN is \u00NN in JSON.
_RECORD_TEXT = (
    r"""(('"' || replace(record_bytes::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$')"""
)


def _fields(record_expr: str) -> str:
    return f"""[
        if(regexp_full_match(field, '"([^"]|"")*" *'), replace(rtrim(field)[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({record_expr} || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1)
    ]"""


def _split_records(feed: Feed) -> str:
    name_expr = "replace(lower(translate(replace(title, ' (DateOrders)', ''), '()', '')), ' ', '_')"
    if feed.name == "visits":
        name_expr = f"CASE {name_expr} WHEN 'date' THEN 'date_timestamp' WHEN 'ip' THEN 'ip_address' ELSE {name_expr} END"
    return f"""
    SELECT folder, file_name, line_no, names, {_fields(_RECORD_TEXT)} AS fields
    FROM {feed.archive} JOIN (
        SELECT header_line, [{name_expr} FOR title IN {_fields("header_line")}] AS names
        FROM (SELECT DISTINCT header_line FROM {feed.archive})
    ) USING (header_line)
    """


def build_parsed_records_sql(feed: Feed) -> str:
    """Build SQL returning each archived record's key, error (``fault``), validity (``sound``) and typed columns."""
    text_exprs, cast_exprs, error_exprs = [], [], []
    for column in feed.schema:
        name = f'"{column.name}"'
        sql_type = column.dataType.simpleString()
        text = f"fields[list_position(names, '{column.name}')]"
        text_exprs.append(
            rf"if({text} IN {_NULL_TOKENS} OR regexp_full_match({text}, '\s+'), NULL, {text}) AS {name}"
        )
        cast_exprs.append(f"try_cast({name} AS {sql_type}) AS {name}")
        if sql_type != "string":
            pattern = _NUMBER if sql_type == "double" else _INTEGER
            is_number = f"regexp_full_match({name}, '{pattern}') AND try_cast({name} AS {sql_type}) IS NOT NULL"
            error_exprs.append(
                f"if({name} IS NULL OR {is_number}, NULL, '{column.name} is no {sql_type}')"
            )
    return f"""
    SELECT folder, file_name, line_no, if(fits, least({", ".join(error_exprs)}), 'field count differs from header') AS fault,
        fault IS NULL AS sound, {", ".join(cast_exprs)}
    FROM (
        SELECT folder, file_name, line_no, len(fields) = len(names) AS fits, {", ".join(text_exprs)}
        FROM ({_split_records(feed)})
    )
    """


def build_raw_table_sql(feed: Feed, run_date: str) -> str:
    """Build SQL for the feed's expected raw table after loading ``run_date``."""
    return f"""
    WITH records AS MATERIALIZED ({build_parsed_records_sql(feed)})
    SELECT * EXCLUDE (folder, file_name, line_no, fault, sound) FROM records
    WHERE sound AND folder = (SELECT max(folder) FROM records WHERE folder IN ('data', 'data/{run_date}'))
    """


def _to_sorted_csv(names_expr: str, condition: str) -> str:
    return f"coalesce(array_to_string(list_sort([name FOR name IN {names_expr} IF {condition}]), ','), '')"


HEADER_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, folder, file_name, len(names)::INT AS column_count,
        {_to_sorted_csv(str(feed.schema.names), "NOT list_contains(names, name)")} AS missing_columns,
        {_to_sorted_csv("names", f"list_contains({list(feed.sensitive)}, name)")} AS sensitive_columns,
        {_to_sorted_csv("names", f"name NOT IN {(*feed.schema.names, *feed.sensitive)}")} AS unknown_columns,
        count(*) AS record_count, count(*) FILTER (len(fields) != len(names)) AS ragged_records
    FROM ({_split_records(feed)}) GROUP BY folder, file_name, names
    """ for feed in FEEDS)

TYPE_INFERENCE_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, folder, column_name, count(value) AS value_count,
        count(*) FILTER (fits AND value IS NULL) AS missing_count,
        CASE WHEN NOT bool_and(regexp_full_match(trim(value, ' '), '{_NUMBER}')) THEN 'VARCHAR'
            WHEN missing_count > 0 OR NOT bool_and(regexp_full_match(trim(value, ' '), '{_INTEGER}')) THEN 'FLOAT'
            ELSE 'NUMBER' END AS inferred_type
    FROM (
        SELECT folder, column_name, len(fields) = len(names) AS fits, fields[list_position(names, column_name)] AS text,
            if(fits AND text NOT IN {_NULL_TOKENS}, text, NULL) AS value
        FROM (SELECT *, unnest({feed.schema.names}) AS column_name FROM ({_split_records(feed)}))
    ) GROUP BY folder, column_name
    """ for feed in FEEDS)

BROKEN_RECORDS_SQL = " UNION ALL ".join(f"""(
    WITH records AS MATERIALIZED ({build_parsed_records_sql(feed)})
    SELECT '{feed.name}' AS feed, folder, file_name, line_no, fault FROM records WHERE NOT sound
    )""" for feed in FEEDS)
