"""Tests for ingesting CSV drops. All malformed records and sensitive values are synthetic."""

import gzip
import logging
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from duecourse.plans import load
from duecourse.plans.load import load_drop, load_feed
from duecourse.session import session_defaults
from duecourse.sources import csv_parts, drops
from duecourse.sources.csv_archive import (
    RECORD_KEY,
    get_malformed_records,
    get_valid_records,
)
from duecourse.sources.csv_files import find_files
from duecourse.sources.drops import archived_drops, delivered_drops
from duecourse.sources.feeds import ORDERS, FIELD_COUNT_ERROR, VISITS
from duecourse.sources.schemas import SchemaError, require_columns
from duecourse.sources.tables import Sources
from tests.rows import (
    SECRET,
    make_archive_rows,
    to_csv_lines,
    make_order_item,
    make_visit,
    write_csv,
    write_drop,
)
from tests.support import assert_rows_equal, make_source_df, write_sources


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_preserves_string_values(spark, tmp_path, folders, warehouse, line_end):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "a\rb",
        "ends\\",
        " padded ",
        "ÿéß",
        "#1",
        "na",
        "x" * 100_000,
    ]
    rows = [make_visit(ip_address=text, url=text) for text in texts]
    write_csv(tmp_path / "data/visits.csv", to_csv_lines(VISITS, rows), line_end)
    load_feed(folders, VISITS, None, warehouse)
    assert_rows_equal(
        warehouse[VISITS.table], make_source_df(spark, VISITS.table, rows)
    )


def test_missing_value_markers_load_as_null(tmp_path, folders, warehouse):
    null_markers = [
        "",
        " ",
        " \t\n",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
    ]
    write_csv(
        tmp_path / "data/visits.csv",
        to_csv_lines(
            VISITS, [make_visit(hour=marker, url=marker) for marker in null_markers]
        ),
    )
    load_feed(folders, VISITS, None, warehouse)
    assert_rows_equal(
        warehouse[VISITS.table].select("hour", "url"),
        [(None, None)] * len(null_markers),
    )


def test_malformed_records_are_reported_by_file_and_line(tmp_path, folders, warehouse):
    header, record = to_csv_lines(VISITS, [make_visit(url="two\nlines")])
    rows = [
        record,
        "cut,short",
        record + ",extra",
        make_visit(hour="9.0"),
        header,
        record,
    ]
    write_csv(tmp_path / "data/visits 1.csv", to_csv_lines(VISITS, rows))
    result = load_feed(folders, VISITS, None, warehouse)
    assert (result.records_read, result.records_broken, result.table_rows) == (6, 4, 2)
    errors_by_line = {
        2: FIELD_COUNT_ERROR,
        3: FIELD_COUNT_ERROR,
        4: "hour is no int",
        5: "hour is no int",
    }
    assert_rows_equal(
        warehouse["raw_web_traffic_broken"],
        [("data", "visits 1.csv", *error) for error in errors_by_line.items()],
    )


def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, folders, warehouse, monkeypatch
):
    monkeypatch.setattr(load, "LAYOUTS_PER_WRITE", 2)
    schema_columns = VISITS.schema.names
    for index, columns in enumerate(
        [schema_columns, ["agent", *reversed(schema_columns)], schema_columns[:-1]]
    ):
        write_csv(
            tmp_path / f"data/visits-{index}.csv",
            to_csv_lines(VISITS, [make_visit()], columns),
        )
    load_feed(folders, VISITS, None, warehouse)
    assert_rows_equal(
        warehouse[VISITS.table],
        make_source_df(
            spark, VISITS.table, [make_visit(), make_visit(), make_visit(url=None)]
        ),
    )


def test_sensitive_values_are_not_written_to_warehouse(tmp_path, folders, warehouse):
    _, record = to_csv_lines(ORDERS, [make_order_item(2)])
    write_drop(
        tmp_path / "data",
        [make_order_item(1), record + ",too wide", make_order_item(3, sales="much")],
    )
    assert load_feed(folders, ORDERS, None, warehouse).table_rows == 1
    stored_rows = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(warehouse.root.uri).rglob("*.parquet")
    ]
    assert SECRET in record and "Renée" in str(stored_rows)
    assert SECRET not in str(stored_rows)


def test_feeds_fall_back_to_default_folder_independently(
    tmp_path, folders, warehouse, caplog
):
    write_drop(tmp_path / "data", [make_order_item(1), make_order_item(2)])
    write_csv(
        tmp_path / "data/2026-02-01/orders.csv",
        to_csv_lines(ORDERS, [make_order_item(3)]),
    )
    with caplog.at_level(logging.WARNING):
        orders_result, visits_result = load_drop(folders, date(2026, 2, 1), warehouse)
    assert (
        orders_result.folder_used,
        orders_result.fell_back,
        orders_result.table_rows,
    ) == ("data/2026-02-01", False, 1)
    assert (visits_result.folder_used, visits_result.fell_back) == ("data", True)
    assert "data/2026-02-01 has no visits files" in caplog.text


def test_file_name_pattern_is_configurable(tmp_path, folders, warehouse):
    write_csv(tmp_path / "data/access.csv", to_csv_lines(VISITS, [make_visit()]))
    with pytest.raises(FileNotFoundError):
        load_feed(folders, VISITS, None, warehouse)
    with delivered_drops(folders.root, {"visits": "access*.csv"}) as custom_drops:
        assert load_feed(custom_drops, VISITS, None, warehouse).table_rows == 1


def load_in_parts(folders, warehouse, monkeypatch):
    monkeypatch.setattr(drops, "MIN_BYTES_TO_CUT", 0)
    monkeypatch.setattr(drops, "CUTTING_COST", 0)
    monkeypatch.setattr(csv_parts, "MAX_RECORDS_PER_PART", 25)
    with session_defaults(
        warehouse.spark, {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        return load_feed(folders, VISITS, None, warehouse)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_splits_on_record_boundaries_and_matches_unsplit_load(
    spark, tmp_path, folders, warehouse, monkeypatch, line_end
):
    # Most lines are inside quoted fields, so most blocks start mid-record, and one record spans several blocks.
    rows = [
        make_visit(hour=index, url='é"\n\n,' * (index % 40)) for index in range(200)
    ]
    rows[50:50] = [
        "",
        "cut,short",
        make_visit(url="long\n" * 2000),
        make_visit(hour="noon"),
    ]
    write_csv(
        tmp_path / "data/visits 1.csv", to_csv_lines(VISITS, [*rows, "last"]), line_end
    )
    load_feed(folders, VISITS, None, warehouse)
    unsplit_df = warehouse[VISITS.table]
    malformed_df = warehouse["raw_web_traffic_broken"]
    assert (len(unsplit_df.inputFiles()), unsplit_df.count(), malformed_df.count()) == (
        1,
        201,
        3,
    )

    load_in_parts(folders, warehouse, monkeypatch)
    assert len(warehouse[VISITS.table].inputFiles()) == 9
    assert_rows_equal(warehouse[VISITS.table], unsplit_df)
    assert_rows_equal(warehouse["raw_web_traffic_broken"], malformed_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unescaped_quotes_parse_identically_in_split_and_unsplit_loads(
    tmp_path, folders, warehouse, monkeypatch, line_end
):
    rng = Random(6)
    fuzz_records = [
        "".join(rng.choices('aé,,""" \n\r', k=rng.randint(0, 8))) for _ in range(4000)
    ]
    records = ['a,26" wheel', *['b,"two\nlines"'] * 300, *fuzz_records, '"']
    write_csv(tmp_path / "data/visits.csv", ["ip,url", *records], line_end)
    unsplit_result = load_feed(folders, VISITS, None, warehouse)
    unsplit_df = warehouse[VISITS.table]
    malformed_df = warehouse["raw_web_traffic_broken"]
    assert unsplit_df.filter("""url IN ('26" wheel', 'two\nlines')""").count() == 301

    assert load_in_parts(folders, warehouse, monkeypatch) == unsplit_result
    assert_rows_equal(warehouse[VISITS.table], unsplit_df)
    assert_rows_equal(warehouse["raw_web_traffic_broken"], malformed_df)


def test_irregular_quotes_parse_identically_from_archive_and_files(
    spark, tmp_path, folders, warehouse
):
    urls = [
        "plain",
        'a"b,c"d',
        '26" x 2"',
        ' "a,b"',
        '"a,b" ',
        '"26" wheel',
        '"a"b',
        "last",
        'a"b\nc"d',
    ]
    lines = [
        "ip,url",
        *(f"{line_no},{url}" for line_no, url in enumerate(urls, start=1)),
    ]
    archive = Sources(
        spark,
        write_sources(
            tmp_path / "archive",
            visit_csv_records=make_archive_rows("data", "visits", lines),
        ),
    )
    with archived_drops(archive) as restored_drops:
        assert load_feed(restored_drops, VISITS, None, warehouse).records_read == len(
            urls
        )
    valid_df = get_valid_records(archive[VISITS.archive], VISITS, "data").drop(
        *RECORD_KEY
    )
    assert_rows_equal(warehouse[VISITS.table], valid_df)
    assert_rows_equal(
        warehouse["raw_web_traffic_broken"],
        get_malformed_records(archive[VISITS.archive], VISITS).drop("feed"),
    )
    assert_rows_equal(
        warehouse["raw_web_traffic_broken"].select("line_no"), [(2,), (4,)]
    )

    # Omit the last record: only the archive can distinguish its embedded line feed from a record delimiter.
    write_csv(tmp_path / "data/visits.csv", lines[:-1])
    load_feed(folders, VISITS, None, warehouse)
    assert_rows_equal(warehouse[VISITS.table], valid_df.filter("ip_address != '9'"))


def test_header_detection_reads_only_start_of_file(tmp_path, folders):
    write_csv(tmp_path / "data/visits-plain.csv", ["", "ip,url"])
    # This gzip file is truncated, so reading it in full would fail.
    (tmp_path / "data/visits-cut.csv.gz").write_bytes(
        gzip.compress(b"Date\n" + Random(7).randbytes(1 << 22))[:-99]
    )
    files = find_files(folders.root / "data", "visits*", VISITS)
    assert sorted(file.columns for file in files) == [
        ["date_timestamp"],
        ["ip_address", "url"],
    ]


def test_rejects_file_without_line_feeds(tmp_path, folders, warehouse):
    write_csv(tmp_path / "data/visits.csv", to_csv_lines(VISITS, [make_visit()]), "\r")
    with pytest.raises(SchemaError, match="line feed"):
        load_feed(folders, VISITS, None, warehouse)


def test_restored_part_files_match_archived_records(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(csv_parts, "MAX_RECORDS_PER_PART", 7)
    archive = Sources(spark, awkward_dir)
    with archived_drops(archive) as restored_drops:
        load_feed(restored_drops, ORDERS, None, warehouse)
        parts = [
            part
            for layout in restored_drops.layouts("data", ORDERS)
            for part in Path(*layout.paths).rglob("part-*")
        ]
    assert len(parts) > 10 and not any(part.exists() for part in parts)
    records_df = archive[ORDERS.archive].filter("folder = 'data'")
    assert_rows_equal(
        warehouse[ORDERS.table],
        get_valid_records(records_df, ORDERS, "data").drop(*RECORD_KEY),
    )
    assert_rows_equal(
        warehouse["raw_supply_chain_broken"],
        get_malformed_records(records_df, ORDERS).drop("feed"),
    )


def test_random_text_round_trips_through_archive_and_files(spark, tmp_path, warehouse):
    rng = Random(5)

    def make_random_text():
        return "".join(
            rng.choices('a,""\n\r\\ \t\0\x1a\x85\xa0ÿ#\'', k=rng.randint(0, 4))
        )

    rows = [
        make_visit(
            ip_address=make_random_text(),
            product=make_random_text(),
            url=make_random_text(),
            hour=index,
        )
        for index in range(3000)
    ]
    records = make_archive_rows(
        "data", "visits.csv", to_csv_lines(VISITS, [*rows, " ", "", '"a\nb"', "\t"])
    )
    archive = Sources(
        spark, write_sources(tmp_path / "archive", visit_csv_records=records)
    )
    normalized_rows = [
        {name: value if str(value).strip() else None for name, value in row.items()}
        for row in rows
    ]
    expected_df = make_source_df(spark, VISITS.table, normalized_rows)
    assert_rows_equal(
        get_valid_records(archive[VISITS.archive], VISITS, "data").drop(*RECORD_KEY),
        expected_df,
    )
    with archived_drops(archive) as restored_drops:
        assert load_feed(restored_drops, VISITS, None, warehouse).records_broken == 4
    assert_rows_equal(warehouse[VISITS.table], expected_df)


def test_failed_restore_is_not_treated_as_missing_drop(
    spark, awkward_dir, warehouse, monkeypatch
):
    def fail_during_restore(records_df, feed, target):
        target.create_folder()
        raise OSError("storage is away")

    with archived_drops(Sources(spark, awkward_dir)) as restored_drops:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
            patch.setattr(drops, "restore_files", fail_during_restore)
            load_feed(restored_drops, VISITS, date(2026, 2, 1), warehouse)
        assert (
            load_feed(restored_drops, VISITS, date(2026, 2, 1), warehouse).folder_used
            == "data/2026-02-01"
        )


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="id is bigint but must be int; name is absent but must be string",
    ):
        require_columns(spark.range(1), {"id": "int", "name": "string"}, "the job")
