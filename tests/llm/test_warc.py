"""Tests for writing and reading WARC archives. The corrupt records are synthetic test data."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from duecourse.llm import queries, warc
from duecourse.llm.warc import read_records, read_warc, write_warc
from tests.llm.corpus import read_rows
from tests.support import assert_rows_equal


def make_warc_record(block=b"hello", length=None, more=""):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{more}Content-Length: {len(block) if length is None else length}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(*records):
    return b"".join(map(gzip.compress, records))


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, digest string, original string"
    )


def test_pages_round_trip_with_digest_and_original_page_id(spark, corpus_dir):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in read_rows(corpus_dir, "pages", ["page_id", "html"])
    ]
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    expected = []
    for page_id, payload in payloads:
        dedup_fields = (
            ("response", None)
            if original_ids.get(payload) == page_id
            else ("revisit", original_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    assert_rows_equal(queries.archived_pages(spark, corpus_dir), expected)


def test_warc_syntax_in_payloads_and_urls_does_not_break_framing(spark, tmp_path):
    html = "é\r\n\r\n" + make_warc_record().decode()
    output_dir = str(tmp_path / "crawl 100% [a]")
    rows = [
        (1, "http://example.org/a b\r\nWARC-Type: x", html, "", ""),
        (2, None, html, "", ""),
    ]
    assert (
        write_warc(
            make_pages_df(spark, rows),
            output_dir,
            captured_at=datetime(2026, 1, 2, tzinfo=UTC),
        )
        == 2
    )
    response, revisit = read_warc(spark, output_dir).orderBy("record_type").collect()
    assert (response.payload, response.target_uri) == (html.encode(), "about:blank")
    assert (revisit.payload, revisit.target_uri) == (
        b"",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert revisit.headers["warc-date"] == "2026-01-02T00:00:00Z"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html, "", "")
        for page_id, html in enumerate(["é", "é", "abc", "abc"])
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "headers['page-id']", "record_type"
    )
    assert_rows_equal(
        records_df,
        [("0", "response"), ("1", "response"), ("2", "revisit"), ("3", "response")],
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 20])
def test_gzip_members_are_read_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    blocks = [b"", bytes(range(256)) * 20, b"last"]
    content = archive(*map(make_warc_record, blocks))
    records = list(read_records(io.BytesIO(content)))
    assert [record["payload"] for record in records] == blocks
    assert gzip.decompress(
        content[records[1]["offset"] : records[2]["offset"]]
    ) == make_warc_record(blocks[1])


def test_parses_records_from_third_party_writers():
    headers = (
        f"warc-payload-digest:\r\n\tSHA-256:{hashlib.sha256(b'body').hexdigest()}\r\n"
    )
    headers += "CONTENT-TYPE: application/http;msgtype=response\r\n"
    (record,) = read_records(
        io.BytesIO(
            archive(
                make_warc_record(b"HTTP/1.0 200 OK\nServer: a\n\nbody", more=headers)
            )
        )
    )
    assert (record["payload"], record["http_headers"]) == (b"body", {"server": "a"})


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_warc_record(length=4), "content-length"),
        (make_warc_record(length=6), "content-length"),
        (make_warc_record(length="five"), "content-length"),
        (make_warc_record() + make_warc_record(), "content-length"),
        (
            make_warc_record(more="WARC-Block-Digest: sha1:AAAA\r\n"),
            "warc-block-digest does not match",
        ),
        (
            make_warc_record(more="WARC-Payload-Digest: sha1:AAAA\r\n"),
            "warc-payload-digest does not match",
        ),
        (
            make_warc_record(more="WARC-Block-Digest: rot13:AAAA\r\n"),
            "unknown algorithm",
        ),
        (b"no record at all", "no WARC record"),
    ],
)
def test_reader_reports_malformed_record_and_continues(damaged, fault):
    first, second, third = read_records(
        io.BytesIO(archive(make_warc_record(), damaged, make_warc_record()))
    )
    assert fault in second["fault"] and first["payload"] == third["payload"] == b"hello"


@pytest.mark.parametrize("read_bytes", [7, 1 << 15])
def test_corrupt_gzip_member_does_not_affect_adjacent_members(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    first, middle, last = (
        archive(make_warc_record(block)) for block in (b"first", b"middle", b"last")
    )
    bit_flipped = [
        middle[:pos] + bytes([middle[pos] ^ 0xFF]) + middle[pos + 1 :]
        for pos in range(len(middle))
    ]
    truncated = [middle[:pos] for pos in range(1, len(middle))]
    for corrupt_member in [
        *bit_flipped,
        *truncated,
        bytes(50_000),
        warc.GZIP_MARK * 100,
    ]:
        records = list(read_records(io.BytesIO(first + corrupt_member + last)))
        assert [record.get("payload") for record in records] in (
            [b"first", None, b"last"],
            [b"first", b"middle", b"last"],
        )
        assert records[-1]["offset"] == len(first + corrupt_member)


def test_corrupt_gzip_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid = archive(make_warc_record())
    (tmp_path / "cut.warc.gz").write_bytes(valid + valid[:-3])
    (tmp_path / "flipped.warc.gz").write_bytes(
        valid[:-8] + bytes(4) + valid[-4:] + valid
    )
    records_df = read_warc(spark, str(tmp_path), strict=False).selectExpr(
        "offset", "left(fault, 20)"
    )
    truncated = [(0, None), (len(valid), "the file ends inside")]
    bad_crc = [(0, "a gzip member is dam"), (len(valid), None)]
    assert_rows_equal(records_df, truncated + bad_crc)
    with pytest.raises(PythonException, match="warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()
