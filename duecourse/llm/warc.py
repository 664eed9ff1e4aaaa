"""WARC (ISO 28500) writer for web pages and a validating reader, with one gzip member per record.

Files are the unit of parallelism. Each task streams its files and holds one batch of records in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from duecourse.llm.batches import batch_by_size, iter_text_slices
from duecourse.llm.documents import sanitize_text
from duecourse.llm.files import MANIFEST, create_empty_folder
from duecourse.storage.paths import escape_glob
from duecourse.storage.scratch import materialize
from duecourse.storage.shipping import ship_package
from duecourse.storage.task_files import create_file, open_file

GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Magic bytes of a deflate-compressed gzip member and of a WARC record.
GZIP_MARK, RECORD_MARK = b"\x1f\x8b\x08", b"WARC/"
# Compressed bytes to read in order to decode the start of a member's content.
PROBE_BYTES = 4 << 10
READ_BYTES = 32 << 10
# Spark and Arrow cannot hold a 2 GiB value. Records over this limit are reported as faults, never truncated.
MAX_RECORD_BYTES = 1 << 30
HEADER_BYTES = 1 << 10
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


class DamagedArchiveError(ValueError):
    """Raised for a corrupt gzip member, invalid record framing or a failed digest check."""


def _format_sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _target_uri(page: Mapping) -> str:
    return quote(page["url"], safe=punctuation) if page["url"] else "about:blank"


def _record_id(page: Mapping, payload_digest: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize ``page`` as a response record, or as a revisit record if it duplicates an ``original`` page."""
    payload = page["payload"]
    original = page["original"]
    payload_digest = _format_sha1_digest(payload)
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + HEADER_TERMINATOR


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original`` to pages with a duplicate payload. Only duplicated digests are joined back to the payloads."""
    payloads_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    by_digest = payloads_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates_df = materialize(
        originals_df.where("pages > 1").drop("pages"), "repeated-payloads"
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )
    return payloads_df.join(duplicates_df, "digest", "left").select(
        "page_id", "url", "payload", original.alias("original")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest page_id is stored
    as a response and the others as revisits of it. Rows that tie for that id are all responses, and a null id ranks
    last. Null html becomes an empty payload and a missing url becomes ``about:blank``. ``level`` is the gzip level.
    """
    spark = pages.sparkSession
    ship_package(spark)
    output_dir = create_empty_folder(spark, folder)
    folder_uri = output_dir.uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        record_count = 0
        with create_file(
            f"{folder_uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as stream:
            for batch in itertools.chain([first_batch], batches):
                for row_slice in iter_text_slices(batch["payload"]):
                    for page in batch[row_slice].to_pylist():
                        stream.write(
                            zlib.compress(format_record(page, date), level, GZIP_FORMAT)
                        )
                record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    counts_df = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    total_records = counts_df.agg(F.sum("records")).first()[0] or 0
    (output_dir / MANIFEST).write_json({"records": total_records})
    return total_records


class GzipMemberReader:
    """Decompresses a gzip stream one member at a time. ``offset`` is the start of the next (or corrupt) member."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._pending = b""

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(READ_BYTES)
        return bool(self._pending)

    def inflate_next(self) -> bytes:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        bytes_consumed = 0
        while not decompressor.eof:
            if not self.has_more():
                raise DamagedArchiveError("the file ends inside a gzip member")
            try:
                content += decompressor.decompress(self._pending)
            except zlib.error as error:
                raise DamagedArchiveError(
                    f"a gzip member is damaged: {error}"
                ) from error
            if len(content) > MAX_RECORD_BYTES:
                raise DamagedArchiveError(
                    f"a record has more than {MAX_RECORD_BYTES} bytes"
                )
            bytes_consumed += len(self._pending) - len(decompressor.unused_data)
            self._pending = decompressor.unused_data
        self.offset += bytes_consumed
        return bytes(content)

    def skip_damaged(self) -> None:
        """Seek to the next gzip member that starts with a WARC record, or to the end of the stream."""
        self.offset, self._pending = self.offset + 1, b""
        while buffer := self._peek(READ_BYTES + PROBE_BYTES):
            if _is_record_start(buffer):
                return
            magic_index = buffer.find(GZIP_MARK, 1)
            self.offset += (
                magic_index if magic_index > 0 else min(READ_BYTES, len(buffer))
            )

    def _peek(self, count: int) -> bytes:
        self._stream.seek(self.offset)
        content = self._stream.read(count)
        self._stream.seek(self.offset)
        return content


def _is_record_start(compressed: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(GZIP_FORMAT).decompress(compressed, len(RECORD_MARK))
            == RECORD_MARK
        )
    except zlib.error:
        return False


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and joining continuation lines."""
    lines = (
        re.sub(rb"\r?\n[ \t]+", b" ", raw_header)
        .decode(errors="replace")
        .split("\n")[1:]
    )
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    """Verify an ``algorithm:value`` digest, encoded as base32 or hex, if the record has one."""
    if field not in headers:
        return
    algorithm, _, expected = headers[field].partition(":")
    try:
        actual = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    except (TypeError, ValueError) as error:
        raise DamagedArchiveError(
            f"{field} names the unknown algorithm {algorithm!r}"
        ) from error
    if expected.upper().rstrip("=") not in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    ):
        raise DamagedArchiveError(f"{field} does not match")


def parse_record(member: bytes) -> dict:
    """Parse one record and verify its digests. Framing relies on Content-Length, never on the block's contents."""
    raw_header, _, body = member.partition(HEADER_TERMINATOR)
    if not raw_header.startswith(RECORD_MARK):
        raise DamagedArchiveError("a gzip member holds no WARC record")
    headers = _parse_header_fields(raw_header)
    length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or body[int(length) :] != HEADER_TERMINATOR
    ):
        raise DamagedArchiveError(
            "content-length does not end the record where its gzip member ends"
        )
    payload = block = body[: int(length)]
    _verify_digest(headers, "warc-block-digest", block)
    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, payload = (*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b"")[
            :2
        ]
        http_headers = _parse_header_fields(raw_http_header)
    # For revisit, truncated and segmented records, the payload digest covers content that is not fully in the record.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order, with a ``fault`` entry for each invalid record or corrupt gzip range."""
    reader = GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        try:
            yield {"offset": offset, **parse_record(reader.inflate_next())}
        except DamagedArchiveError as error:
            yield {"offset": offset, "fault": str(error)}
            if reader.offset == offset:
                reader.skip_damaged()


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    The first corrupt record fails the job. With ``strict=False`` it becomes a row with file, offset and fault instead,
    and reading resumes at the next record. Returns an empty DataFrame if the folder has no archives.
    """

    def read_file(path: str) -> Iterator[dict]:
        with open_file(path) as stream:
            for record in read_records(stream):
                if strict and "fault" in record:
                    raise DamagedArchiveError(
                        f"{path} at byte {record['offset']}: {record['fault']}"
                    )
                yield {"file": path, **record}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for path in batch["path"].to_pylist()
            for record in read_file(path)
        )
        for chunk in batch_by_size(
            records, lambda record: HEADER_BYTES + len(record.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    ship_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return (
        reader.load(escape_glob(folder))
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )
