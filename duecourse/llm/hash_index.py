"""In-memory structure and shared file format for one task's partition of an extendible hash index.

The low bits of a key select a directory slot, which points to a bucket. An overflowing bucket splits on its next bit;
if its local depth equals the global depth, the directory doubles first (Fagin et al., "Extendible hashing", 1979).
Hash collisions are resolved by chaining and comparing the text bytes.

The file is Parquet with one row group per bucket and the directory in its footer. A lookup therefore reads one
bucket, while Spark can scan all entries without reading the text column.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

BUCKET_KEYS = 256
CACHED_BUCKETS = 256

ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)


def text_digest(text: bytes) -> str:
    """Return the SHA-256 hex digest used as the join key between rows and index entries."""
    return hashlib.sha256(text).hexdigest()


@dataclass(slots=True)
class IndexEntry:
    """A distinct text with the largest id and the row count of its duplicate group."""

    text: bytes
    keep_id: int | None
    group_size: int

    def as_row(self) -> dict:
        digest = text_digest(self.text)
        return {
            "text": self.text,
            "text_sha256": digest,
            "keep_id": self.keep_id,
            "group_size": self.group_size,
        }


@dataclass(eq=False)
class Bucket:
    """Collision chains for keys that share their lowest ``depth`` bits."""

    depth: int = 0
    chains: dict[int, list[IndexEntry]] = field(default_factory=dict)

    def find(self, key: int, text: bytes) -> IndexEntry | None:
        return next(
            (entry for entry in self.chains.get(key, ()) if entry.text == text), None
        )

    def append(self, key: int, entry: IndexEntry) -> None:
        self.chains.setdefault(key, []).append(entry)

    def as_table(self) -> pa.Table:
        rows = [
            {"key": key, **entry.as_row()}
            for key, chain in self.chains.items()
            for entry in chain
        ]
        return pa.Table.from_pylist(rows, ENTRY_SCHEMA)


class ExtendibleHash:
    """An extendible hash table with at most ``capacity`` keys per bucket."""

    def __init__(self, capacity: int = BUCKET_KEYS) -> None:
        self.capacity = capacity
        self.directory = [Bucket()]

    def bucket_of(self, key: int) -> Bucket:
        return self.directory[key % len(self.directory)]

    def add(self, key: int, entry: IndexEntry) -> None:
        """Upsert ``entry``, merging it into the existing entry with the same text if there is one."""
        if existing := self.bucket_of(key).find(key, entry.text):
            existing.keep_id = max(
                {existing.keep_id, entry.keep_id} - {None}, default=None
            )
            existing.group_size += entry.group_size
            return
        self.bucket_of(key).append(key, entry)
        while len(self.bucket_of(key).chains) > self.capacity:
            self._split_bucket_of(key)

    def _split_bucket_of(self, key: int) -> None:
        bucket = self.bucket_of(key)
        split_bit = 1 << bucket.depth
        if split_bit == len(self.directory):
            self.directory *= 2
        bucket.depth += 1
        keys_to_move = [
            chain_key for chain_key in bucket.chains if chain_key & split_bit
        ]
        sibling = Bucket(
            bucket.depth,
            {chain_key: bucket.chains.pop(chain_key) for chain_key in keys_to_move},
        )
        for slot in range(
            key % split_bit + split_bit, len(self.directory), 2 * split_bit
        ):
            self.directory[slot] = sibling

    def write(self, stream: pa.NativeFile) -> None:
        non_empty_buckets = dict.fromkeys(
            bucket for bucket in self.directory if bucket.chains
        )
        row_groups = {bucket: index for index, bucket in enumerate(non_empty_buckets)}
        options = {
            "compression": "zstd",
            "use_dictionary": False,
            "write_statistics": False,
        }
        with pq.ParquetWriter(stream, ENTRY_SCHEMA, **options) as writer:
            for bucket in non_empty_buckets:
                entries = bucket.as_table()
                writer.write_table(entries, row_group_size=len(entries))
            writer.add_key_value_metadata(
                {"directory": json.dumps(list(map(row_groups.get, self.directory)))}
            )


class HashIndexReader:
    """Look up entries in a file written by ``ExtendibleHash.write``. Buckets are loaded lazily."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._file = pq.ParquetFile(stream)
        self._directory = json.loads(self._file.metadata.metadata[b"directory"])
        self._bucket = lru_cache(CACHED_BUCKETS)(self._read_bucket)

    def _read_bucket(self, row_group: int) -> Bucket:
        bucket = Bucket()
        for row in self._file.read_row_group(row_group, use_threads=False).to_pylist():
            bucket.append(
                row["key"], IndexEntry(row["text"], row["keep_id"], row["group_size"])
            )
        return bucket

    def find(self, key: int, text: bytes) -> IndexEntry | None:
        row_group = self._directory[key % len(self._directory)]
        return None if row_group is None else self._bucket(row_group).find(key, text)
