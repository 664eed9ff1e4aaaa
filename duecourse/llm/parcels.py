"""Bulk shuffle of fixed-width records. Each Spark row is a message holding all records from one task to one shard.

Without batching, a job with one record per token would spend most of its time and disk space on row overhead. Large
messages are byte-transposed and compressed. Small ones are sliced and concatenated with no per-message work, so the
cost falls back to that of plain rows when there are as many shards as records. Shard-local state is saved to a file
in shared storage instead of being shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from duecourse.llm.batches import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_run_offsets,
)
from duecourse.operators.rows import union_all
from duecourse.session import session_defaults
from duecourse.storage.paths import SharedPath, escape_glob
from duecourse.storage.task_files import create_file, open_file

ARROW_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "sender": pa.int32(),
        "records": pa.int32(),
        "content": pa.binary(),
        "kind": pa.string(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(ARROW_SCHEMA)
MIN_COMPRESSED_RECORDS = 256

type Step = Callable[[int, pa.Table], Iterator[pa.RecordBatch]]


def pack(records: np.ndarray) -> bytes:
    stream = zstandard.ZstdCompressor(level=1).compressobj(records.nbytes)
    columns = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    blocks = [
        stream.compress(column.copy()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in columns
    ]
    return b"".join(blocks) + stream.flush()


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(columns.T).view(dtype).ravel()


@dataclass(frozen=True)
class MessageType:
    """A named schema for fixed-width records."""

    name: str
    dtype: np.dtype

    @staticmethod
    def of(name: str, **fields: object) -> MessageType:
        return MessageType(name, np.dtype(list(fields.items())))

    def _records(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return np.rec.fromarrays(columns, self.dtype).view(np.ndarray)

    def save(
        self, folder: str, shard: int, *columns: np.ndarray, version: int = 0
    ) -> None:
        """Write one record per row of ``columns`` to shared storage. A retried task must write the same records."""
        with create_file(f"{folder}/{self.name}-{version}-{shard:07d}") as stream:
            stream.write(pack(self._records(columns)))

    def load(self, folder: str, shard: int, version: int = 0) -> np.ndarray:
        with open_file(f"{folder}/{self.name}-{version}-{shard:07d}") as stream:
            return unpack(stream.read(), self.dtype)

    def send(
        self, sender: int, destination: np.ndarray | int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages containing one record per row of ``columns``.

        ``destination`` is either a single shard id or one shard id per row, sorted in ascending order.
        """
        records = self._records(columns)
        destination = np.broadcast_to(destination, len(records))
        offsets = find_run_offsets(destination)
        sizes = np.diff(offsets)
        payloads = build_binary_array(
            records.view(np.uint8), offsets * records.itemsize
        )
        is_large = sizes >= MIN_COMPRESSED_RECORDS
        compressed = (
            pack(records[offsets[i] : offsets[i + 1]]) for i in np.flatnonzero(is_large)
        )
        payloads = pc.replace_with_mask(
            payloads, is_large, pa.array(compressed, pa.binary())
        )
        senders = np.full(len(sizes), sender)
        type_names = pa.repeat(self.name, len(sizes))
        return pa.record_batch(
            [destination[offsets[:-1]], senders, sizes, payloads, type_names],
            ARROW_SCHEMA,
        )

    def _own(self, messages: pa.Table) -> np.ndarray:
        """Return the row indices of messages of this type, sorted by sender."""
        indices = (
            pc.indices_nonzero(pc.equal(messages["kind"].combine_chunks(), self.name))
            .to_numpy()
            .astype(np.int64)
        )
        return indices[
            np.argsort(messages["sender"].take(indices).to_numpy(), kind="stable")
        ]

    def read(self, messages: pa.Table) -> np.ndarray:
        """Return the records of this type sorted by sender, preserving each sender's original order."""
        indices = self._own(messages)
        payloads = messages["content"]
        sizes = messages["records"].take(indices).to_numpy()
        is_large = sizes >= MIN_COMPRESSED_RECORDS
        offsets = lengths_to_offsets(sizes)
        records = np.empty(offsets[-1], self.dtype)
        uncompressed = payloads.take(indices[~is_large]).combine_chunks()
        records[np.repeat(~is_large, sizes)] = flatten_bytes(uncompressed)[0].view(
            self.dtype
        )
        for i in np.flatnonzero(is_large):
            records[offsets[i] : offsets[i + 1]] = unpack(
                payloads[indices[i]].as_buffer(), self.dtype
            )
        return records

    def senders(self, messages: pa.Table) -> np.ndarray:
        """Return the sender of each record returned by ``read``."""
        indices = self._own(messages)
        return np.repeat(
            messages["sender"].take(indices).to_numpy(),
            messages["records"].take(indices).to_numpy(),
        )


def filter_by_type(messages: DataFrame, message_type: MessageType) -> DataFrame:
    return messages.where(col("kind") == message_type.name)


def run_superstep(
    step: Step, num_shards: int, messages: DataFrame, copies: int = 1
) -> DataFrame:
    """Run ``step(shard, messages)`` in one task per shard and return the outgoing messages.

    A step that processes each sender independently can run in ``copies`` tasks per shard, partitioned by sender.
    """

    def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        return step(
            TaskContext.get().partitionId() // copies,
            pa.Table.from_batches(batches, ARROW_SCHEMA),
        )

    # Add an empty message per shard so that Spark does not skip the tasks when the input is empty.
    placeholders = messages.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "int(id) AS to", "0 AS sender"
    )
    partition_id = col("to") * copies + col("sender") % copies
    return (
        union_all([messages, placeholders])
        .repartitionById(num_shards * copies, partition_id)
        .mapInArrow(run_step, MESSAGE_SCHEMA)
    )


def checkpoint_messages(messages: DataFrame, folder: SharedPath) -> DataFrame:
    """Checkpoint messages to shared storage and clean up the upstream shuffle files."""
    with session_defaults(
        folder.spark,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        messages.write.option("parquet.enable.dictionary", False).parquet(folder.uri)
    return folder.spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(folder.uri))


def sum_fields(messages: DataFrame, message_type: MessageType) -> list[float]:
    """Sum each field over all records of a numeric ``message_type``.

    Checkpoint the messages first. If called directly on a step's output, each task starts a second Python worker,
    which then stays alive.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = message_type.read(pa.table(batch))
            yield pa.record_batch(
                {
                    name: [float(records[name].sum())]
                    for name in message_type.dtype.names
                }
            )

    partial_sums = filter_by_type(messages, message_type).mapInArrow(
        sum_batches, ", ".join(f"{name} double" for name in message_type.dtype.names)
    )
    return [total or 0.0 for total in partial_sums.groupBy().sum().first()]
