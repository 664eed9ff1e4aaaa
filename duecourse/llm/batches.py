"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
MEMO_BYTES = 16 << 20
NEW_KEY_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
ROW_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes``. Unused Arrow pool memory is released first, since NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()
    return slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def iter_text_chunks(
    columns: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split the text arrays in ``columns`` into chunks of about ``max_bytes``."""
    return (
        texts[row_slice]
        for texts in columns
        for row_slice in iter_text_slices(texts, max_bytes)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``max_bytes`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Group items into batches, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch input sorted by ``keys`` into blocks of about ``rows`` rows without splitting a group."""

    def to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {name: table[name].to_numpy() for name in table.column_names}

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            table = pa.Table.from_batches(buffered)
            if last_group_start := int(
                find_run_offsets(*to_numpy_columns(table.select(keys)).values())[-2]
            ):
                yield to_numpy_columns(table[:last_group_start])
                buffered = table[last_group_start:].to_batches()
    if buffered:
        yield to_numpy_columns(pa.Table.from_batches(buffered))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array. Only the offsets are copied."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with the text offsets."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class BatchMemoizer:
    """Applies a vectorised function to distinct keys only, with an LRU cache of about ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._known: pa.RecordBatch | None = None

    def _computed(self, keys: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "value": self._compute(keys)})

    def _values_of(self, distinct: pa.Array) -> pa.Array:
        """Look up or compute each key's value, move it to the cache front and evict least recently used entries."""
        self._known = self._known or self._computed(distinct[:0])
        key_indices = pc.index_in(self._known["key"], distinct)
        hits, self._known = self._known.filter(
            key_indices.is_valid()
        ), self._known.filter(key_indices.is_null())
        take_indices = np.full(len(distinct), -1, np.int32)
        take_indices[key_indices.drop_null()] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = np.arange(len(hits), len(distinct))
        recent = pa.concat_batches(
            [
                hits,
                *map(
                    self._computed,
                    iter_text_chunks([distinct.take(misses)], NEW_KEY_BYTES),
                ),
            ]
        )
        self._known = pa.concat_batches([recent, self._known])
        self._known = self._known[
            : len(self._known) * MEMO_BYTES // max(MEMO_BYTES, self._known.nbytes)
        ]
        return recent["value"].take(take_indices)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        values = self._values_of(encoded_keys.dictionary).take(encoded_keys.indices)
        pa.default_memory_pool().release_unused()
        return values
