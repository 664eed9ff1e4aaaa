"""Store a tokenized corpus as grammar-compressed binary files that support random access.

Documents are range-partitioned and sorted by id. Each task tokenizes its partition and writes one file:

    shard ...       one Re-Pair grammar per ``shard_tokens`` tokens; a document may span several shards
    shard table     size and CRC-32 of each shard
    document table  id and token count of each document
    trailer         the lengths of both tables, ``shard_tokens`` and the magic bytes

All numbers are little-endian. A manifest, written last, lists the files in order with their token counts.
"""

from __future__ import annotations

import itertools
import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from duecourse.llm.batches import (
    ROW_BYTES,
    build_list_array,
    lengths_to_offsets,
    iter_row_chunks,
    slices,
)
from duecourse.llm.documents import select_id_and_text
from duecourse.llm.files import MANIFEST, create_empty_folder
from duecourse.llm.grammar import MAX_SHARD_TOKENS, Grammar, compress
from duecourse.llm.words import (
    BYTE_TO_UNICODE,
    TextEncoder,
    get_added_tokens,
    get_ids_sql_type,
    pack_ids,
    broadcast_tokenizer,
)
from duecourse.sources.tables import inline_table
from duecourse.storage.paths import SharedPath
from duecourse.storage.shipping import ship_package
from duecourse.storage.task_files import create_file, open_file

FILE_TEXT_BYTES = 256 << 20

MAGIC_BYTES = b"REPAIR01"
TRAILER = struct.Struct("<QQQ8s")
SHARD_ENTRY = np.dtype([("bytes", "<u4"), ("crc32", "<u4")])
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("tokens", "<u4")])


@lru_cache(1)
def _load_library_encoder(spec: str) -> TextEncoder:
    """Build an encoder that calls the tokenizers library only once per distinct word."""
    tokenize = Tokenizer.from_str(spec).model.tokenize
    specials = get_added_tokens(json.loads(spec))
    special_ids = {
        content.encode(): [token_id] for content, token_id in specials.items()
    }
    byte_table = "".join(chr(BYTE_TO_UNICODE[byte]) for byte in range(256))

    def encode_word(word: bytes) -> list[int]:
        return special_ids.get(word) or [
            token.id for token in tokenize(word.decode("latin-1").translate(byte_table))
        ]

    return TextEncoder(
        lambda words: pa.array(
            map(encode_word, words.to_pylist()), pa.list_(pa.int32())
        ),
        specials,
    )


def _write_file(
    uri: str, chunks: Iterable[tuple[np.ndarray, np.ndarray]], shard_tokens: int
) -> int:
    """Write chunks of (document entries, token ids) to one file and return the total token count."""
    shard_entries = []
    document_entries = []
    pending_ids = np.zeros(0, np.int32)
    with create_file(uri) as stream:

        def write_shards(ids: np.ndarray) -> None:
            for start in range(0, len(ids), shard_tokens):
                content = compress(ids[start : start + shard_tokens]).to_bytes()
                stream.write(content)
                shard_entries.append((len(content), zlib.crc32(content)))

        for entries, ids in chunks:
            document_entries.append(entries)
            pending_ids = np.concatenate([pending_ids, ids])
            full_shard_ids, pending_ids = np.split(
                pending_ids, [len(pending_ids) - len(pending_ids) % shard_tokens]
            )
            write_shards(full_shard_ids)
        write_shards(pending_ids)
        document_table = np.concatenate(document_entries)
        stream.write(
            np.array(shard_entries, SHARD_ENTRY).tobytes() + document_table.tobytes()
        )
        stream.write(
            TRAILER.pack(
                len(shard_entries), len(document_table), shard_tokens, MAGIC_BYTES
            )
        )
    return int(document_table["tokens"].sum())


def _partition_by_id_range(df: DataFrame, target_bytes: int) -> DataFrame:
    """Range-partition by doc_id and sort within partitions.

    Uses the session's shuffle partition count, or more if partitions would average over ``target_bytes``.
    """
    total_bytes = (
        df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    required = -(-total_bytes // target_bytes)
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged_df = (
        df.repartitionByRange(required, "doc_id")
        if required > default
        else df.repartitionByRange("doc_id")
    )
    return ranged_df.sortWithinPartitions("doc_id", "text")


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = MAX_SHARD_TOKENS,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize all rows, append ``end_id`` to each and write them to the new ``folder`` in ascending doc_id order.

    A null or empty text produces only ``end_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text. The number of files, and therefore of write and read tasks, scales with the corpus so that files
    average at most ``file_text_bytes`` of text.
    """
    spark = documents.sparkSession
    spec_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    output_dir = create_empty_folder(spark, folder)
    folder_uri = output_dir.uri

    def tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = _load_library_encoder(spec_broadcast.value)(chunk["text"])
        entries = np.zeros(len(chunk), DOCUMENT_ENTRY)
        entries["doc_id"] = chunk["doc_id"].fill_null(0)
        entries["id_is_null"] = chunk["doc_id"].is_null()
        entries["tokens"] = ids.value_lengths().to_numpy() + 1
        return entries, np.insert(
            ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
            chunks = map(
                tokenize, iter_row_chunks(itertools.chain([first_batch], batches))
            )
            token_count = _write_file(f"{folder_uri}/{file_name}", chunks, shard_tokens)
            yield pa.record_batch({"name": [file_name], "tokens": [token_count]})

    sorted_df = _partition_by_id_range(select_id_and_text(documents), file_text_bytes)
    files = sorted_df.mapInArrow(write_partition, "name string, tokens long").collect()
    (output_dir / MANIFEST).write_json({"end_id": end_id, "files": dict(sorted(files))})


class TokenFile:
    """Reader for one token file. A range read fetches only the overlapping shards and decompresses only that range."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        with open_file(uri) as stream:
            trailer = stream.read_at(TRAILER.size, max(0, stream.size() - TRAILER.size))
            if not trailer.endswith(MAGIC_BYTES):
                raise ValueError(f"{uri} is not a whole token file")
            num_shards, self._document_count, self._shard_tokens, _ = TRAILER.unpack(
                trailer
            )
            self._documents_at = (
                stream.size()
                - TRAILER.size
                - self._document_count * DOCUMENT_ENTRY.itemsize
            )
        self._shards = self._table(
            SHARD_ENTRY,
            num_shards,
            self._documents_at - num_shards * SHARD_ENTRY.itemsize,
        )
        self._shard_offsets = lengths_to_offsets(self._shards["bytes"])
        self._grammar = lru_cache(1)(self._read_grammar)

    def _bytes(self, num_bytes: int, offset: int) -> bytes:
        with open_file(self.uri) as stream:
            return stream.read_at(num_bytes, offset)

    def _table(self, dtype: np.dtype, num_rows: int, offset: int) -> np.ndarray:
        return np.frombuffer(self._bytes(num_rows * dtype.itemsize, offset), dtype)

    def _read_grammar(self, shard: int) -> Grammar:
        content = self._bytes(self._shards["bytes"][shard], self._shard_offsets[shard])
        if zlib.crc32(content) != self._shards["crc32"][shard]:
            raise ValueError(f"shard {shard} of {self.uri} is damaged")
        return Grammar.from_bytes(content)

    @cached_property
    def documents(self) -> np.ndarray:
        return self._table(DOCUMENT_ENTRY, self._document_count, self._documents_at)

    def read(self, start: int, stop: int) -> Iterator[np.ndarray]:
        size = self._shard_tokens
        for shard in range(start // size, -(-stop // size)):
            yield self._grammar(shard).expand(
                max(start - shard * size, 0), min(stop - shard * size, size)
            )


class TokenCorpus:
    """Reads a folder's files as one token sequence. Needs no SparkSession, so it can be used in a training loop."""

    def __init__(self, folder: str) -> None:
        with open_file(f"{folder}/{MANIFEST}") as stream:
            files = json.loads(stream.read())["files"]
        file_names = list(files)
        self.offsets = lengths_to_offsets(list(files.values()))
        self.file = lru_cache(2)(
            lambda file_index: TokenFile(f"{folder}/{file_names[file_index]}")
        )

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clipped to the bounds of the corpus."""
        start = max(start, 0)
        stop = min(stop, len(self))
        parts = [np.zeros(0, np.int32)]
        while start < stop:
            file_index = int(np.searchsorted(self.offsets, start, "right")) - 1
            offset = int(self.offsets[file_index])
            end = min(stop, int(self.offsets[file_index + 1]))
            parts += self.file(file_index).read(start - offset, end - offset)
            start = end
        return np.concatenate(parts)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: doc_id, start (corpus token offset), n_tokens and token_ids, including the end id.

    If ``packed`` is true, token_ids is a binary value of little-endian 32-bit integers instead of an array.
    """
    ship_package(spark)
    input_dir = SharedPath(spark, folder).qualified()
    folder_uri = input_dir.uri
    files = (input_dir / MANIFEST).read_json()["files"]
    starts = lengths_to_offsets(list(files.values())).tolist()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(f"{folder_uri}/{file_info['name']}")
            all_offsets = lengths_to_offsets(file.documents["tokens"])
            for rows in slices(file.documents["tokens"], 2 * MAX_SHARD_TOKENS):
                entries = file.documents[rows]
                offsets = all_offsets[rows.start : rows.stop + 1]
                ids = build_list_array(
                    np.concatenate(list(file.read(offsets[0], offsets[-1]))),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                        ),
                        "start": file_info["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": pack_ids(ids) if packed else ids,
                    }
                )

    files_df = inline_table(
        spark,
        list(zip(itertools.count(), files, starts)),
        "number int, name string, start long",
    )
    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {get_ids_sql_type(packed)}"
    )
    return files_df.repartitionById(max(1, len(files)), "number").mapInArrow(
        read_files, schema
    )
