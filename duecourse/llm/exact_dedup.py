"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes match after ASCII lowercasing. The hash key space is range-partitioned, and one
task writes the index file for each range. Duplicates are pre-aggregated before the shuffle to limit skew, so a text
that makes up a third of the corpus is shuffled about once per map task rather than once per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duecourse.llm.batches import iter_row_chunks, iter_text_chunks
from duecourse.llm.documents import (
    select_id_and_text,
    filter_by_row_keys,
    row_key,
    sanitize_text,
)
from duecourse.llm.files import MANIFEST, create_empty_folder
from duecourse.llm.groups import skew_join_groups
from duecourse.llm.hash_index import (
    BUCKET_KEYS,
    ENTRY_SCHEMA,
    IndexEntry,
    ExtendibleHash,
    HashIndexReader,
    text_digest,
)
from duecourse.storage.paths import SharedPath, escape_glob
from duecourse.storage.scratch import materialize, new_folder
from duecourse.storage.shipping import ship_package
from duecourse.storage.task_files import create_file, open_file

RANGE_BYTES = 64 << 20
MERGE_BYTES = 8 << 20
# In-memory overhead of one index entry, excluding its text.
ENTRY_BYTES = 300


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each chunk by normalised text, buffering duplicate groups across chunks up to ``MERGE_BYTES``."""
    buffered = pa.schema(
        map(ENTRY_SCHEMA.field, ["text", "keep_id", "group_size"])
    ).empty_table()
    for chunk in iter_row_chunks(batches, MERGE_BYTES):
        rows = pa.table(
            [
                _normalise_texts(chunk["text"]),
                chunk["doc_id"],
                pa.repeat(1, len(chunk)),
            ],
            buffered.schema,
        )
        by_text = pa.concat_tables([buffered, rows]).group_by("text", use_threads=False)
        groups = by_text.aggregate(
            [("keep_id", "max"), ("group_size", "sum")]
        ).rename_columns(rows.column_names)
        buffered = groups.filter(pc.greater(groups["group_size"], 1))
        yield from groups.filter(pc.equal(groups["group_size"], 1)).to_batches()
        if buffered.nbytes > MERGE_BYTES:
            yield from buffered.to_batches()
            buffered = buffered[:0]
    yield from buffered.to_batches()


def _hash_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_text_chunks(columns):
        yield pa.array(
            map(text_digest, _normalise_texts(texts).to_pylist()), pa.string()
        )


@dataclass(frozen=True)
class TextIndex:
    """An index of distinct texts in ``folder``, range-partitioned into ``ranges`` files by a ``key_bits``-bit key."""

    folder: str
    ranges: int
    key_bits: int

    @staticmethod
    def open(spark: SparkSession, folder: str) -> TextIndex:
        path = SharedPath(spark, folder).qualified()
        return TextIndex(path.uri, **(path / MANIFEST).read_json())

    def _own_file(self) -> str:
        return f"{self.folder}/range-{TaskContext.get().partitionId():07d}.parquet"

    def to_owners(self, documents: DataFrame) -> DataFrame:
        """Pre-aggregate duplicate texts, add their hash keys and repartition into one partition per key range."""
        groups = select_id_and_text(documents).mapInArrow(
            _merge_duplicates, "text binary, keep_id long, group_size long"
        )
        keyed = groups.withColumn(
            "key", shiftrightunsigned(xxhash64("text"), 64 - self.key_bits)
        )
        keys_per_range = -(-(1 << self.key_bits) // self.ranges)
        return keyed.repartitionById(
            self.ranges, expr(f"CAST(key DIV {keys_per_range} AS int)")
        )

    def fill(self, documents: DataFrame, bucket_keys: int) -> None:
        """Build and write one index file per partition. The manifest is written last to mark the index complete."""

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hash_table = ExtendibleHash(bucket_keys)
            for chunk in iter_row_chunks(batches):
                for row in chunk.to_pylist():
                    hash_table.add(row.pop("key"), IndexEntry(**row))
            with create_file(self._own_file()) as stream:
                hash_table.write(stream)
            yield from ()

        self.to_owners(documents).mapInArrow(write_partition, "key long").write.format(
            "noop"
        ).mode("append").save()
        manifest = SharedPath(documents.sparkSession, self.folder) / MANIFEST
        manifest.write_json({"ranges": self.ranges, "key_bits": self.key_bits})

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per distinct text: key, text (normalised bytes), text_sha256, keep_id and group_size."""
        return spark.read.schema(from_arrow_schema(ENTRY_SCHEMA)).parquet(
            escape_glob(self.folder)
        )

    def look_up(self, documents: DataFrame) -> DataFrame:
        """Look up new documents in the index and return text_sha256, keep_id and group_size for each matching text."""

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with open_file(self._own_file()) as stream:
                reader = HashIndexReader(stream)
                for chunk in iter_row_chunks(batches):
                    matches = filter(
                        None,
                        map(
                            reader.find,
                            chunk["key"].to_pylist(),
                            chunk["text"].to_pylist(),
                        ),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [entry.as_row() for entry in matches], schema
                    )

        ship_package(documents.sparkSession)
        schema = pa.schema(
            map(ENTRY_SCHEMA.field, ["text_sha256", "keep_id", "group_size"])
        )
        return (
            self.to_owners(documents)
            .mapInArrow(probe_partition, from_arrow_schema(schema))
            .distinct()
        )


def _entry_bytes() -> Column:
    return (octet_length(sanitize_text()).cast("long") + ENTRY_BYTES).alias(
        "entry_bytes"
    )


def build_index(
    documents: DataFrame,
    folder: str,
    total_bytes: int | None = None,
    key_bits: int = 62,
    bucket_keys: int = BUCKET_KEYS,
) -> TextIndex:
    """Index the distinct texts of ``documents`` in the new ``folder``.

    The number of ranges is chosen to limit each task to about ``RANGE_BYTES``. Pass ``total_bytes`` to skip the scan
    that estimates the corpus size. Reducing ``key_bits`` lengthens collision chains but never changes the result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    if total_bytes is None:
        total_bytes = documents.agg(F.sum(_entry_bytes())).first()[0] or 0
    num_ranges = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_bytes // RANGE_BYTES),
    )
    index = TextIndex(create_empty_folder(spark, folder).uri, num_ranges, key_bits)
    index.fill(documents, bucket_keys)
    return index


def _lookup_duplicate_groups(
    documents: DataFrame, index_folder: str | None
) -> DataFrame:
    spark = documents.sparkSession
    ship_package(spark)
    digest = arrow_udf(_hash_texts, "string")(sanitize_text()).alias("text_sha256")
    row_digests = materialize(
        documents.select(row_key(), digest, _entry_bytes()), "text-digests"
    )
    total_bytes = row_digests.agg(F.sum("entry_bytes")).first()[0] or 0
    index = build_index(
        documents, index_folder or new_folder(spark, "text-index").uri, total_bytes
    )
    groups = index.entries(spark).select("text_sha256", "keep_id", "group_size")
    joined = skew_join_groups(row_digests, groups, "text_sha256", "group_size")
    return joined.withColumn("kept", col("row_key.doc_id").eqNullSafe(col("keep_id")))


def mark_exact_duplicates(
    documents: DataFrame, index_folder: str | None = None
) -> DataFrame:
    """Return doc_id, keep_id (the largest id with the same text), group_size, kept and text_sha256 for each row.

    Null and empty texts form one group. A null id ranks below all others. Rows with the same id and text are all
    counted and get the same ``kept`` flag. The index is persisted in ``index_folder`` if provided.
    """
    return _lookup_duplicate_groups(documents, index_folder).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, index_folder: str | None = None
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all its columns. Only one row is kept on a tie."""
    flagged_rows = _lookup_duplicate_groups(documents, index_folder)
    keys_to_keep = (
        flagged_rows.where("kept")
        .groupBy("text_sha256")
        .agg(F.min("row_key").alias("row_key"))
    )
    return filter_by_row_keys(documents, flagged_rows, keys_to_keep)
