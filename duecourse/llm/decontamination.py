"""Detect documents that contain benchmark text, using exact or fuzzy matching on whole or partial items.

Executors split the benchmark items into overlapping passages and write them to shared storage in blocks of bounded
size. A single map over the corpus searches each full text against one block at a time, so documents are read once
and never shuffled, regardless of benchmark size. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, sort_array
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from duecourse.llm.batches import (
    ROW_BYTES,
    batch_by_size,
    build_list_array,
    flatten_code_points,
    iter_row_chunks,
    iter_text_chunks,
)
from duecourse.llm.documents import document_id, sanitize_text
from duecourse.llm.qgram_search import PassageIndex, normalise
from duecourse.storage.scratch import new_folder
from duecourse.storage.shipping import ship_package
from duecourse.storage.task_files import open_file

PASSAGE_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "passage": pa.int32(), "letters": pa.string()}
)
MATCH_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "passage": pa.int32(),
        "edits": pa.int32(),
        "end": pa.int32(),
    }
)
# A match plus the row index of its text within the searched chunk.
FINDING_SCHEMA = MATCH_SCHEMA.append(pa.field("row", pa.int64()))

# Small enough for a chunk's arrays to fit in the CPU cache.
SEARCH_BYTES = 1 << 20
# Amount of text to search against one block before loading the next.
SWEEP_BYTES = 16 << 20
# Each task that splits items leaves its last block partly empty, so it should write several blocks.
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class MatchRule:
    """Settings for matching benchmark text. Lengths are in normalised characters.

    Each item is split into passages of ``passage_chars`` with 75% overlap. A shorter item becomes a single passage,
    and items under ``min_chars`` are skipped as too common to indicate contamination. A passage matches with up to
    ``error_rate`` edits per character, capped so that at least one q-gram stays intact. ``block_passages`` limits how
    much of the benchmark a task holds in memory and does not affect results.
    """

    passage_chars: int = 60
    min_chars: int = 30
    error_rate: float = 0.08
    q: int = 10
    block_passages: int = 30_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                "expected 1 <= q <= min_chars <= passage_chars and an error rate from 0 to below 0.5"
            )

    def budget(self, length: int) -> int:
        return min(int(self.error_rate * length), length // self.q - 1)

    @property
    def stride(self) -> int:
        return -(-self.passage_chars // 4)

    def passages(self, item_id: int | None, text: str) -> Iterator[dict]:
        code_points, _ = normalise(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        normalised = (
            code_points.astype("<u4").tobytes().decode("utf-32-le").removesuffix(" ")
        )
        if len(normalised) >= self.min_chars:
            last_start = max(0, len(normalised) - self.passage_chars)
            for index, start in enumerate(
                [*range(0, last_start, self.stride), last_start]
            ):
                yield {
                    "item_id": item_id,
                    "passage": index,
                    "letters": normalised[start : start + self.passage_chars],
                }


def _write_passage_blocks(benchmark: DataFrame, rule: MatchRule) -> list[str]:
    """Write all benchmark passages to scratch storage, one file per block, and return the file URIs."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = (
            item for chunk in iter_row_chunks(batches) for item in chunk.to_pylist()
        )
        for block in batched(
            (passage for item in items for passage in rule.passages(**item)),
            rule.block_passages,
        ):
            yield pa.RecordBatch.from_pylist(block, PASSAGE_SCHEMA)

    items = benchmark.select(col("item_id").cast("long"), sanitize_text())
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = 1 + total_chars // (
        BLOCKS_PER_TASK * rule.block_passages * rule.stride
    )
    passages = items.repartition(num_partitions).mapInArrow(
        split_into_passages, from_arrow_schema(PASSAGE_SCHEMA)
    )
    folder = new_folder(benchmark.sparkSession, "benchmark-passages")
    passages.write.option("maxRecordsPerFile", rule.block_passages).parquet(folder.uri)
    return folder.matching("*.parquet")


class _PassageBlock:
    """The passages from one block file and their q-gram index."""

    def __init__(self, rule: MatchRule, uri: str) -> None:
        with open_file(uri) as stream:
            self._passages = pq.ParquetFile(stream).read(use_threads=False)
        if len(self._passages):
            code_points, offsets = flatten_code_points(
                self._passages["letters"].combine_chunks()
            )
            max_edits = list(map(rule.budget, np.diff(offsets).tolist()))
            self._index = PassageIndex(
                np.split(code_points, offsets[1:-1]), max_edits, rule.q
            )

    def search(self, texts: pa.Array) -> pa.Table:
        if not len(self._passages):
            return FINDING_SCHEMA.empty_table()
        row_indices, passage_indices, edit_distances, end_offsets = self._index.search(
            *flatten_code_points(texts)
        )
        passage_keys = self._passages.select(["item_id", "passage"]).take(
            passage_indices
        )
        return pa.table(
            [*passage_keys.columns, edit_distances, end_offsets, row_indices],
            FINDING_SCHEMA,
        )


def _group_matches_by_row(match_tables: list[pa.Table], num_rows: int) -> pa.ListArray:
    sorted_matches = pa.concat_tables(
        [FINDING_SCHEMA.empty_table(), *match_tables]
    ).sort_by("row")
    fields = [sorted_matches[name].combine_chunks() for name in MATCH_SCHEMA.names]
    offsets = np.searchsorted(sorted_matches["row"].to_numpy(), np.arange(num_rows + 1))
    return build_list_array(
        pa.StructArray.from_arrays(fields, MATCH_SCHEMA.names), offsets
    )


def _build_matches_column(benchmark: DataFrame, rule: MatchRule) -> Column:
    """Return a column with an unordered array of each row's matches against all benchmark items."""
    ship_package(benchmark.sparkSession)
    block_uris = _write_passage_blocks(benchmark, rule)

    @arrow_udf(ArrayType(from_arrow_schema(MATCH_SCHEMA)))
    def benchmark_matches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_block = lru_cache(1)(partial(_PassageBlock, rule))
        chunks = iter_text_chunks(text_arrays, SEARCH_BYTES)
        for chunk_batch in batch_by_size(
            chunks, lambda texts: texts.nbytes + ROW_BYTES * len(texts), SWEEP_BYTES
        ):
            matches_by_block = [
                list(map(load_block(uri).search, chunk_batch)) for uri in block_uris
            ]
            for texts, *match_tables in zip(
                chunk_batch, *matches_by_block, strict=True
            ):
                yield _group_matches_by_row(match_tables, len(texts))

    return benchmark_matches(sanitize_text())


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's doc_id and sorted ``matches`` against the ``benchmark`` items (item_id, text).

    Each match holds the item id, the passage index, the minimum edit distance and the exclusive end offset of that
    occurrence in code points. Null and empty texts on either side never match. Rows are processed independently, so
    null and duplicate ids pass through, and a duplicated item matches twice.
    """
    return documents.select(
        document_id(),
        sort_array(_build_matches_column(benchmark, rule)).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows for which ``find_benchmark_matches`` finds no match, preserving all columns."""
    return documents.where(size(_build_matches_column(benchmark, rule)) == 0)
