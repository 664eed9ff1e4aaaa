"""Tests for exact deduplication and its hash index."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from duecourse.llm import queries
from duecourse.llm.exact_dedup import (
    TextIndex,
    build_index,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from duecourse.llm.hash_index import (
    IndexEntry,
    ExtendibleHash,
    HashIndexReader,
    text_digest,
)
from duecourse.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_rows_equal


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, corpus_dir),
        EXACT_DUPLICATE_GROUPS_SQL,
        corpus_dir,
    )


def test_buckets_split_on_overflow_and_serialized_index_finds_all_keys():
    rng, table = Random(2), ExtendibleHash(capacity=4)
    keys = [rng.getrandbits(62) for _ in range(500)] + [i << 10 for i in range(5)]
    for key in keys * 2:
        table.add(key, IndexEntry(b"%d" % key, key, 1))
    assert len(table.directory) >= 1 << 11
    for slot, bucket in enumerate(table.directory):
        assert len(bucket.chains) <= 4 and all(
            (key - slot) % (1 << bucket.depth) == 0 for key in bucket.chains
        )
    table.write(sink := pa.BufferOutputStream())
    reader = HashIndexReader(pa.BufferReader(sink.getvalue()))
    assert all(
        reader.find(key, b"%d" % key) == IndexEntry(b"%d" % key, key, 2) for key in keys
    )
    assert not any(
        reader.find(key, b"other") or reader.find(key + 1, b"%d" % key) for key in keys
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    df = documents(spark, [(i, f"Text {i % 100}") for i in range(300)])
    entries_df = build_index(df, str(tmp_path), key_bits=4, bucket_keys=1).entries(
        spark
    )
    assert entries_df.select("key").distinct().count() <= 16
    expected = [(b"text %d" % i, i + 200, 3) for i in range(100)]
    assert_rows_equal(entries_df.select("text", "keep_id", "group_size"), expected)


def test_persisted_index_finds_duplicates_in_new_batch(spark, tmp_path):
    index_dir = str(tmp_path / "index [1]")
    build_index(
        documents(spark, [(1, "old"), (2, "OLD"), (3, None), (4, "not asked for")]),
        index_dir,
    )
    new_batch_df = documents(spark, [(7, "Old"), (8, "old"), (9, "new"), (10, "")])
    matches_df = TextIndex.open(spark, index_dir).look_up(new_batch_df)
    assert_rows_equal(
        matches_df, [(text_digest(b"old"), 2, 2), (text_digest(b""), 3, 1)]
    )
    with pytest.raises(FileExistsError):
        build_index(new_batch_df, index_dir)


def test_hot_key_is_pre_aggregated_to_one_row_per_task(spark):
    df = spark.range(0, 200_000, 1, 4).select(
        col("id").alias("doc_id"), lit("the same").alias("text")
    )
    assert TextIndex("unused", 8, 62).to_owners(df).count() == 4


def test_counts_all_duplicates_when_task_buffer_overflows(spark):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(string(10 + id div 2 % 50), 250000) AS text"
    )
    assert_rows_equal(
        mark_exact_duplicates(df).filter("kept")["doc_id", "group_size"],
        [(n, 4) for n in range(101, 200, 2)],
    )


def test_keeps_one_full_row_per_distinct_text(spark):
    dropped_rows = [(1, None), (4, "One"), (None, "two words"), (None, None)]
    expected = [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row not in dropped_rows]
    assert_rows_equal(
        drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS)),
        documents(spark, expected),
    )
    assert (
        drop_exact_duplicates(
            documents(spark, [(1, "tie"), (1, "TIE"), (1, "TIE")])
        ).count()
        == 1
    )
