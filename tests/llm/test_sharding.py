"""Tests for uniformly shuffling rows into shards."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from duecourse.llm import queries, sharding
from duecourse.llm.sharding import (
    sample_communication_matrix,
    sample_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_texts
from tests.support import assert_rows_equal


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_assigns_each_document_a_unique_slot_without_gaps(spark, corpus_dir):
    assignments = queries.shard_assignment(spark, corpus_dir).collect()
    texts = read_texts(corpus_dir)
    assert_rows_equal(
        [(row.shard, row.slot) for row in assignments],
        expected_shard_positions(len(texts), 8),
    )
    assert_rows_equal(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in assignments
        ],
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
            for doc_id, text in texts
        ],
    )


def test_samples_follow_hypergeometric_distribution():
    population = np.array([3, 0, 2, 4])
    rng = np.random.default_rng(0)
    sample_counts = Counter(
        tuple(sample_without_replacement(population, 4, rng)) for _ in range(20_000)
    )
    assert len(sample_counts) == 11
    for sample, count in sample_counts.items():
        assert count / 20_000 == pytest.approx(
            math.prod(map(math.comb, population, sample)) / math.comb(9, 4), abs=0.012
        )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = [40_000_000_000, 0, 7, 2_000_000_001]
    matrix = sample_communication_matrix(sizes, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes and matrix.min() >= 0
    assert np.ptp(matrix.sum(axis=0)) == 1


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(partitions, seed):
        df = spark.range(3000).toDF("doc_id").repartition(partitions)
        return sorted(shuffle_into_shards(df, 5, seed=seed).collect())

    assert (
        collect_assignments(1, seed=3)
        == collect_assignments(7, seed=3)
        != collect_assignments(7, seed=4)
    )


def test_shuffle_is_uncorrelated_with_input_order_and_source_block(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BLOCKS", 12)
    df = (
        spark.range(24_000)
        .toDF("doc_id")
        .withColumn("home", pmod(xxhash64(lit(0), "doc_id"), 12))
    )
    sharded_pdf = (
        shuffle_into_shards(df, 4, key=["doc_id"])
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert np.abs(sharded_pdf.corr().to_numpy() - np.eye(4)).max() < 0.03
    assert (sharded_pdf.home.diff() == 0).mean() == pytest.approx(1 / 12, abs=0.01)


def test_full_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    df = documents(spark, EDGE_CASE_ROWS + [(5, "the same row many times")] * 200)
    sharded_df = shuffle_into_shards(df.withColumn("Shard", lit("old")), 3)
    assert_rows_equal(sharded_df.drop("shard", "slot"), df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    assert [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(72))


def test_allows_more_shards_than_rows_but_rejects_zero_shards(spark):
    df = spark.range(5).toDF("doc_id")
    assert_rows_equal(
        shuffle_into_shards(df, 64).drop("doc_id"), expected_shard_positions(5, 64)
    )
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(df, 0)
