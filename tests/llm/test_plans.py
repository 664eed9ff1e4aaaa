"""Tests for the corpus jobs' physical plans and the helpers that bound per-task memory."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import spark_partition_id

from duecourse.llm import batches, groups, queries, warc
from duecourse.llm.batches import BatchMemoizer, slices, rebatch_by_group
from duecourse.session import session_defaults
from tests.llm.corpus import generate_text
from tests.support import (
    NO_BROADCAST_SETTINGS,
    AGGRESSIVE_SKEW_SETTINGS,
    assert_rows_equal,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [queries.personal_data_report, queries.shard_assignment]
)
def test_native_jobs_do_not_run_python_on_executors(spark, generated_corpus, query):
    assert not re.search(
        "Python|Arrow|Pandas|RDD", get_executed_plan(query(spark, generated_corpus))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_report,
        queries.benchmark_overlap,
        queries.tokenizer_round_trip,
    ],
)
def test_map_only_jobs_scan_two_columns_once_without_shuffle(
    spark, generated_corpus, query
):
    plan = get_executed_plan(query(spark, generated_corpus))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
    assert (
        "Exchange" not in plan
        and len(re.findall("ArrowEvalPython|MapInArrow", plan)) <= 1
    )


@pytest.fixture(scope="module")
def hot_corpus(spark, tmp_path_factory):
    """Write skewed, multi-file documents and pages tables in which a third of the rows share the same text."""
    data_dir = tmp_path_factory.mktemp("hot-corpus")
    rows = [
        (doc_id, generate_text(Random(doc_id if doc_id % 3 else 0), 12))
        for doc_id in range(6000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "sha2(string(doc_id), 512) AS url", "text AS html"
    )
    pages_df.write.parquet(str(data_dir / "pages.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "verdict", "of_copies"),
    [
        (queries.exact_copy_groups, "keep_id", 5997),
        (queries.near_copy_groups, "component_id", 0),
    ],
)
def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, hot_corpus, query, verdict, of_copies
):
    no_aqe_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_defaults(spark, NO_BROADCAST_SETTINGS | no_aqe_settings):
        rows = (
            query(spark, hot_corpus)
            .select("doc_id", verdict, spark_partition_id().alias("task"))
            .collect()
        )
    assert_rows_equal(
        [row[:2] for row in rows], [(n, n if n % 3 else of_copies) for n in range(6000)]
    )
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.parametrize("max_hot_groups", [1, 8, 1000])
def test_skew_join_matches_each_row_once_for_any_hot_group_limit(
    spark, monkeypatch, max_hot_groups
):
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", max_hot_groups)
    members_df = spark.range(1, 64).selectExpr("int(log2(id + 0.5)) AS key", "id")
    joined_df = groups.skew_join_groups(
        members_df, members_df.groupBy("key").count(), "key", "count"
    )
    assert_rows_equal(
        joined_df,
        [
            (key, row_id, 1 << key)
            for key in range(6)
            for row_id in range(1 << key, 2 << key)
        ],
    )


def test_archiving_pages_with_duplicate_payloads_uses_skew_join(spark, hot_corpus):
    with session_defaults(spark, NO_BROADCAST_SETTINGS | AGGRESSIVE_SKEW_SETTINGS):
        joined_df = warc._with_originals(
            queries.read_corpus_table(spark, hot_corpus, "pages"), 0
        )
        assert sum(row.original is not None for row in joined_df.collect()) == 1999
    assert "skew=true" in get_executed_plan(joined_df)


def test_slices_respect_size_limit_except_for_oversized_rows():
    assert list(slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatching_does_not_split_groups():
    table = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3, 4]})
    batch_keys = [
        batch["key"].tolist()
        for batch in rebatch_by_group(table.to_batches(2), ["key"], 3)
    ]
    assert batch_keys == [[1] * 5, [2], [3, 3], [4]]


def test_memoizer_caches_results_and_evicts_oldest_keys(monkeypatch):
    computed_keys = []
    memoizer = BatchMemoizer(
        lambda keys: computed_keys.extend(keys.to_pylist()) or pc.utf8_upper(keys)
    )
    assert memoizer(pa.array(list("aba"))).to_pylist() == list("ABA")
    monkeypatch.setattr(batches, "MEMO_BYTES", 25)
    assert memoizer(pa.array(list("cbc"))).to_pylist() == list("CBC")
    assert memoizer(pa.array(list("abc"))).to_pylist() == list(
        "ABC"
    ) and computed_keys == list("abca")
