"""Tests for the skew-safe operators against their reference definitions."""

import math
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from duecourse.operators import sampling
from duecourse.operators.rows import (
    join_as_of,
    earliest_per_key,
    latest_per_key,
    rank_summary,
    combine_totals,
)
from duecourse.operators.sampling import sample_exactly, stratified_sample_predicate
from duecourse.operators.stability import compute_psi
from duecourse.sources.tables import inline_table
from tests.support import assert_rows_equal


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("bits_per_pass", [16, 4])
def test_stratified_sample_is_exact_and_independent_of_partitioning(
    spark, monkeypatch, bits_per_pass
):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", bits_per_pass)
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2 THEN 0 WHEN id < 5 THEN 1 WHEN id > 12 THEN 2 END kind"
    )
    sample_df = df.filter(
        stratified_sample_predicate(df, "id", "kind", Fraction(1, 5), seed=42)
    )
    assert dict(sample_df.groupBy("kind").count().collect()) == {1: 1, None: 2, 2: 597}
    repartitioned_df = df.repartition(5)
    assert ids(
        repartitioned_df.filter(
            stratified_sample_predicate(
                repartitioned_df, "id", "kind", Fraction(1, 5), seed=42
            )
        )
    ) == ids(sample_df)


def test_sample_is_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(5000)
    sample_ids = ids(sample_exactly(df, "id", 400, seed=42))
    assert len(set(sample_ids)) == 400
    assert 160 < sum(row_id < 2500 for row_id in sample_ids) < 240
    assert (
        ids(
            sample_exactly(
                df.union(spark.range(1000)).repartition(3), "id", 400, seed=42
            )
        )
        == sample_ids
    )
    assert ids(sample_exactly(df, "id", 400, seed=43)) != sample_ids


def test_sample_returns_all_keys_when_size_exceeds_population(spark):
    assert ids(
        sample_exactly(spark.range(3).union(spark.range(3)), "id", 10, seed=42)
    ) == [0, 1, 2]
    assert ids(sample_exactly(spark.range(0), "id", 10, seed=42)) == []


def test_sample_is_independent_of_cardinality_estimate(spark, monkeypatch):
    sample_ids = ids(sample_exactly(spark.range(5000), "id", 100, seed=42))
    monkeypatch.setattr(F, "approx_count_distinct", lambda column: count(column) * 10)
    assert ids(sample_exactly(spark.range(5000), "id", 100, seed=42)) == sample_ids


def test_psi_includes_bins_missing_from_either_distribution(spark):
    baseline = {"a": 50, "b": 30, None: 20}
    counts_by_period = {
        1: {"a": 5, "b": 3, None: 2},
        2: {"a": 9, "new": 1},
        3: {"new": 4},
    }

    def compute_expected_psi(current):
        shares = [
            [
                max(counts.get(bin_name, 0) / sum(counts.values()), 0.0001)
                for counts in (current, baseline)
            ]
            for bin_name in {*baseline, *current}
        ]
        return sum(
            (current_share - baseline_share) * math.log(current_share / baseline_share)
            for current_share, baseline_share in shares
        )

    observed = [
        ("x", period, *entry)
        for period, counts in counts_by_period.items()
        for entry in counts.items()
    ]
    psi_df = compute_psi(
        inline_table(
            spark,
            [("x", *entry) for entry in baseline.items()],
            "name string, bin string, count bigint",
        ),
        inline_table(
            spark, observed, "name string, period int, bin string, count bigint"
        ),
        "name",
        "period",
    )
    assert_rows_equal(
        psi_df,
        [
            (
                "x",
                period,
                sum(counts.values()),
                compute_expected_psi(counts),
                period > 1,
            )
            for period, counts in counts_by_period.items()
        ],
    )


def test_earliest_and_latest_per_key_preserve_nulls(spark):
    df = inline_table(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "key int, time int, text string",
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["time"]), [(1, 2, None), (2, 1, "only")]
    )
    assert_rows_equal(
        earliest_per_key(df, ["key"], ["time"]), [(1, 1, "old"), (2, 1, "only")]
    )


def test_as_of_join_ignores_future_values(spark):
    df = inline_table(
        spark, [(1, 1), (1, 2), (1, 4), (1, 9), (2, 9)], "key int, time int"
    )
    history_df = inline_table(
        spark,
        [(1, 2, 20), (1, 3, None), (1, 5, 50), (3, 1, 10)],
        "key int, time int, value int",
    )
    expected = [(1, 1, None), (1, 2, 20), (1, 4, 20), (1, 9, 50), (2, 9, None)]
    assert_rows_equal(join_as_of(df, history_df, "key", "time", "value"), expected)


def test_rank_summary_returns_top_n_rows(spark):
    summary_df = inline_table(
        spark, [("b", 2), ("a", 2), ("c", 3), ("d", 1)], "name string, amount int"
    )
    assert_rows_equal(
        rank_summary(summary_df, "rank", desc("amount"), "name", top=2),
        [("c", 1, 3), ("a", 2, 2)],
    )


def test_combine_totals_returns_single_row(spark):
    totals_df = combine_totals(
        spark.range(3).selectExpr("count(*) AS a"),
        spark.range(0).selectExpr("max(id) AS b"),
    )
    assert_rows_equal(totals_df, [(3, None)])
