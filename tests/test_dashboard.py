"""Tests for dashboard panels, filters, rollups and distinct-count sketches."""

from duecourse.dashboard import queries, sql
from duecourse.dashboard.facets import Facets
from duecourse.dashboard.sketches import estimate_all_grains, write_sketches
from tests.support import assert_rows_equal, fetch_duckdb_rows


def assert_estimates_close(estimates_df, exact_rows):
    """Assert that grouping keys match and each estimate (last column) is within 5% or 2, whichever is larger."""
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimates_df.collect(), exact_rows)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_global_kpis_on_empty_tables(spark, empty_dir):
    assert_rows_equal(
        queries.global_kpis(spark, empty_dir), [(0, 0, 0, None, None, 0, 0.0, 0)]
    )


def test_empty_facet_selection_returns_no_rows(spark, awkward_dir):
    assert queries.facet_filter(spark, awkward_dir, Facets(market=[])).count() == 0


def test_visitor_estimates_are_close_at_every_grain(spark, data_dir):
    assert_estimates_close(
        queries.approx_unique_visitors(spark, data_dir),
        fetch_duckdb_rows(sql.EXACT_VISITORS_SQL, data_dir),
    )


def test_order_estimates_are_close_for_every_facet_combination(spark, data_dir):
    assert_estimates_close(
        queries.approx_order_counts(spark, data_dir),
        fetch_duckdb_rows(sql.EXACT_ORDER_COUNTS_SQL, data_dir),
    )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_partitioning(
    spark, warehouse
):
    def estimate_distinct_counts(df):
        sketches_df = write_sketches(df, ["half"], "id", warehouse.table("sketches"))
        assert sketches_df.filter("length(sketch) > 17000").isEmpty()
        return estimate_all_grains(sketches_df, ["half"]).select("half", "estimate")

    input_df = spark.range(200_000, numPartitions=1).selectExpr("id", "id % 2 AS half")
    baseline_df = estimate_distinct_counts(input_df)
    assert_estimates_close(baseline_df, [(0, 100_000), (1, 100_000), (None, 200_000)])
    assert_rows_equal(
        estimate_distinct_counts(input_df.union(input_df).repartition(5)), baseline_df
    )
