"""End-to-end tests that invoke CLI commands as a scheduler would."""

import subprocess
import sys
from pathlib import Path

import pytest

from duecourse import cli
from duecourse.monitoring.sql import FEATURE_DRIFT_SQL
from tests.rows import make_late_item, make_order_item, make_visit, write_drop
from tests.support import assert_rows_equal, make_source_df

SMALL_MODEL_ARGS = ("--trees", "3", "--depth", "3")


@pytest.fixture
def duecourse(spark, warehouse):
    def run(*args):
        return cli.run(
            spark,
            cli.build_parser().parse_args(
                [*map(str, args), "--warehouse", warehouse.root.uri]
            ),
        )

    return run


def test_pipeline_from_ingestion_to_dashboard_queries_and_exports(
    spark, duecourse, warehouse, tmp_path, awkward_dir, capsys
):
    write_drop(
        tmp_path / "data/2026-02-02",
        [make_order_item(1), make_late_item(2), make_late_item(3, market="LATAM")],
    )
    assert duecourse("refresh", "--drops", tmp_path, "--date", "2026-02-02") == 0
    assert duecourse("check", "--database", "shop") == 0
    assert_rows_equal(
        spark.table("shop.raw_supply_chain"), warehouse["raw_supply_chain"]
    )
    assert_rows_equal(
        spark.newSession().sql("SELECT days_late FROM shop.stg_orders"),
        [(0,), (2,), (2,)],
    )
    assert duecourse("dashboard", "--market", "Europe") == 0
    assert duecourse("export", "late_by_market", tmp_path / "export") == 0
    (export_path,) = (tmp_path / "export").glob("*.csv")
    assert export_path.read_text().splitlines()[1:] == ["Europe,2,2,1,50.0,50.0"]

    capsys.readouterr()
    assert (
        duecourse(
            "sql",
            "SELECT sum(sales) FROM fct_orders JOIN stg_customers USING (customer_id)",
        )
        == 0
    )
    assert "300.0" in capsys.readouterr().out

    write_drop(tmp_path / "data/2026-02-03", [make_order_item(4)])
    assert (
        duecourse(
            "day", "--drops", tmp_path, "--date", "2026-02-03", "--data", awkward_dir
        )
        == 0
    )
    assert_rows_equal(
        spark.newSession().sql("SELECT order_item_id FROM shop.fct_orders"), [(4,)]
    )
    assert_rows_equal(
        spark.sql("SELECT DISTINCT string(snapshot_date) FROM shop.risk_predictions"),
        [("2026-02-03",)],
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_sql_command_writes_full_result(spark, duecourse, tmp_path, file_format):
    assert (
        duecourse(
            "sql",
            "SELECT * FROM range(5000)",
            "--output",
            tmp_path / "out",
            "--format",
            file_format,
        )
        == 0
    )
    assert (
        spark.read.load(str(tmp_path / "out"), file_format, header=True)
        .select("id")
        .distinct()
        .count()
        == 5000
    )


def test_ensemble_too_large_to_explain_is_rejected_before_training(
    duecourse, warehouse, awkward_dir, caplog
):
    assert duecourse("train", "--data", awkward_dir, "--depth", "14") == 1
    assert "200 trees of depth 14" in caplog.text and not warehouse.root.exists()


def test_invalid_data_fails_refresh_and_blocks_scoring(
    duecourse, warehouse, tmp_path, awkward_dir, caplog
):
    write_drop(tmp_path / "data", [make_order_item(1, market="Moon")])
    assert duecourse("refresh", "--drops", tmp_path) == 1
    assert "stg_orders failed" in caplog.text
    assert duecourse("score", "--data", awkward_dir) == 1
    assert "risk_predictions" not in warehouse
    assert duecourse("score", "--data", awkward_dir, "--force") == 0
    assert_rows_equal(
        warehouse["risk_predictions"].select("model_version").distinct(), [("stored",)]
    )


def test_build_skips_validation_and_check_reports_failure(
    duecourse, warehouse, tmp_path
):
    write_drop(
        tmp_path / "data",
        [make_order_item(1), make_order_item(2, days_for_shipping_real=9)],
    )
    assert duecourse("load", "--drops", tmp_path) == duecourse("build") == 0
    assert duecourse("check") == 1
    assert_rows_equal(
        warehouse["check_results"].filter("NOT passed").select("check_type"),
        [("shipping_days_range",)],
    )


def test_stream_resumes_from_checkpoint(spark, duecourse, warehouse, tmp_path):
    for visits in (
        [make_visit(), make_visit()],
        [make_visit(), make_visit(ip_address="192.0.2.2")],
    ):
        make_source_df(spark, "raw_web_traffic", visits).write.mode("append").parquet(
            str(tmp_path / "raw_web_traffic")
        )
        assert duecourse("stream", "hourly_visits", "--inbox", tmp_path) == 0
    assert_rows_equal(
        warehouse["hourly_visits"].select("total_visits", "unique_visitors"), [(4, 2)]
    )


def test_unused_command_lists_old_versions_without_deleting_them(
    spark, duecourse, warehouse, capsys
):
    old_version_df = warehouse.publish("numbers", spark.range(1))
    warehouse.publish("numbers", spark.range(2))
    assert duecourse("unused") == 0
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert (
        all(unused_dir in path for path in old_version_df.inputFiles())
        and old_version_df.count() == 1
    )


def test_missing_table_error_includes_table_name(duecourse, caplog):
    assert duecourse("quarantine") == 1
    assert "table raw_supply_chain is neither" in caplog.text


def test_module_entry_point_runs(warehouse, awkward_dir):
    args = [
        "quarantine",
        "--master",
        "local[2]",
        "--data",
        awkward_dir,
        "--warehouse",
        warehouse.root.uri,
    ]
    subprocess.run(
        [sys.executable, "-m", "duecourse", *args],
        cwd=Path(__file__).parents[1],
        check=True,
    )
    assert warehouse.table_names() == ["clean_orders", "quarantined_orders"]
