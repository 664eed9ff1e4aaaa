"""Tests for published tables, scratch space, exports and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from duecourse.plans.database import publish_database
from duecourse.session import run_concurrently, session_defaults
from duecourse.sources.schemas import RAW_ORDERS
from duecourse.sources.tables import Sources, inline_table
from duecourse.storage.catalog import get_table_type
from duecourse.storage.exports import export_csv, read_export
from duecourse.storage.scratch import materialize, scratch_root, temporary_folder
from duecourse.storage.task_files import create_file
from duecourse.storage.warehouse import Warehouse
from tests.support import assert_rows_equal


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    original_df = warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", warehouse["numbers"].selectExpr("id * 2 AS doubled"))
    assert_rows_equal(warehouse["numbers"], [(0,), (2,), (4,)])
    assert_rows_equal(original_df, [(0,), (1,), (2,)])
    assert len(warehouse.table("numbers").unused_folders()) == 1
    assert warehouse.table_names() == ["numbers"]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        warehouse.publish(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('half-way')) AS id"
            ),
        )
    assert_rows_equal(warehouse["numbers"], [(0,), (1,)])


def test_unpublished_table_cannot_be_read(spark, warehouse):
    warehouse.table("numbers").stage(spark.range(2))
    assert "numbers" not in warehouse
    with pytest.raises(FileNotFoundError):
        warehouse["numbers"]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = Warehouse.at(spark, str(tmp_path / "odd [name] {x}")).table("parts")
    schema = "name string, amount int"
    special_char_key = "a/b=c *%+é"
    table.replace(
        inline_table(
            spark, [(special_char_key, 1), ("changed", 2), ("cleared", 3)], schema
        ),
        col("name"),
    )
    original_folder = table.current().folders[special_char_key]
    table.replace_partitions(
        inline_table(spark, [("changed", 4)], schema), col("name"), cleared=["cleared"]
    )
    assert_rows_equal(table.read(), [(special_char_key, 1), ("changed", 4)])
    assert_rows_equal(
        table.read([special_char_key, "unknown"]), [(special_char_key, 1)]
    )
    assert table.current().folders[special_char_key] == original_folder


def test_empty_table_preserves_schema(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(0), col("id").cast("string"))
    assert warehouse["numbers"].columns == ["id"]
    assert warehouse["numbers"].count() == 0


def test_catalog_views_are_pinned_to_registered_versions(spark, warehouse):
    parity = expr("string(id % 2)")
    warehouse.table("nothing").replace(spark.range(0), parity)
    warehouse.table("numbers").replace(spark.range(2), parity)
    publish_database(warehouse, "registered")
    warehouse.table("numbers").replace_partitions(spark.range(3, 4), parity)
    assert_rows_equal(spark.table("registered.numbers"), [(0,), (1,)])
    publish_database(warehouse, "registered")
    assert_rows_equal(spark.table("registered.numbers"), [(0,), (3,)])
    assert_rows_equal(spark.table("registered.nothing").select("id"), [])


def test_catalog_table_reflects_row_and_schema_changes_without_data_loss(
    spark, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path / "it's 100% here"))
    original_df = warehouse.publish("numbers", spark.range(2))
    for df in (
        original_df,
        spark.range(5),
        spark.range(3).selectExpr("string(id) AS text"),
    ):
        warehouse.publish("numbers", df)
        publish_database(warehouse, "changing")
        assert_rows_equal(spark.newSession().table("changing.numbers"), df)
        assert_rows_equal(spark.table("changing.numbers"), df)
    assert get_table_type(spark, "changing", "numbers") == "EXTERNAL"
    assert len(warehouse.table("numbers").unused_folders()) == 3

    spark.range(7).write.saveAsTable("changing.theirs")
    warehouse.publish("theirs", spark.range(1))
    with pytest.raises(FileExistsError, match="managed"):
        publish_database(warehouse, "changing")
    assert spark.table("changing.theirs").count() == 7


def test_current_version_tracks_latest_commit(spark, warehouse):
    table = warehouse.table("numbers")
    schema = spark.range(0).schema
    for version in range(20):
        assert table.current().number == version
        table.commit(schema, {})


def test_write_json_does_not_overwrite_existing_file(warehouse):
    (warehouse.root / "note.json").write_json({"first": True})
    with pytest.raises(FileExistsError):
        (warehouse.root / "note.json").write_json({"first": False})
    assert (warehouse.root / "note.json").read_json() == {"first": True}
    assert warehouse.root.names() == ["note.json"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "test") as folder:
        (folder / "note.json").write_json({})
        raise KeyError
    assert not Path(folder.uri).exists()


def test_create_file_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/part.gz"
    with pytest.raises(OSError, match="lost"), create_file(uri) as stream:
        stream.write(b"half")
        raise OSError("executor lost")
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file(uri) as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_csv_export_round_trips_and_rejects_overwrite(spark, awkward_dir, tmp_path):
    orders_df = Sources(spark, awkward_dir)["raw_supply_chain"]
    export_dir = str(tmp_path / "export")
    export_csv(orders_df, export_dir)
    assert_rows_equal(read_export(spark, export_dir, RAW_ORDERS), orders_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(orders_df, export_dir)


def test_session_defaults_respect_existing_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with session_defaults(spark, {unset_key: "5", configured_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2, 3]
        )
    assert sorted(results) == [2, 3, 6]
