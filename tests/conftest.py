"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duecourse.session import create_session
from duecourse.sources.drops import DropZone, delivered_drops
from duecourse.storage.paths import SharedPath
from duecourse.storage.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.support import write_sources

# Tests run thousands of tiny jobs, so reduce per-job overhead from memory pages, checksum files and compilation.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g -Xmn800m",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to expose unintended conversions to time-zone-aware timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
    }
    with create_session("local[*]", settings | LOW_OVERHEAD_SETTINGS) as session:
        yield session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a generated shop dataset with about 9,000 order items."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01/",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table except ``model_nodes`` is empty."""
    return write_sources(
        tmp_path_factory.mktemp("empty"),
        model_nodes=build_edge_case_tables()["model_nodes"],
    )


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folders(spark: SparkSession, tmp_path: Path) -> Iterator[DropZone]:
    """Yield a drop zone for the files a test writes under ``tmp_path``."""
    with delivered_drops(SharedPath(spark, str(tmp_path))) as drop_zone:
        yield drop_zone
