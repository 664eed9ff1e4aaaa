"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each write goes to a new folder. A numbered JSON commit file then lists the folders that make up the table.
Data files are immutable, so a job can read the table it replaces, and a failed job leaves the previous version intact.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecourse.session import run_concurrently
from duecourse.storage.paths import SharedPath, escape_glob
from duecourse.storage.scratch import new_folder

PARTITION_COLUMN = "partition"
UNPARTITIONED = "all"
# Table property for merge-on-read, where a key can span folders: a query that reduces ``{rows}`` to one row per key.
MERGE_QUERY = "merge_query"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, the folder of each partition, and writer-defined properties."""

    number: int
    schema: StructType
    folders: dict[str, str]
    properties: dict[str, Any]

    @property
    def merge_query(self) -> str | None:
        """The merge-on-read query, if one is needed. A single folder is already merged."""
        return self.properties.get(MERGE_QUERY) if len(self.folders) > 1 else None


@dataclass(frozen=True)
class Table:
    """A table stored at ``location``. Partition expressions must yield non-null, non-empty strings."""

    location: SharedPath

    def _commit_file(self, version_number: int) -> SharedPath:
        return self.location / f"commits/{version_number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, which scales to long histories. Versions have no gaps."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._commit_file(n).exists(),
            )
            - 1
        )

    def current(self) -> Version:
        """Return the latest version, or version 0 with an empty schema before the first commit."""
        if not (version_number := self._latest_number()):
            return Version(0, StructType(), {}, {})
        metadata = self._commit_file(version_number).read_json()
        return Version(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(
                f"no table has been published in {self.location.uri}"
            )
        partition_names = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & set(partitions)
        )
        df = self.scan(
            [version.folders[name] for name in sorted(partition_names)], version.schema
        )
        return (
            df.sparkSession.sql(version.merge_query, rows=df)
            if version.merge_query
            else df
        )

    def replace(self, df: DataFrame, partition_expr: Column | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.commit(df.schema, self.stage(df, partition_expr))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        cleared: Iterable[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``cleared``, leaving the others untouched."""
        cleared = set(cleared)
        retained_folders = {
            name: folder
            for name, folder in self.current().folders.items()
            if name not in cleared
        }
        self.commit(
            df.schema, retained_folders | self.stage(df, partition_expr), properties
        )

    def new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def stage(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        rebalance: bool = True,
        into: str | None = None,
    ) -> dict[str, str]:
        """Write ``df`` without committing it and return the folder of each partition.

        Rebalancing coalesces small partitions into few files and splits large ones across tasks. Multiple writes
        can share a folder by passing the same ``new_folder`` result as ``into``.
        """
        folder = into or self.new_folder()
        target = self.location / folder
        if partition_expr is None:
            df.write.parquet(target.uri, mode="append")
            return {UNPARTITIONED: folder}
        df = df.withColumn(PARTITION_COLUMN, partition_expr)
        if rebalance:
            df = df.hint("rebalance", PARTITION_COLUMN)
        df.write.partitionBy(PARTITION_COLUMN).parquet(target.uri, mode="append")
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in target.names()
        }

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read staged or committed folders of this table."""
        paths = [escape_glob((self.location / folder).uri) for folder in folders]
        return self.location.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        schema: StructType,
        folders: Mapping[str, str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit a new version consisting of ``folders``."""
        next_version = self._latest_number() + 1
        self._commit_file(next_version).write_json(
            {
                "number": next_version,
                "schema": schema.jsonValue(),
                "folders": folders,
                "properties": properties or {},
            }
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to delete once readers finish."""
        referenced_folders = {
            folder.split("/")[1] for folder in self.current().folders.values()
        }
        data_dir = self.location / "data"
        return [
            (data_dir / name).uri
            for name in data_dir.names()
            if name not in referenced_folders
        ]


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables. Its views are session-scoped temporary views prefixed with ``view_prefix``."""

    root: SharedPath
    view_prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Warehouse:
        """Return the warehouse at ``path``, or a new, empty scratch warehouse if ``path`` is None."""
        if path is None:
            return cls(
                new_folder(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:8]}_"
            )
        return cls(SharedPath(spark, path))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, name: str) -> Table:
        return Table(self.root / name)

    def table_names(self) -> list[str]:
        return [name for name in self.root.names() if name in self]

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the committed data."""
        table = self.table(name)
        folders = table.stage(df)
        table.commit(df.schema, folders)
        return table.scan(folders.values(), df.schema)

    def publish_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and publish independent tables concurrently."""
        published_dfs = run_concurrently(
            self.spark, lambda name: self.publish(name, builders[name]()), builders
        )
        return dict(zip(builders, published_dfs, strict=True))

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace temporary view ``name`` from ``df`` and return the view."""
        df.createOrReplaceTempView(self.view_prefix + name)
        return self.spark.table(self.view_prefix + name)
