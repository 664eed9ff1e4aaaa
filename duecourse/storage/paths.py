"""Paths on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


@dataclass(frozen=True)
class SharedPath:
    """A file or folder path, for listings and small JSON documents. Use DataFrames to read and write data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, which resolves the same way on every node."""
        return SharedPath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths in this folder that match the glob ``pattern``."""
        glob = SharedPath(self.spark, escape_glob(self.uri)) / pattern
        return [
            status.getPath().toString()
            for status in self.file_system.globStatus(glob.hadoop_path) or ()
        ]

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def create_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing to a hidden temporary file and renaming it."""
        temp_path = (
            SharedPath(self.spark, self.uri.rpartition("/")[0])
            / f".{uuid.uuid4().hex}.draft"
        )
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)
