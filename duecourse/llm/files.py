"""Output folder helpers for corpus jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from duecourse.storage.paths import SharedPath

# Written last to mark a folder as complete.
MANIFEST = "_manifest.json"


def create_empty_folder(spark: SparkSession, folder: str) -> SharedPath:
    """Create a job's output ``folder``. A non-empty folder raises ``FileExistsError`` and is never cleared."""
    target = SharedPath(spark, folder).qualified()
    if target.names() or (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} is not empty")
    target.create_folder()
    return target
