"""Locate the files of a daily drop, either in the landing folders or in the record archive."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql.functions import col

from duecourse.session import run_concurrently
from duecourse.sources.csv_archive import restore_files
from duecourse.sources.csv_files import CsvFile, Layout, find_files, group_by_layout
from duecourse.sources.csv_parts import split_file
from duecourse.sources.feeds import DEFAULT_FOLDER, Feed, dated_folder
from duecourse.sources.tables import Sources
from duecourse.storage.paths import SharedPath
from duecourse.storage.scratch import temporary_folder

log = logging.getLogger(__name__)

# Splitting roughly triples a file's load cost, so it only pays off above three times the drop's bytes per core.
CUTTING_COST = 3
MIN_BYTES_TO_CUT = 256 << 20


class DropZone(Protocol):
    """Lists a feed's files in a drop folder, grouped by header. The list is empty if none were delivered."""

    def layouts(self, folder: str, feed: Feed) -> list[Layout]: ...


@dataclass(frozen=True)
class DropFolders:
    """Landing folders under ``root``: ``data/<yyyy-MM-dd>/`` for each day, and ``data/`` as the default.

    Files are matched by feed name prefix, unless ``file_patterns`` defines a glob for that feed.
    Files large enough to cause straggler tasks are first split under ``scratch``; the loaded data is the same.
    """

    root: SharedPath
    file_patterns: Mapping[str, str]
    scratch: SharedPath

    def layouts(self, folder: str, feed: Feed) -> list[Layout]:
        spark = self.root.spark
        pattern = self.file_patterns.get(feed.name, f"{feed.name}*")
        files = find_files(self.root / folder, pattern, feed)
        if folder == DEFAULT_FOLDER and not files:
            # A wrong path is more likely than a day with no data, and loading it would empty the raw table.
            raise FileNotFoundError(
                f"no files match {pattern} in {(self.root / folder).uri}"
            )
        bytes_per_core = (
            sum(file.size for file in files) / spark.sparkContext.defaultParallelism
        )
        split_threshold = max(MIN_BYTES_TO_CUT, CUTTING_COST * bytes_per_core)
        large_files = [file for file in files if file.size > split_threshold]
        small_files = [
            (file.path, file.header, file.columns)
            for file in files
            if file.size <= split_threshold
        ]
        return group_by_layout(
            small_files + run_concurrently(spark, self._cut, large_files)
        )

    def _cut(self, file: CsvFile) -> tuple[str, str, list[str]]:
        source = SharedPath(self.root.spark, file.path)
        return (
            split_file(source, file.header, self.scratch / uuid.uuid4().hex),
            file.header,
            file.columns,
        )


class DropArchive:
    """Archived drops. Each folder is restored to files under ``root`` on first access."""

    def __init__(self, archive: Sources, root: SharedPath) -> None:
        self._archive = archive
        self._root = root
        self._restored: dict[tuple[str, str], list[Layout]] = {}

    def layouts(self, folder: str, feed: Feed) -> list[Layout]:
        if (folder, feed.name) not in self._restored:
            records_df = self._archive[feed.archive].filter(col("folder") == folder)
            # Use a unique path per attempt so that a retry never reads partial output from a failed one.
            self._restored[folder, feed.name] = restore_files(
                records_df, feed, self._root / uuid.uuid4().hex
            )
        return self._restored[folder, feed.name]


@contextmanager
def delivered_drops(
    root: SharedPath, file_patterns: Mapping[str, str] | None = None
) -> Iterator[DropZone]:
    """Yield the drops under ``root``. Parts of split files contain sensitive columns, so they are deleted on exit."""
    with temporary_folder(root.spark, "drops") as scratch:
        yield DropFolders(root, file_patterns or {}, scratch)


@contextmanager
def archived_drops(archive: Sources) -> Iterator[DropZone]:
    """Yield archived drops as temporary CSV files. They contain sensitive columns, so they are deleted on exit."""
    with temporary_folder(archive.spark, "drops") as root:
        yield DropArchive(archive, root)


def choose_folder(
    drops: DropZone, feed: Feed, run_date: date | None
) -> tuple[str, list[Layout]]:
    """Return the folder and files for ``run_date``, falling back to the default folder if the feed has none."""
    if run_date is not None:
        run_folder = dated_folder(run_date)
        if layouts := drops.layouts(run_folder, feed):
            return run_folder, layouts
        log.warning(
            "%s has no %s files; loading %s instead",
            run_folder,
            feed.name,
            DEFAULT_FOLDER,
        )
    return DEFAULT_FOLDER, drops.layouts(DEFAULT_FOLDER, feed)
