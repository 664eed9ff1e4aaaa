"""Model registry that tracks a warehouse's training runs and the currently deployed bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from duecourse.ml.metrics import METRICS
from duecourse.sources.tables import inline_table
from duecourse.storage.paths import SharedPath
from duecourse.storage.warehouse import Warehouse

# A bundle stores the metrics for each data split in a file named ``<split>`` plus this suffix.
METRICS_SUFFIX = "_metrics.json"


@dataclass(frozen=True)
class TrainingRun:
    """The output folder of a training job, with one bundle per fitted model, versioned as ``<run>/<learner>``."""

    name: str
    folder: SharedPath

    def version_of(self, learner: str) -> str:
        return f"{self.name}/{learner}"
