"""Resolve input tables for scheduled jobs from the warehouse or external sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duecourse.ml.predictions import PREDICTIONS_TABLE
from duecourse.operators.rows import union_all
from duecourse.sources.schemas import RISK_SCORES
from duecourse.sources.tables import Sources
from duecourse.storage.warehouse import Warehouse

SCORE_LOG_TABLE = "risk_scores"


@dataclass(frozen=True)
class JobInputs:
    """Table lookup that prefers the warehouse (e.g. after a load) and falls back to the ``outside`` sources.

    The score log also includes the warehouse's own predictions, so that its models are monitored like external ones.
    """

    warehouse: Warehouse
    outside: Sources | None = None

    def __contains__(self, name: str) -> bool:
        return bool(self._parts(name))

    def __getitem__(self, name: str) -> DataFrame:
        if source_dfs := self._parts(name):
            return union_all(source_dfs)
        raise FileNotFoundError(
            f"table {name} is neither in {self.warehouse.root.uri} nor among the sources"
        )

    def _parts(self, name: str) -> list[DataFrame]:
        source_dfs = []
        if name in self.warehouse:
            source_dfs.append(self.warehouse[name])
        elif self.outside and name in self.outside:
            source_dfs.append(self.outside[name])
        if name == SCORE_LOG_TABLE and PREDICTIONS_TABLE in self.warehouse:
            source_dfs.append(
                self.warehouse[PREDICTIONS_TABLE].select(RISK_SCORES.names)
            )
        return source_dfs
