"""The dashboard's three filters: market, shipping mode and department."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecourse.operators.numbering import number_within

FACET_COLUMNS = ("market", "shipping_mode", "department_name")


@dataclass(frozen=True)
class Facets:
    """Selected values for each filter. ``None`` matches any non-null value; an empty list matches nothing."""

    market: Sequence[str] | None = None
    shipping_mode: Sequence[str] | None = None
    department_name: Sequence[str] | None = None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply all three filters. The predicates are on grouping keys, so Spark pushes them down to the scan."""
        for column, values in asdict(self).items():
            df = df.filter(
                f"{column} IS NOT NULL"
                if values is None
                else col(column).isin(list(values))
            )
        return df


DEFAULT_FACETS = Facets()


def get_facet_choices(df: DataFrame) -> DataFrame:
    """Return each filter's distinct non-null values, numbered from 1 in code point order."""
    combinations = df.select(*FACET_COLUMNS).distinct()
    choices = (
        combinations.unpivot([], list(FACET_COLUMNS), "facet", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    return number_within(choices, "facet", "value", "position")
