"""Data quality check types that can be declared on a model."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    ``fails_when`` is a row-level SQL predicate that matches failing rows. Uniqueness and relationship checks have
    none, since they compare across rows. ``also_reads`` lists any other columns the predicate references.
    """

    model: str
    column: str
    kind: str
    fails_when: str | None = None
    parent: str | None = None
    also_reads: tuple[str, ...] = ()


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails and downstream processing should stop."""


def _sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def unique(model: str, column: str) -> Check:
    """Return a check that the column has no duplicate values. Nulls are ignored."""
    return Check(model, column, UNIQUE)


def not_null(model: str, column: str) -> Check:
    """Return a check that the column has no nulls."""
    return Check(model, column, NOT_NULL, f"{column} IS NULL")


def accepted_values(model: str, column: str, values: Iterable[str | int]) -> Check:
    """Return a check that every non-null value exactly matches one of ``values``."""
    return Check(
        model,
        column,
        ACCEPTED_VALUES,
        f"{column} NOT IN ({', '.join(map(_sql_literal, values))})",
    )


def relationship(model: str, column: str, parent: str) -> Check:
    """Return a referential integrity check: every non-null value must exist in the same column of model ``parent``."""
    return Check(model, column, RELATIONSHIPS, parent=parent)
