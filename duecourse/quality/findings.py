"""Evaluate data quality checks, producing their violations and one result per check.

All checks on a model share one scan. Each row is expanded into one projection flagging the row-level checks it
fails, plus one per checked key. Projections are partially aggregated before the shuffle, which collapses the
identical row-level projections of valid rows. Grouping by key detects duplicates and orphans without a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from duecourse.operators.rows import union_all
from duecourse.quality.checks import (
    ACCEPTED_VALUES,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    DataQualityError,
)
from duecourse.quality.scans import Scan, plan_scans
from duecourse.sources.tables import Tables
from duecourse.storage.scratch import materialize

# Maps the attributes that identify a check to their result column names.
CHECK_KEY = {"model": "model", "column": "column_name", "kind": "check_type"}


def _check_key_exprs(check: Check) -> list[str]:
    return [
        f"'{getattr(check, attribute)}' AS {name}"
        for attribute, name in CHECK_KEY.items()
    ]


class _CheckProjection(NamedTuple):
    """Per-row SQL expressions for the checks whose indices are in ``numbers``.

    Key checks set ``key``. Row-level checks set ``marks``, which is null for a valid row and otherwise an array
    with a non-null entry for each failed check.
    """

    numbers: Sequence[int]
    is_row: str
    key: str = "string(NULL)"
    marks: str = "cast(NULL AS array<string>)"
    is_parent: str = "false"


def _build_key_projections(
    scan: Scan, checks: Sequence[Check]
) -> Iterator[_CheckProjection]:
    """Yield projections for key checks. Uniqueness checks with the same row filter and key share one."""
    unique_keys = defaultdict(list)
    for index, check in enumerate(checks):
        row_filter = scan.models.get(check.model)
        parent_filter = scan.models.get(check.parent)
        if check.kind == UNIQUE and row_filter:
            unique_keys[row_filter, check.column].append(index)
        elif check.kind == RELATIONSHIPS and (row_filter or parent_filter):
            yield _CheckProjection(
                [index],
                row_filter or "false",
                f"string({check.column})",
                is_parent=parent_filter or "false",
            )
    for (row_filter, column), indices in unique_keys.items():
        yield _CheckProjection(indices, row_filter, f"string({column})")


def _build_row_projections(
    scan: Scan, checks: Sequence[Check]
) -> Iterator[_CheckProjection]:
    def violation_expr(check: Check) -> str:
        value = f"string({check.column})" if check.kind == ACCEPTED_VALUES else "''"
        return f"if({check.fails_when}, {value}, NULL)"

    checks_by_filter = defaultdict(dict)
    for index, check in enumerate(checks):
        if check.fails_when and check.model in scan.models:
            checks_by_filter[scan.models[check.model]][index] = check
    for row_filter, checks_by_index in checks_by_filter.items():
        fails_any = " OR ".join(
            dict.fromkeys(f"({check.fails_when})" for check in checks_by_index.values())
        )
        violations = f"if({fails_any}, array({', '.join(map(violation_expr, checks_by_index.values()))}), NULL)"
        yield _CheckProjection(list(checks_by_index), row_filter, marks=violations)


def _aggregate_check_projections(models: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return ``rows`` and ``has_parent`` for each distinct ``numbers``, ``key`` and ``marks`` across all scans."""
    columns, scan_dfs, check_indices = defaultdict(set), [], {}
    for check in checks:
        for name in filter(None, (check.model, check.parent)):
            columns[name] |= {check.column, *check.also_reads}
    for scan in plan_scans(models, columns):
        projections = [
            *_build_key_projections(scan, checks),
            *_build_row_projections(scan, checks),
        ]
        check_indices |= {
            proj.numbers[0]: ", ".join(map(str, proj.numbers)) for proj in projections
        }
        values = ", ".join(
            f"{proj.numbers[0]}, {', '.join(proj[1:])}" for proj in projections
        )
        scan_dfs.append(
            scan.rows.selectExpr(
                f"stack({len(projections)}, {values}) AS (lead, {', '.join(_CheckProjection._fields[1:])})"
            )
        )
    map_entries = ", ".join(
        f"{first_index}, array({indices})"
        for first_index, indices in check_indices.items()
    )
    return (
        union_all(scan_dfs)
        .groupBy("lead", "key", "marks")
        .agg(count_if("is_row").alias("rows"), bool_or("is_parent").alias("has_parent"))
        .withColumn("numbers", expr(f"map({map_entries})[lead]"))
    )


def compute_violations(models: Tables, checks: Sequence[Check]) -> DataFrame:
    """Count failing records (``n_records``) per check and ``bad_value``, plus a null ``bad_value`` row per check.

    ``bad_value`` is the offending key, the unaccepted value, or otherwise an empty string. ``rows_checked`` sums
    to the model's row count for row-level checks, and to 0 for other checks.
    """

    def check_attr_expr(attribute: str, index_col: str) -> str:
        return f"array({', '.join(repr(getattr(check, attribute)) for check in checks)})[{index_col}]"

    is_relevant = f"""CASE {check_attr_expr("kind", "lead")}
        WHEN '{UNIQUE}' THEN key IS NOT NULL AND rows > 1
        WHEN '{RELATIONSHIPS}' THEN key IS NOT NULL AND rows > 0 AND NOT has_parent
        ELSE rows > 0 END"""
    observed_df = (
        _aggregate_check_projections(models, checks)
        .filter(is_relevant)
        .selectExpr("*", "posexplode(numbers) AS (place, number)")
        .selectExpr(
            "number",
            "coalesce(key, marks[place]) AS bad_value",
            "rows",
            "if(key IS NULL, rows, 0) AS checked",
        )
    )
    all_checks_df = observed_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id) AS number", "0L AS checked")
    key_exprs = (
        f"{check_attr_expr(attribute, 'number')} AS {name}"
        for attribute, name in CHECK_KEY.items()
    )
    return (
        union_all([observed_df, all_checks_df])
        .groupBy("number", "bad_value")
        .agg(
            F.sum("checked").alias("rows_checked"),
            expr("sum(if(bad_value IS NULL, 0, rows)) AS n_records"),
        )
        .selectExpr(*key_exprs, "bad_value", "rows_checked", "n_records")
    )


def find_duplicate_keys(models: Tables, check: Check) -> DataFrame:
    """Return each ``key_value`` that violates a uniqueness check, with its row count in ``n_records``."""
    counts_df = (
        models[check.model]
        .filter(f"{check.column} IS NOT NULL")
        .groupBy(check.column)
        .count()
    )
    return counts_df.filter("count > 1").selectExpr(
        *_check_key_exprs(check), f"{check.column} AS key_value", "count AS n_records"
    )


def find_orphan_keys(models: Tables, check: Check) -> DataFrame:
    """Return each foreign key value missing from the parent model, with its row ``count``."""
    counts_df = (
        models[check.model]
        .filter(f"{check.column} IS NOT NULL")
        .groupBy(check.column)
        .count()
    )
    return counts_df.join(
        models[check.parent].select(check.column).distinct(), check.column, "left_anti"
    )


def get_failing_rows(models: Tables, check: Check) -> DataFrame:
    """Return the model's rows that fail ``check``, for investigation."""
    df = models[check.model]
    if check.fails_when:
        return df.filter(check.fails_when)
    if check.kind == UNIQUE:
        failing_keys_df = find_duplicate_keys(models, check).selectExpr(
            f"key_value AS {check.column}"
        )
    else:
        failing_keys_df = find_orphan_keys(models, check).select(check.column)
    return df.join(
        materialize(failing_keys_df, "failing-keys"), check.column, "left_semi"
    )


def run_checks(models: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and whether it ``passed``. All checks run even if some fail.

    Uniqueness and accepted-value checks count offending values; all others count rows. ``rows_checked`` is the
    model's row count for row-level checks, and 0 for the rest.
    """
    counts_values = col("check_type").isin(UNIQUE, ACCEPTED_VALUES)
    failures = when(counts_values, count("bad_value")).otherwise(F.sum("n_records"))
    return (
        compute_violations(models, checks)
        .groupBy(*CHECK_KEY.values())
        .agg(F.sum("rows_checked").alias("rows_checked"), failures.alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def assert_checks_passed(results_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if ``passed`` is false for any check result."""
    if failed := results_df.filter("NOT passed").drop("passed").collect():
        raise DataQualityError(
            f"{len(failed)} failed: "
            + "; ".join(sorted(str(row.asDict()) for row in failed))
        )
