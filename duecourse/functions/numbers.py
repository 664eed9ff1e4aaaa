"""Percentages, probabilities and bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, log1p, try_divide


def percent(numerator: str, denominator: str | Column) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or null if ``denominator`` is 0."""
    return try_divide(col(numerator) * 100.0, denominator)


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return the percentage of two integer expressions, rounded half away from zero to two decimals.

    Rounding uses integer arithmetic because doubles cannot reliably distinguish exact ties from nearby values.
    """
    basis_points = f"(abs({numerator}) * 20000L + {denominator}) div nullif(2L * ({denominator}), 0)"
    return expr(f"if({numerator} < 0, -1, 1) * ({basis_points}) / 100D")


def logistic(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow: the log loss of a negative example with log-odds ``value``."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def probability_bin(probability: str, num_bins: int) -> Column:
    """Return the 1-based equal-width bin of a probability rounded to six decimals. 1.0 falls in the last bin.

    Decimal arithmetic keeps bin edges exact: with doubles, 0.58 * 50 is just below 29.
    """
    return expr(
        f"int(least(floor(cast({probability} AS decimal(7, 6)) * {num_bins}) + 1, {num_bins}))"
    )
