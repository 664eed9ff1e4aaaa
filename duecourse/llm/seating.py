"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish. Conditional on all other
variables, c customers occupy t tables with probability proportional to S(c, t) x^t, where x is the dish's new-table
weight and S is the generalised Stirling number that sums over all seating arrangements (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006). Sampling t directly updates all c customers in a single step.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.random import Generator

from duecourse.llm.batches import find_run_offsets

MAX_TABULATED_CUSTOMERS = 1024
WEIGHTS_PER_BATCH = 1 << 18


@lru_cache(2)
def log_stirling(discount: float) -> np.ndarray:
    """Build a lookup table of log S(c, t).

    In the recurrence, each customer starts a new table or joins one with weight equal to its size minus the discount.
    """
    lookup = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    np.fill_diagonal(lookup, 0)
    for customers in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_join_weights = lookup[customers, tables] + np.log(
            customers - discount * tables
        )
        lookup[customers + 1, tables] = np.logaddexp(
            lookup[customers, tables - 1], log_join_weights
        )
    return lookup


def sample_table_counts_exact(
    customers: int, new_table_weights: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    tables = np.arange(1, customers + 1)[:, None]
    logits = log_stirling(discount)[customers, tables] + tables * np.log(
        new_table_weights
    )
    cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(new_table_weights)) * cumulative[-1]).sum(
        axis=0
    )


def sample_table_counts_approx(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: Generator,
) -> np.ndarray:
    """Sample approximate table counts when the customer count is too large for the Stirling lookup table.

    Draw t - 1 from a binomial distribution matched to its saddle-point mean and variance.
    """
    remaining_customers = customers - 1.0
    low = np.full(len(remaining_customers), -60.0)
    high = np.full(len(remaining_customers), 700.0)
    for _ in range(50):
        mid = (low + high) / 2
        log_complement = -np.logaddexp(0, mid)
        below_target = np.log(
            new_table_weights
        ) + mid + discount * log_complement < np.log(remaining_customers)
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    mean = -new_table_weights / discount * np.expm1(discount * log_complement)
    variance_gap = (
        remaining_customers
        * np.exp(log_complement)
        / (1 + discount * np.expm1(log_complement))
    )
    trials = np.rint(mean**2 / np.maximum(variance_gap, 1e-30)).clip(1, 1e15)
    return np.minimum(
        customers,
        1 + rng.binomial(trials.astype(np.int64), np.minimum(1, mean / trials)),
    )


def sample_table_counts(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: Generator,
) -> np.ndarray:
    """Sample a table count for each dish, given its customer count and new-table weight."""
    tables = np.ones(len(customers), np.int64)
    new_table_weights = np.maximum(new_table_weights, 1e-300)
    use_approx = customers > MAX_TABULATED_CUSTOMERS
    tables[use_approx] = sample_table_counts_approx(
        customers[use_approx], new_table_weights[use_approx], discount, rng
    )
    exact_idx = np.flatnonzero((customers > 1) & ~use_approx)
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    for start, stop in pairwise(find_run_offsets(customers[exact_idx])):
        count = int(customers[exact_idx[start]])
        for batch in np.array_split(
            exact_idx[start:stop], 1 + (stop - start) * count // WEIGHTS_PER_BATCH
        ):
            tables[batch] = sample_table_counts_exact(
                count, new_table_weights[batch], discount, rng
            )
    return tables
