"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so the counts are sampled directly,
with the customer-to-table assignments marginalized out. With discount ``d`` and strength ``s``, a restaurant whose
dishes have ``c`` customers at ``t`` tables, with ``T`` tables in total, has probability proportional to

    s (s + d) ... (s + (T - 1) d)  *  product over the dishes of  S(c, t) * parent(dish) ** t

where ``S`` are the generalized Stirling numbers. The first factor is the ``T``-th moment of an auxiliary gamma
variable, the *new-table weight*. Conditioned on it, the dishes are independent and can be resampled in separate tasks.
"""

from __future__ import annotations

import numpy as np

from clickcast.llm.arrays import lengths_to_offsets, concat_ranges
from clickcast.llm.fitting import sigmoid

MAX_EXACT_CUSTOMERS = 128

_NEWTON_STEPS = 12


def sample_new_table_weights(
    table_counts: np.ndarray | int,
    discount: float,
    strength: float,
    random: np.random.Generator,
):
    """Sample each restaurant's new-table weight given its total table count."""
    return discount * random.gamma(strength / discount + table_counts)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. ``weights`` is the new-table weight times the parent probability."""
    table_counts = np.minimum(customers, 1).astype(np.int64)
    log_weights = np.log(np.maximum(weights, np.finfo(np.float64).tiny))
    use_approx = customers > MAX_EXACT_CUSTOMERS
    for mask, sampler in (
        ((customers > 1) & ~use_approx, _sample_exact),
        (use_approx, _sample_approximate),
    ):
        if mask.any():
            table_counts[mask] = sampler(
                customers[mask].astype(np.int64), log_weights[mask], discount, random
            )
    return table_counts


def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers, indexed ``[c, t]`` for ``c`` customers at ``t`` tables."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n in range(customers):
        existing_table_term = log_s[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_s[n + 1, 1 : n + 1] = np.logaddexp(log_s[n, :n], existing_table_term)
        log_s[n + 1, n + 1] = 0
    return log_s


def _sample_exact(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
):
    """Sample table counts exactly using the Gumbel-max trick."""
    candidates = concat_ranges(1, customers)
    starts = lengths_to_offsets(customers)[:-1]
    scores = log_stirling(customers.max(), discount)[
        np.repeat(customers, customers), candidates
    ]
    scores += candidates * np.repeat(log_weights, customers) - np.log(
        random.standard_exponential(len(candidates))
    )
    is_best = scores == np.repeat(np.maximum.reduceat(scores, starts), customers)
    return np.maximum.reduceat(candidates * is_best, starts)


def _sample_approximate(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
):
    """Sample table counts from a binomial matched to the mean and variance of the saddle-point approximation.

    Newton's method in logit space solves ``weight * x * (1 - x) ** (discount - 1) = customers`` for saddle point ``x``.
    """
    logits = np.zeros(len(customers))
    for _ in range(_NEWTON_STEPS):
        residual = (
            log_weights
            - np.log(customers)
            + logits
            - discount * np.logaddexp(0, logits)
        )
        logits -= residual / (1 - discount * sigmoid(logits))
    mean = (
        -np.exp(log_weights) * np.expm1(-discount * np.logaddexp(0, logits)) / discount
    )
    mean_minus_variance = customers * sigmoid(-logits - np.log1p(-discount))
    trials = np.maximum(
        np.rint(mean / np.clip(mean_minus_variance / mean, 1e-6, 1)), np.ceil(mean)
    ).astype(np.int64)
    return np.minimum(1 + random.binomial(trials - 1, mean / trials), customers)
