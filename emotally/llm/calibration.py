"""Probability calibration for raw classifier scores."""

from __future__ import annotations

import numpy as np

_PLATT_ITERATIONS = 500


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, ``sigmoid(slope * margin + intercept)``, to held-out labels.

    Returns the slope and intercept. A unit Gaussian prior centred on slope 1 and intercept 0 keeps them
    finite when the classes are separable, and leaves the margins nearly unchanged when labels are scarce.
    """
    inputs = np.column_stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    coefs = prior
    for _ in range(_PLATT_ITERATIONS):
        # Each step minimises the Jaakkola-Jordan bound on the loss, so it can never overshoot.
        abs_logits = np.maximum(np.abs(inputs @ coefs), 1e-9)
        curvature = np.tanh(abs_logits / 2) / (2 * abs_logits)
        coefs = np.linalg.solve(
            inputs.T * curvature @ inputs + np.eye(2), inputs.T @ (labels - 0.5) + prior
        )
    return float(coefs[0]), float(coefs[1])


def fit_isotonic(
    scores: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing isotonic regression of ``rates`` on ascending ``scores`` and return its knots.

    Uses the pool adjacent violators algorithm (PAVA). Each pool contributes a knot at both ends.
    """
    pools: list[tuple[float, float, float, float]] = []
    for high, rate, weight in zip(scores, rates, weights, strict=True):
        low = high
        while pools and pools[-1][2] >= rate:
            low, _, prev_rate, prev_weight = pools.pop()
            rate = (rate * weight + prev_rate * prev_weight) / (weight + prev_weight)
            weight += prev_weight
        pools.append((low, high, rate, weight))
    pool_array = np.array(pools)
    return pool_array[:, :2].reshape(-1), np.repeat(pool_array[:, 2], 2)
