"""A binary linear-chain conditional random field (CRF) and an L-BFGS optimizer to train it.

The score of a tag sequence is the sum of the ``emission`` of every token tagged 1, plus the token's
``coupling`` if the previous token is also tagged 1. With two tags, this is as expressive as a full
transition matrix. A coupling of 0 makes adjacent tokens independent, so any number of texts can be
concatenated into a single chain.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 100.0
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


class Posterior(NamedTuple):
    """Per-token probabilities that the token is tagged 1, and that it and the previous both are."""

    marginals: np.ndarray
    pair_marginals: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, couplings: np.ndarray) -> Posterior:
    """Compute the exact posterior for a chain of any length. The first coupling is ignored."""
    odds, pair_potentials = (
        np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        for scores in (emissions, couplings[1:])
    )
    forward = odds * _forward_messages(odds, pair_potentials)
    backward_messages = _forward_messages(odds[::-1], pair_potentials[::-1])[::-1]
    posterior_odds = forward * backward_messages
    backward = odds * backward_messages
    joint = pair_potentials * forward[:-1] * backward[1:]
    pair_marginals = np.zeros(len(odds))
    pair_marginals[1:] = joint / (1 + forward[:-1] + backward[1:] + joint)
    return Posterior(
        posterior_odds / (1 + posterior_odds),
        pair_marginals,
        float(np.log1p(forward).sum()),
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
    max_iterations: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex, positive ``objective`` with L-BFGS.

    ``objective`` returns its value and gradient, and ``hessian_diag`` is an estimate of the
    Hessian's diagonal. The search stops when the predicted relative decrease of the next step is
    below ``tolerance``.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history, hessian_diag)
        if -gradient @ direction < tolerance * value:
            break
        step = step_size * direction
        new_value, new_gradient = objective(x + step)
        if new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 3
            continue
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    return x


def _forward_messages(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Return the factor by which all preceding tokens scale the odds of each token."""
    messages = np.ones(len(odds))
    messages[1:] = _solve_recurrence(
        pair_potentials * odds[:-1], np.ones(len(pair_potentials)), odds[:-1]
    )
    return messages


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``m = (a m + b) / (c m + 1)``, starting from ``m = 1``.

    Maps of this form are closed under composition, so composing adjacent pairs and recursing on the
    half-length chain gives every second value.
    """
    previous = np.ones((len(a) + 1) // 2)
    values = np.empty(len(a))
    if len(a) > 1:
        (a1, a2), (b1, b2), (c1, c2) = (
            (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        values[1::2] = _solve_recurrence(*composed)
        previous[1:] = values[1:-1:2]
    values[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    vector, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector -= alphas[-1] * grad_diff
    vector /= hessian_diag
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for step, grad_diff in history:
        vector += step * (alphas.pop() - grad_diff @ vector / (step @ grad_diff))
    return vector
