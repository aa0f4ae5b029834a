"""Distributed elastic-net logistic regression on sparse rows, using a proximal Newton method.

Few hashed features end up with a nonzero weight. Each iteration therefore aggregates the full
gradient, uses it to select a small working set, aggregates the Hessian for that set only, and
minimizes the resulting quadratic approximation. Training stops when no feature can reduce the
objective, which does not depend on how the rows are partitioned.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import lengths_to_segment_ids
from holdfast.llm.calibration import sigmoid

_TOLERANCE = 1e-4
_NOISE = 1e-12
_MAX_NEW_FEATURES = 256
_MAX_WORKING_SET = 1024
_MAX_STEPS = 200
_MAX_INNER_STEPS = 5000


class SparseRows(NamedTuple):
    """Labelled CSR-style rows. Row ``i`` has the next ``lengths[i]`` entries, in unique columns."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray


SumAggregator = Callable[[Callable[[SparseRows], np.ndarray]], np.ndarray]


def fit_logistic(
    aggregate: SumAggregator, width: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the mean logistic loss plus the penalty.

    ``aggregate`` applies a function to each block of rows and sums the resulting vectors.
    ``penalty`` is split evenly between L1 and L2, both on standardized features; the bias is not
    regularized. Constant features get zero weight. If only one class is present, all weights are
    zero and the bias is the smoothed log-odds.
    """
    (n, n_positive), sums, sq_sums = np.split(
        aggregate(partial(_moments, width=width)), [2, 2 + width]
    )
    coefs = np.append(
        np.zeros(width), math.log((n_positive + 1) / (n - n_positive + 1))
    )
    if n_positive in (0, n):
        return coefs[:-1], float(coefs[-1])
    variances = sq_sums / n - (sums / n) ** 2
    has_variance = variances > _NOISE * sq_sums / n
    # The last coefficient is the bias, whose feature is the constant 1 and is not standardized.
    scales = np.append(has_variance / np.sqrt(np.where(has_variance, variances, 1)), 1)
    means = np.append(sums / n, 0)
    penalties = np.append(np.full(width, penalty / 2), 0)

    best_objective = math.inf
    step = np.zeros(width + 1)
    for _ in range(_MAX_STEPS):
        candidate = coefs + step
        model = _Model.of(candidate * scales, means)
        (loss,), raw_derivs = np.split(aggregate(model.loss_and_gradient) / n, [1])
        if (
            objective := loss + penalties @ (np.abs(candidate) + candidate**2 / 2)
        ) > best_objective + _NOISE:
            step /= 2
            continue
        coefs, best_objective = candidate, objective
        gradient = (raw_derivs - means * raw_derivs[-1]) * scales
        subgradient = gradient + penalties * (coefs + np.sign(coefs))
        kkt_violations = np.abs(subgradient) - penalties * (coefs == 0)
        if kkt_violations.max() < _TOLERANCE:
            break
        working_set = np.append(
            _select_working_set(kkt_violations[:-1], coefs[:-1] != 0), width
        )
        raw_derivs = (
            aggregate(partial(model.hessian, chosen=working_set[:-1])).reshape(
                len(working_set), -1
            )
            / n
        )
        standardizer = np.diag(scales[working_set])
        standardizer[:, -1] -= (means * scales)[working_set]
        hessian = standardizer @ raw_derivs @ standardizer.T
        step = np.zeros(width + 1)
        step[working_set] = _solve_quadratic_subproblem(
            hessian, gradient[working_set], coefs[working_set], penalties[working_set]
        )
    model = _Model.of(coefs * scales, means)
    return model.weights(), model.bias


class _Model(NamedTuple):
    """Weights on the original feature scale. Only nonzero weights are serialized to the tasks."""

    width: int
    active: np.ndarray
    values: np.ndarray
    bias: float

    @classmethod
    def of(cls, centred_coefs: np.ndarray, means: np.ndarray) -> "_Model":
        active = np.flatnonzero(centred_coefs[:-1])
        return cls(
            len(centred_coefs) - 1,
            active,
            centred_coefs[active],
            float(centred_coefs[-1] - centred_coefs @ means),
        )

    def weights(self) -> np.ndarray:
        return np.bincount(self.active, self.values, self.width).astype(float)

    def loss_and_gradient(self, rows: SparseRows) -> np.ndarray:
        logits = self._logits(rows)
        loss = np.sum(np.logaddexp(0.0, logits) - rows.labels * logits)
        residuals = sigmoid(logits) - rows.labels
        gradient = np.bincount(
            rows.columns, rows.values * residuals.repeat(rows.lengths), self.width
        )
        return np.concatenate([[loss], gradient, [residuals.sum()]])

    def hessian(self, rows: SparseRows, chosen: np.ndarray) -> np.ndarray:
        column_map = np.full(self.width, -1, np.int32)
        column_map[chosen] = np.arange(len(chosen))
        entry_idx = np.flatnonzero(column_map[rows.columns] >= 0)
        dense = np.zeros((len(rows.labels), len(chosen) + 1))
        dense[
            lengths_to_segment_ids(rows.lengths)[entry_idx],
            column_map[rows.columns[entry_idx]],
        ] = rows.values[entry_idx]
        dense[:, -1] = 1
        logits = self._logits(rows)
        dense *= np.sqrt(sigmoid(logits) * sigmoid(-logits))[:, None]
        return (dense.T @ dense).ravel()

    def _logits(self, rows: SparseRows) -> np.ndarray:
        products = rows.values * self.weights()[rows.columns]
        return (
            np.bincount(
                lengths_to_segment_ids(rows.lengths), products, len(rows.labels)
            )
            + self.bias
        )


def _moments(rows: SparseRows, width: int) -> np.ndarray:
    values = rows.values.astype(float)
    sums = [np.bincount(rows.columns, values**power, width) for power in (1, 2)]
    return np.concatenate([[len(rows.labels), rows.labels.sum()], *sums])


def _select_working_set(
    kkt_violations: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Select the features with the largest KKT violations, plus as many active features as fit."""
    order = np.argsort(-kkt_violations, kind="stable")
    is_top_violator = (np.arange(len(kkt_violations)) < _MAX_NEW_FEATURES) & (
        kkt_violations[order] > 0
    )
    return order[is_top_violator | is_active[order]][:_MAX_WORKING_SET]


def _solve_quadratic_subproblem(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_coefs: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step that minimizes a penalized quadratic, using accelerated proximal gradient."""
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    coefs = initial_coefs
    lookahead = initial_coefs
    n_since_restart = 0
    for _ in range(_MAX_INNER_STEPS):
        updated = lookahead - step_size * (
            gradient + hessian @ (lookahead - initial_coefs)
        )
        shrinkage = step_size * penalties
        candidate = (
            np.sign(updated)
            * np.maximum(np.abs(updated) - shrinkage, 0)
            / (1 + shrinkage)
        )
        if np.abs(candidate - lookahead).max() < _TOLERANCE * step_size / 10:
            break
        n_since_restart = (
            n_since_restart + 1
            if (candidate - lookahead) @ (candidate - coefs) > 0
            else 0
        )
        coefs, lookahead = candidate, candidate + n_since_restart / (
            n_since_restart + 3
        ) * (candidate - coefs)
    return candidate - initial_coefs
