"""Platt scaling for calibrating classifier margins into probabilities."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit ``sigmoid(slope * margin + intercept)`` to held-out labels.

    Returns ``(slope, intercept)``, or the identity ``(1.0, 0.0)`` if either class is missing.
    Targets are smoothed according to class size, so perfectly separable classes still give a
    finite slope.
    """
    n_positive = int(np.sum(labels == 1))
    n_negative = int(np.sum(labels == 0))
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return float(np.sum(np.logaddexp(0.0, logits) - targets * logits))

    params = np.zeros(2)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design_matrix @ params)
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design_matrix.T @ (probs - targets))[0]
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return float(params[0]), float(params[1])
