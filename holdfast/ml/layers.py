"""NumPy forward and backward passes of a feed-forward network, run locally within each task.

A network is a dict of tensors. Layer k (1-based) has ``linear{k}.weight`` (outputs by inputs) and
``linear{k}.bias``. A hidden layer with batch normalization also has ``norm{k}.weight``,
``norm{k}.bias``, ``norm{k}.mean`` and ``norm{k}.var``. Hidden layers use a ReLU activation.

During training, all tensors and inputs may have an extra leading axis that stacks several replicas
of a network. Each replica produces exactly the same results as it would if run on its own.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from holdfast.ml.vectors import Matrix, to_dense

Tensors = dict[str, np.ndarray]

_NORM_EPSILON = 1e-5
_NORM_MOMENTUM = 0.1
_ROWS_PER_BLOCK = 256
_DENSE_WIDTH = 256
_BROADCAST_OVER_ROWS = np.s_[..., None, :]


def depth(tensors: Tensors) -> int:
    """Return the number of linear layers."""
    return sum(
        name.startswith("linear") and name.endswith(".weight") for name in tensors
    )


def fold_batch_norm(tensors: Tensors) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias with its batch normalization folded in."""
    layers = []
    for k in range(1, depth(tensors) + 1):
        weight = tensors[f"linear{k}.weight"].T
        bias = tensors[f"linear{k}.bias"]
        if f"norm{k}.weight" in tensors:
            scale = tensors[f"norm{k}.weight"] / np.sqrt(
                tensors[f"norm{k}.var"] + _NORM_EPSILON
            )
            weight = weight * scale
            bias = (bias - tensors[f"norm{k}.mean"]) * scale + tensors[f"norm{k}.bias"]
        layers.append((np.ascontiguousarray(weight), bias))
    return layers


def logits(layers: list[tuple[np.ndarray, np.ndarray]], features: Matrix) -> np.ndarray:
    """Run a forward pass through folded layers and return the logit of each dense or sparse row.

    Rows are processed in fixed-size blocks. These fit in the CPU cache and keep each row's result
    bit-identical regardless of the other rows in the batch. Sparse rows are densified unless they
    are wide, since a single dense matrix product is faster than skipping the zeros.
    """
    n_rows, width = features.shape
    result = np.empty(n_rows)
    for start in range(0, n_rows, _ROWS_PER_BLOCK):
        row_indices = np.minimum(start + np.arange(_ROWS_PER_BLOCK), n_rows - 1)
        x = features.take(row_indices, axis=0)
        if width <= _DENSE_WIDTH:
            x = to_dense(x)
        for weight, bias in layers[:-1]:
            x = x @ weight
            x += bias
            np.maximum(x, 0, out=x)
        weight, bias = layers[-1]
        result[row_indices] = (to_dense(x) * weight.T).sum(axis=1) + bias
    return result


def cross_entropy(
    logit: np.ndarray, labels: np.ndarray, pos_weight: float = 1.0
) -> np.ndarray:
    """Return the summed binary cross-entropy, weighting positive rows by ``pos_weight``."""
    losses = np.logaddexp(0, (1 - 2 * labels) * logit) * (1 + (pos_weight - 1) * labels)
    return losses.sum(axis=-1, dtype=np.float64)


def probability(logit: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logit))


def backpropagate(
    tensors: Tensors,
    gradients: Tensors,
    x: np.ndarray,
    labels: np.ndarray,
    pos_weight: float,
    dropout: float,
    *rngs: np.random.Generator,
) -> np.ndarray:
    """Write the gradients of a mini-batch's mean loss to ``gradients`` and return its summed loss.

    Batch normalization uses the batch statistics and updates the running statistics in place. Each
    network replica samples its dropout mask from its own generator in ``rngs``.
    """
    n_layers, n = depth(tensors), x.shape[-2]
    inputs = {}
    norm_cache = {}
    activation_factors = {}
    if dropout:
        sizes = [n * tensors[f"linear{k}.bias"].shape[-1] for k in range(1, n_layers)]
        keep_masks = np.split(
            _dropout_keep_mask(sum(sizes), dropout, rngs),
            list(accumulate(sizes)),
            axis=1,
        )
    for k in range(1, n_layers + 1):
        inputs[k] = x
        x = x @ tensors[f"linear{k}.weight"].mT
        x += tensors[f"linear{k}.bias"][_BROADCAST_OVER_ROWS]
        if f"norm{k}.weight" in tensors:
            norm_cache[k] = x, _batch_normalize(
                x, tensors[f"norm{k}.mean"], tensors[f"norm{k}.var"]
            )
            x = x * tensors[f"norm{k}.weight"][_BROADCAST_OVER_ROWS]
            x += tensors[f"norm{k}.bias"][_BROADCAST_OVER_ROWS]
        if k < n_layers:
            activation_factors[k] = _relu_dropout_factors(
                x, dropout, keep_masks[k - 1] if dropout else None
            )
            x *= activation_factors[k]

    sample_weights = 1 + (pos_weight - 1) * labels
    grad = ((probability(x[..., 0]) - labels) * sample_weights / n)[..., None]
    for k in range(n_layers, 0, -1):
        if k in activation_factors:
            grad *= activation_factors[k]
        if k in norm_cache:
            x_hat, inv_std = norm_cache[k]
            gradients[f"norm{k}.weight"][:] = d_gamma = np.einsum(
                "...ij,...ij->...j", grad, x_hat
            )
            gradients[f"norm{k}.bias"][:] = d_beta = grad.sum(axis=-2)
            x_hat *= (d_gamma / n)[_BROADCAST_OVER_ROWS]
            x_hat += (d_beta / n)[_BROADCAST_OVER_ROWS]
            grad -= x_hat
            grad *= (tensors[f"norm{k}.weight"] * inv_std)[_BROADCAST_OVER_ROWS]
        np.matmul(grad.mT, inputs[k], out=gradients[f"linear{k}.weight"])
        grad.sum(axis=-2, out=gradients[f"linear{k}.bias"])
        if k > 1:
            # Multiply element-wise for the single-output layer, where matmul would not use BLAS.
            grad = (np.multiply if k == n_layers else np.matmul)(
                grad, tensors[f"linear{k}.weight"]
            )
    return cross_entropy(x[..., 0], labels, pos_weight)


def _relu_dropout_factors(
    x: np.ndarray, dropout: float, keep_mask: np.ndarray | None
) -> np.ndarray:
    """Return the combined ReLU and dropout multiplier for each unit."""
    if not dropout:
        return (x > 0).astype(x.dtype)
    factors = ((x > 0) & keep_mask.reshape(x.shape)).astype(x.dtype)
    factors *= 1 / (1 - dropout)
    return factors


def _dropout_keep_mask(
    n: int, dropout: float, rngs: Sequence[np.random.Generator]
) -> np.ndarray:
    """Return one row of ``rng.random(n, np.float32) >= dropout`` per generator, twice as fast.

    NumPy derives each float32 from the top 24 bits of one half of a 64-bit word, so the raw 32-bit
    halves are compared directly. Only an unpaired half at either end is sampled as a float.
    """
    keep_mask = np.empty((len(rngs), n), bool)
    threshold = np.float32(dropout)
    raw_threshold = math.ceil(threshold * 2**24) << 8
    for rng, mask_row in zip(rngs, keep_mask, strict=True):
        start = min(rng.bit_generator.state["has_uint32"], n)
        words = rng.bit_generator.random_raw((n - start) // 2).astype("<u8", copy=False)
        stop = start + 2 * len(words)
        np.greater_equal(words.view("<u4"), raw_threshold, out=mask_row[start:stop])
        for i in (*range(start), *range(stop, n)):
            mask_row[i] = rng.random(dtype=np.float32) >= threshold
    return keep_mask


def _batch_normalize(
    x: np.ndarray, running_mean: np.ndarray, running_var: np.ndarray
) -> np.ndarray:
    """Standardize ``x`` and update the running statistics in place; return ``1 / std`` per unit."""
    n = x.shape[-2]
    mean = x.sum(axis=-2) / n
    x -= mean[_BROADCAST_OVER_ROWS]
    sum_squares = np.einsum("...ij,...ij->...j", x, x)
    running_mean += _NORM_MOMENTUM * (mean - running_mean)
    running_var += _NORM_MOMENTUM * (sum_squares / max(n - 1, 1) - running_var)
    inv_std = 1 / np.sqrt(sum_squares / n + _NORM_EPSILON)
    x *= inv_std[_BROADCAST_OVER_ROWS]
    return inv_std
