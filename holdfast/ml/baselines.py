"""Baseline models: a majority-class classifier and logistic regression."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from holdfast.functions.numbers import sigmoid
from holdfast.ml.features import FEATURES
from holdfast.ml.layers import cross_entropy, probability
from holdfast.ml.params import Stage, param
from holdfast.ml.shards import Shard, Shards
from holdfast.ml.vectors import concat_sparse, dot

MAX_SUBSETS = 31

_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12
_CG_RELATIVE_TOLERANCE = 1e-6
_MAX_FREQUENT_INPUTS = 256
_ROWS_PER_CHUNK = 2_048

LinearMap = Callable[[np.ndarray], np.ndarray]


class MajorityClassifier(Estimator):
    """Learns the most frequent ``label``. Ties resolve to 0."""

    def _fit(self, dataset: DataFrame) -> "MajorityModel":
        n_rows, n_positive = dataset.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        return MajorityModel(majority=int(2 * n_positive > n_rows))


class MajorityModel(Stage, Model):
    """Sets ``score`` to the majority label for every row."""

    majority = param("majority", "the label that is always predicted")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", lit(float(self.getOrDefault(self.majority))))


class TrainingSubset(NamedTuple):
    """The row filter, labels and feature scaling for one of several models fitted together.

    Attributes:
        rows: A predicate that selects the rows in the subset.
        is_positive: A predicate that is true for rows labeled 1 in this subset.
        means: The means subtracted from the first features, which must be present in every row.
        deviations: The standard deviations that those features are then divided by.
    """

    rows: Column
    is_positive: Column
    means: Sequence[float] = ()
    deviations: Sequence[float] = ()


class _CandidateWeights(NamedTuple):
    """Weights to evaluate on a training subset.

    Each row's ``marks`` bitmask holds two bits per subset: membership and label.
    """

    subset: int
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray

    def rows_and_labels(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        subset_bits = marks >> 2 * self.subset
        rows = np.flatnonzero(subset_bits & 1 == 1)
        return rows, (subset_bits[rows] >> 1 & 1).astype(float)

    def view(self, shard: Shard) -> Shard:
        rows, labels = self.rows_and_labels(shard.marks)
        x = shard.features.take(rows, axis=0)
        idx = np.flatnonzero(x.columns < len(self.means))
        x.values[idx] = (x.values[idx] - self.means[x.columns[idx]]) / self.deviations[
            x.columns[idx]
        ]
        return Shard(shard.index, x, labels, shard.held_out[rows])


class LogisticClassifier(Estimator):
    """L2-regularized logistic regression, fitted with Newton-CG.

    Minimizes the summed logistic loss plus the squared coefficients divided by ``2 * c``.

    Full one-hot encodings are collinear and rare categories are poorly constrained, so MLlib's
    L-BFGS takes hundreds of passes and still stops short of the minimum. Newton's method needs
    about eight steps. Each is solved by conjugate gradients, which avoids materializing the full
    Hessian. The preconditioner combines the Hessian's diagonal with its block for the most frequent
    features. Rows are stored sparse, and network traffic is linear in the number of features.

    Args:
        c: The inverse regularization strength. The intercept is not regularized.
        max_iterations: The maximum number of Newton steps.
        key: A column that uniquely identifies each row.
    """

    def __init__(
        self, c: float = 1.0, max_iterations: int = 1000, key: str = "line_no"
    ) -> None:
        super().__init__()
        self.c = c
        self.max_iterations = max_iterations
        self.key = key

    def _fit(self, dataset: DataFrame) -> "LogisticModel":
        return self.fit_subsets(
            dataset, [TrainingSubset(lit(True), col("label") == 1)]
        )[0]

    def fit_subsets(
        self, dataset: DataFrame, subsets: Sequence[TrainingSubset]
    ) -> list["LogisticModel"]:
        """Fit an independent model per subset, sharing one shuffle and the passes over the data."""
        if not 0 < len(subsets) <= MAX_SUBSETS:
            raise ValueError(
                f"1 to {MAX_SUBSETS} models can be fitted at once, not {len(subsets)}"
            )
        flags = [
            flag for subset in subsets for flag in (subset.rows, subset.is_positive)
        ]
        bitmask = sum(
            when(flag, 1 << i).otherwise(0).cast("long") for i, flag in enumerate(flags)
        )
        # The solution does not depend on the sharding, so it is safe to use one shard per core.
        n_cores = dataset.sparkSession.sparkContext.defaultParallelism
        train_df = dataset.withColumns({"_intercept": lit(1.0), "_marks": bitmask})
        features = concat_sparse(train_df, [FEATURES, "_intercept"])
        train_df = train_df.withColumns({FEATURES: features, "label": lit(0)})
        with Shards(
            train_df, self.key, min_shards=n_cores, marks=col("_marks")
        ) as shards:
            solutions = self._minimize(shards, subsets).tolist()
        return [
            LogisticModel(coefficients=weights[:-1], intercept=weights[-1])
            for weights in solutions
        ]

    def _minimize(
        self, shards: Shards, subsets: Sequence[TrainingSubset]
    ) -> np.ndarray:
        n = shards.width
        penalty = np.append(np.full(n - 1, 1 / self.c), 0.0)
        block = np.arange(n)
        if n > _MAX_FREQUENT_INPUTS:
            block = np.argsort(-shards.total(_column_sums_of_squares), kind="stable")[
                :_MAX_FREQUENT_INPUTS
            ]
        derivatives_fn = _dense_derivatives if len(block) == n else _sparse_derivatives

        unconverged = {
            k: np.array([subset.means, subset.deviations])
            for k, subset in enumerate(subsets)
        }
        (weights, steps), best_objective = np.zeros((2, len(subsets), n)), [
            math.inf
        ] * len(subsets)
        for _ in range(self.max_iterations):
            trials = [
                _CandidateWeights(k, *scale, weights[k] - steps[k])
                for k, scale in unconverged.items()
            ]
            totals = shards.total(partial(derivatives_fn, trials=trials, block=block))
            for trial, sums in zip(
                trials, totals.reshape(len(trials), -1), strict=True
            ):
                k, objective = trial.subset, sums[0] + penalty @ trial.weights**2 / 2
                if objective > best_objective[k] * (1 + _LOSS_TOLERANCE):
                    steps[k] /= 2
                    continue
                weights[k], best_objective[k] = trial.weights, objective
                steps[k] = _newton_step(shards, trial, sums[1:], block, penalty)
                if np.abs(steps[k]).max() < _STEP_TOLERANCE:
                    del unconverged[k]
            if not unconverged:
                break
        return weights - steps


class LogisticModel(Stage, Model):
    """Adds a linear model's ``logit`` and ``score`` columns, computed entirely in the JVM."""

    coefficients = param("coefficients", "the weight of each input")
    intercept = param("intercept", "the logit of a row of zeros")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients, intercept = map(
            self.getOrDefault, (self.coefficients, self.intercept)
        )
        logit = dot(dataset, FEATURES, coefficients) + intercept
        return dataset.withColumn("logit", logit).withColumn(
            "score", sigmoid(col("logit"))
        )


def _newton_step(
    shards: Shards,
    trial: _CandidateWeights,
    derivatives: np.ndarray,
    block: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    n = shards.width
    gradient, diagonal, hessian = np.split(derivatives, [n, 2 * n])

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        # If the block is the full Hessian, the product needs no pass over the data.
        if len(block) == n:
            return hessian.reshape(n, n) @ direction + penalty * direction
        product_fn = partial(_hessian_vector_product, trial=trial, direction=direction)
        return shards.total(product_fn) + penalty * direction

    precondition = _build_preconditioner(block, hessian, diagonal, penalty)
    penalized_gradient = gradient + penalty * trial.weights
    step = _solve_conjugate_gradient(apply_hessian, precondition, penalized_gradient)
    # Features that occur only in other subsets keep a weight of exactly 0.
    return np.where((diagonal == 0) & (penalized_gradient == 0), 0, step)


def _build_preconditioner(
    block: np.ndarray, hessian: np.ndarray, diagonal: np.ndarray, penalty: np.ndarray
) -> LinearMap:
    penalized_hessian = hessian.reshape(len(block), -1) + np.diag(penalty[block])
    inverse = np.linalg.pinv(penalized_hessian, hermitian=True)

    def solve(vector: np.ndarray) -> np.ndarray:
        solution = vector / np.maximum(diagonal + penalty, _LOSS_TOLERANCE)
        solution[block] = inverse @ vector[block]
        return solution

    return solve


def _solve_conjugate_gradient(
    matvec: LinearMap, precondition: LinearMap, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    error = initial_error = residual @ direction
    for _ in rhs:
        if error <= _CG_RELATIVE_TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = precondition(residual)
        error, previous_error = residual @ preconditioned_residual, error
        direction = preconditioned_residual + error / previous_error * direction
    return solution


def _column_sums_of_squares(shard: Shard) -> np.ndarray:
    return shard.features.column_sums(np.ones(len(shard.labels)), power=2)


def _bernoulli_variance(logit: np.ndarray) -> np.ndarray:
    return probability(logit) * probability(-logit)


def _hessian_vector_product(
    shard: Shard, trial: _CandidateWeights, direction: np.ndarray
) -> np.ndarray:
    x = trial.view(shard).features
    return x.column_sums(
        _bernoulli_variance(x.times(trial.weights)) * x.times(direction)
    )


def _dense_derivatives(
    shard: Shard, trials: Sequence[_CandidateWeights], block: np.ndarray
) -> np.ndarray:
    """Compute ``_derivatives`` for each trial when ``block`` covers all features.

    Each chunk of rows is densified once and reused across trials.
    """
    n, n_trials = len(block), len(trials)
    losses = np.zeros(n_trials)
    gradients = np.zeros((n_trials, n))
    hessians = np.zeros((n_trials, n, n))
    for start in range(0, len(shard.marks), _ROWS_PER_CHUNK):
        stop = start + _ROWS_PER_CHUNK
        chunk = np.ascontiguousarray(shard.features.dense(start, stop, block))
        for i, trial in enumerate(trials):
            rows, labels = trial.rows_and_labels(shard.marks[start:stop])
            x = chunk.take(rows, axis=0)
            scaled_cols = slice(len(trial.means))
            x[:, scaled_cols] = (x[:, scaled_cols] - trial.means) / trial.deviations
            logit = x @ trial.weights
            sqrt_odds = np.exp(-np.abs(logit) / 2)
            max_prob = 1 / (1 + sqrt_odds**2)
            losses[i] += cross_entropy(logit, labels)
            gradients[i] += (
                np.where(logit > 0, max_prob, max_prob * sqrt_odds**2) - labels
            ) @ x
            x *= (max_prob * sqrt_odds)[:, None]
            hessians[i] += x.T @ x
    diagonals = hessians.diagonal(axis1=1, axis2=2)
    return np.column_stack(
        [losses, gradients, diagonals, hessians.reshape(n_trials, -1)]
    ).ravel()


def _sparse_derivatives(
    shard: Shard, trials: Sequence[_CandidateWeights], block: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [_derivatives(trial.view(shard), trial.weights, block) for trial in trials]
    )


def _derivatives(shard: Shard, weights: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a shard's logistic loss, gradient, Hessian diagonal and Hessian block as one vector."""
    x, hessian = shard.features, 0.0
    logit = x.times(weights)
    variance = _bernoulli_variance(logit)
    for start in range(0, len(logit), _ROWS_PER_CHUNK):
        stop = start + _ROWS_PER_CHUNK
        weighted_chunk = x.dense(start, stop, block) * np.sqrt(
            variance[start:stop, None]
        )
        hessian += weighted_chunk.T @ weighted_chunk
    gradient = x.column_sums(probability(logit) - shard.labels)
    loss = cross_entropy(logit, shard.labels)
    return np.concatenate(
        [[loss], gradient, x.column_sums(variance, power=2), hessian.ravel()]
    )
