import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from holdfast.llm.calibration import sigmoid
from holdfast.llm.sparse_logistic import SparseRows, fit_logistic


def make_sparse_examples(n_rows, width):
    """Generate sparse features and labels that depend on the first three columns. The last two are constant."""
    rng = np.random.default_rng(0)
    matrix = rng.exponential(size=(n_rows, width)) * (rng.random((n_rows, width)) < 0.3)
    matrix[:, -2:] = [0, 0.1]
    return matrix, 1.0 * (rng.random(n_rows) < sigmoid(matrix[:, :3] @ [3, -4, 2]))


def fit(matrix, labels, penalty):
    partitions = [
        SparseRows(
            part_labels,
            np.count_nonzero(part, axis=1),
            np.nonzero(part)[1],
            part[part != 0],
        )
        for part, part_labels in zip(
            np.array_split(matrix, 3), np.array_split(labels, 3), strict=True
        )
    ]
    return fit_logistic(
        lambda map_fn: sum(map(map_fn, partitions)), matrix.shape[1], penalty
    )


def test_fit_matches_mllib(spark):
    matrix, labels = make_sparse_examples(500, 12)
    rows = zip(labels.tolist(), map(Vectors.dense, matrix), strict=True)
    train_df = spark.createDataFrame(list(rows), ["label", "features"]).coalesce(1)
    expected = LogisticRegression(regParam=0.02, elasticNetParam=0.5, tol=1e-9).fit(
        train_df
    )
    weights, bias = fit(matrix, labels, 0.02)
    assert weights == pytest.approx(expected.coefficients.toArray(), abs=0.01)
    assert bias == pytest.approx(expected.intercept, abs=0.01)


def test_fit_converges_beyond_initial_working_set():
    matrix, labels = make_sparse_examples(600, 3000)
    weights, bias = fit(matrix, labels, 0.01)
    assert np.count_nonzero(weights) > 256 and not weights[-2:].any()

    residuals = sigmoid(matrix @ weights + bias) - labels
    non_constant = matrix[:, :-2]
    stds = matrix[:, :-2].std(axis=0)
    scaled_weights = weights[:-2] * stds
    gradient = (
        residuals @ (non_constant - non_constant.mean(axis=0)) / stds / 600
        + 0.005 * scaled_weights
    )
    assert residuals.mean() == pytest.approx(0, abs=3e-4)
    assert np.abs(gradient[scaled_weights == 0]).max() < 0.005 + 3e-4
    assert gradient[scaled_weights != 0] == pytest.approx(
        -0.005 * np.sign(scaled_weights[scaled_weights != 0]), abs=3e-4
    )


def test_single_class_labels_fit_bias_only():
    weights, bias = fit(make_sparse_examples(9, 12)[0], np.ones(9), 0.02)
    assert not weights.any() and bias == pytest.approx(np.log(10))
