"""Tests for classifiers: early stopping, convergence, edge cases and model persistence."""

from dataclasses import replace

import numpy as np
import pytest

from holdfast.ml import layers
from holdfast.ml.baselines import LogisticClassifier, MajorityClassifier
from holdfast.ml.features import ArrayAssembler, CategoryEncoder
from holdfast.ml.model import ChurnModel, ModelStore
from holdfast.ml.progress import Progress
from holdfast.ml.trees import build_tree_classifiers
from holdfast.operators.validation import filter_valid_rows
from holdfast.plans.scoring import published_model
from holdfast.runtime import create_small_df
from holdfast.sources.tables import read_table
from tests.support import rows


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 3))
    return x, (x[:, 0] - x[:, 1] + rng.logistic(size=900) > 1).astype(int)


@pytest.fixture(scope="module")
def examples(spark, points):
    splits = ["train", "train", "train", "validation", "test"]
    data = [
        (i, x.tolist(), int(y), splits[i % 5])
        for i, (x, y) in enumerate(zip(*points, strict=True))
    ]
    return create_small_df(
        spark, data, "line_no bigint, features array<double>, label int, split string"
    )


def get_weights(model):
    return model.getOrDefault("tensors")


def test_early_stopping_triggers_after_patience_epochs_without_improvement():
    progress = Progress(np.zeros(1), np.zeros(1))
    finished = []
    for loss in (0.5, 0.4, 0.4, float("nan")):
        progress.record(np.array([loss]), 1.0, loss, min_delta=0)
        finished.append(progress.is_finished(max_epochs=100, patience=2))
    assert (finished, progress.best_epoch) == ([False, False, False, True], 2)


@pytest.mark.parametrize("width", [3, 45, 600])
def test_logistic_regression_converges_for_any_feature_count(spark, points, width):
    numeric_features, labels = points
    # Indicator columns for two categorical features, each with a few frequent categories
    # and many rare ones.
    categories = np.random.default_rng(width).zipf(1.2, (900, 2, 1)) % max(width - 3, 1)
    x = np.column_stack(
        [numeric_features, (categories == np.arange(width - 3)).any(axis=1)]
    )
    data = zip(range(900), x.tolist(), labels.tolist(), strict=True)
    train_df = create_small_df(
        spark, data, "line_no bigint, features array<double>, label int"
    )
    model = LogisticClassifier(c=0.5).fit(train_df)
    weights, intercept = map(model.getOrDefault, ("coefficients", "intercept"))
    residuals = layers.probability(x @ weights + intercept) - labels
    gradient = [*(residuals @ x + np.divide(weights, 0.5)), residuals.sum()]
    assert gradient == pytest.approx([0] * (width + 1), abs=1e-8)
    scores = [score for _, score in rows(model.transform(train_df), "line_no", "score")]
    assert scores == pytest.approx(residuals + labels)


def test_logistic_regression_fits_single_class_data(examples):
    negatives_df = examples.filter("label = 0")
    assert (
        LogisticClassifier()
        .fit(negatives_df)
        .transform(negatives_df)
        .filter("not score < 1e-6")
        .isEmpty()
    )


def test_majority_classifier_predicts_zero_on_tie(spark):
    for labels, majority in (([0, 1], 0.0), ([0, 1, 1], 1.0)):
        df = create_small_df(spark, [(label,) for label in labels], "label int")
        assert MajorityClassifier().fit(df).transform(df).first().score == majority


def test_model_store_round_trip_preserves_scores_and_old_versions(
    spark, small_data, tmp_path
):
    customers_df = filter_valid_rows(read_table(spark, small_data, "subscribers"))
    source_model = published_model(spark, small_data)
    store = ModelStore(spark, str(tmp_path))
    store.publish(store.load(store.publish(source_model)))
    assert store.versions() == [1, 2]
    assert store.load().classifier.width == 30
    reordered_df = customers_df.select(*reversed(customers_df.drop("churn").columns))
    expected = rows(source_model.score(customers_df), "line_no", "score")
    assert rows(store.load().score(reordered_df), "line_no", "score") == expected


def test_model_store_round_trips_mllib_stages(spark, examples, tmp_path):
    passthrough_assembler = ArrayAssembler(inputCols=["features"], outputCol="features")
    tree_model = ChurnModel(
        passthrough_assembler, build_tree_classifiers()["decision_tree"].fit(examples)
    )
    store = ModelStore(spark, str(tmp_path))
    assert rows(store.load(store.publish(tree_model)).score(examples)) == rows(
        tree_model.score(examples)
    )
