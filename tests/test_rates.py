"""Tests for target encoding, which keeps tree input width independent of category cardinality."""

import pytest
from holdfast.ml import features
from holdfast.ml.rates import RateEncoder
from holdfast.ml.trees import build_tree_classifiers
from holdfast.runtime import create_small_df
from tests.support import rows

SCHEMA = "line_no bigint, plan string, town string, label int"
PLANS = ["basic", "Basic", "", None, "é", "basic", "shared"]
TRAINING_ROWS = [
    (
        n,
        PLANS[n % 7],
        "shared" if n % 4 else f"town {n}",
        None if n == 5 else int(n % 3 == 0),
    )
    for n in range(60)
]


def make_encoder(**values):
    return RateEncoder(inputCols=["plan", "town"], outputCol="rates", **values)


def compute_expected_rates(row, fit_rows, smoothing):
    prior = sum(label == 1 for *_, label in TRAINING_ROWS) / len(TRAINING_ROWS)
    for col_index in 1, 2:
        category_rows = (
            []
            if row[col_index] is None
            else [x for x in fit_rows if x[col_index] == row[col_index]]
        )
        n_positive = sum(label == 1 for *_, label in category_rows)
        yield (n_positive + smoothing * prior) / (len(category_rows) + smoothing)


@pytest.mark.parametrize("listed", [500, 0], ids=["listed", "joined"])
def test_full_and_out_of_fold_rates_match_brute_force(spark, monkeypatch, listed):
    monkeypatch.setattr(features, "_LISTED_CATEGORIES", listed)
    train_df = create_small_df(spark, TRAINING_ROWS, SCHEMA)
    model = make_encoder(folds=3, smoothing=2.0).fit(train_df)

    scoring_rows = [*TRAINING_ROWS, (60, "unseen", None, 1)]
    actual_rates = dict(
        rows(
            model.transform(create_small_df(spark, scoring_rows, SCHEMA)),
            "line_no",
            "rates",
        )
    )
    for row in scoring_rows:
        assert list(actual_rates[row[0]]) == pytest.approx(
            list(compute_expected_rates(row, TRAINING_ROWS, 2))
        )

    folds = dict(rows(train_df.withColumn("fold", model.fold()), "line_no", "fold"))
    assert set(folds.values()) == {0, 1, 2}
    actual_rates = dict(rows(model.out_of_fold(train_df), "line_no", "rates"))
    for row in TRAINING_ROWS:
        out_of_fold_rows = [
            other for other in TRAINING_ROWS if folds[other[0]] != folds[row[0]]
        ]
        assert list(actual_rates[row[0]]) == pytest.approx(
            list(compute_expected_rates(row, out_of_fold_rows, 2))
        )


def test_rate_encoder_rejects_empty_input_and_invalid_params(spark):
    with pytest.raises(ValueError, match="no rows"):
        make_encoder().fit(create_small_df(spark, [], SCHEMA))
    for params in {"folds": 1}, {"smoothing": 0.0}:
        with pytest.raises(ValueError, match="two folds"):
            make_encoder(**params).fit(create_small_df(spark, TRAINING_ROWS, SCHEMA))


def test_tree_classifiers_reject_sparse_features(spark):
    schema = (
        "label int, features struct<size int, indices array<int>, values array<double>>"
    )
    with pytest.raises(ValueError, match="as rates"):
        build_tree_classifiers()["decision_tree"].fit(
            create_small_df(spark, [], schema)
        )
