"""Tests for model metrics against hand-computed values and a pairwise brute-force reference."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from holdfast.operators import classification, ranking
from holdfast.runtime import create_small_df
from tests.support import assert_same_rows, records, rows

TIED_SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]


def make_scored_df(spark, **pairs_by_model):
    data = [
        (name, score, actual, int((score or 0) >= 0.5))
        for name, pairs in pairs_by_model.items()
        for score, actual in pairs
    ]
    return create_small_df(
        spark, data, "model string, score double, actual int, predicted int"
    )


def brute_force_auc(pairs):
    positives = [score for score, actual in pairs if actual]
    negatives = [score for score, actual in pairs if not actual]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    precisions = [
        sum(other >= p for other in positives) / sum(other >= p for other, _ in pairs)
        for p in positives
    ]
    return concordant_pairs / len(positives) / len(negatives), sum(precisions) / len(
        positives
    )


def random_score_label_pairs(seed, score_of):
    rng = random.Random(seed)
    probabilities = [rng.random() for _ in range(500)]
    return [(score_of(p), int(rng.random() < p)) for p in probabilities]


def test_rates_and_costs_for_known_confusion_matrix(spark):
    data = (
        [(0, 0)] * 936 + [(0, 1)] * 99 + [(1, 0)] * 185 + [(1, 1)] * 189 + [(None, 1)]
    )
    counts_df = classification.confusion_counts(
        create_small_df(spark, data, "actual int, predicted int")
    )
    (result,) = rows(classification.with_costs(classification.with_rates(counts_df)))
    expected = (
        936,
        99,
        185,
        189,
        0.798439,
        0.65625,
        0.505348,
        0.570997,
        97_450,
        187_000,
        0.478877,
    )
    assert result == pytest.approx(expected, abs=1e-6)


def test_tied_scores_get_half_credit_and_share_a_threshold(spark):
    (aucs,) = rows(
        ranking.ranking_metrics(make_scored_df(spark, m=TIED_SCORES)),
        "roc_auc",
        "pr_auc",
    )
    assert aucs == pytest.approx((0.833333, 0.805556), abs=1e-6)


def test_auc_matches_brute_force_and_mllib(spark, many_partitions):
    pairs_by_model = {
        "fine": random_score_label_pairs(1, float),
        "coarse": random_score_label_pairs(2, lambda r: round(r, 1)),
    }
    df = make_scored_df(spark, **pairs_by_model)
    result = rows(ranking.evaluate(df, ["model"]), "model", "roc_auc", "pr_auc")
    assert_same_rows(
        result,
        [(name, *brute_force_auc(pairs)) for name, pairs in pairs_by_model.items()],
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="actual", numBins=0
    )
    assert result[0][1] == pytest.approx(
        evaluator.evaluate(df.filter("model = 'coarse'"))
    )


def test_degenerate_inputs_yield_zero_or_null_metrics(spark):
    df = make_scored_df(
        spark,
        all_stay=[(0.2, 0), (0.3, 0)],
        all_leave=[(0.2, 1), (0.7, 1)],
        no_scores=[(None, 0), (None, 1)],
        unknown=[(0.5, None)],
    )
    assert rows(
        ranking.evaluate(df, ["model"]), "model", "precision", "roc_auc", "pr_auc"
    ) == [
        ("all_leave", 1.0, None, 1.0),
        ("all_stay", 0.0, None, 0.0),
        ("no_scores", 0.0, None, None),
    ]


def test_threshold_sweep_flags_scores_equal_to_threshold(spark):
    df = make_scored_df(spark, m=[(percent / 100, 1) for percent in range(101)])
    true_positives = rows(classification.sweep_thresholds(df), "step", "tp")
    assert true_positives == [(step, 101 - step) for step in range(1, 100)]


def test_best_thresholds_break_ties_toward_higher_score(spark):
    best_df = ranking.find_best_thresholds(
        make_scored_df(spark, m=[(0.9, 1), (0.6, 0), (0.4, 1)]),
        min_recall=1,
        prices=classification.MisclassificationCosts(1, 1),
    )
    assert rows(best_df, "goal", "threshold", "cost") == [
        ("cost", 0.9, 1),
        ("recall", 0.4, 1),
    ]


def test_target_check_passes_at_boundary_and_fails_on_null_metric(spark):
    metrics_df = create_small_df(
        spark, [(7 / 10, None)], "recall double, roc_auc double"
    )
    checks_df = classification.check_targets(
        metrics_df, targets={"slo": {"recall": 0.7, "roc_auc": 0.5}}
    )
    expected = [("recall", True, False), ("roc_auc", False, False)]
    assert rows(checks_df, "metric", "passed", "set_passed") == expected


def test_weighted_log_loss_is_normalized_by_row_count(spark):
    data = [(1, -800.0, 0.0), (0, 800.0, 1.0), (0, -800.0, None), (0, None, None)]
    df = create_small_df(spark, data, "actual int, logit double, score double")
    assert records(classification.losses(df)) == [
        {
            "n_logits": 3,
            "log_loss": 1600 / 3,
            "pos_weight": 2.0,
            "weighted_log_loss": 800.0,
            "n_scores": 2,
            "mse": 1.0,
        }
    ]


@pytest.mark.parametrize(
    "score_of",
    [float, lambda r: float(round(r)), lambda r: 0.5 + r * 1e-9, lambda r: r**40],
    ids=["spread", "only 0 and 1", "crowded", "tiny"],
)
def test_estimated_auc_is_within_error_bounds(spark, score_of):
    pairs = random_score_label_pairs(3, score_of)
    ((roc, pr),) = rows(
        ranking.estimate_ranking_metrics(make_scored_df(spark, m=pairs)),
        *ranking.AUC_METRICS,
    )
    exact_roc, exact_pr = brute_force_auc(pairs)
    assert abs(roc - exact_roc) <= 0.005
    assert abs(pr - exact_pr) <= 0.01
