"""Tests for permutation feature importance."""

import pytest
from pyspark.sql.functions import col, lit, when

from holdfast.operators.cleaning import with_label
from holdfast.operators.importance import permutation_importance
from holdfast.operators.validation import filter_valid_rows
from holdfast.plans.scoring import published_model
from holdfast.runtime import create_small_df
from holdfast.sources.tables import read_table
from holdfast.spec import TELECOM
from tests.support import rows

FEATURES = ["used", "idle", "also_idle"]


def compute_importance(spark, labels):
    def score(input_df, only):
        should_score = lit(True) if only is None else only
        return input_df.withColumn("score", when(should_score, col("used")))

    data = [(10 * n, float(n), n % 2, 0, label) for n, label in enumerate(labels)]
    df = create_small_df(
        spark, data, "key int, used double, idle int, also_idle int, label int"
    )
    return rows(permutation_importance(df.repartition(3), score, FEATURES, "key"))


def test_permutation_rotates_values_by_half_the_row_count(spark, many_partitions):
    # The permuted scores are 2, 3, 4, 0 and 1, so only one of the three positives
    # still ranks above the negatives.
    assert compute_importance(spark, [0, 0, 1, 1, 1]) == [
        ("also_idle", 5, 1, 1, 2),
        ("idle", 5, 1, 1, 3),
        ("used", 5, 1, pytest.approx(1 / 3), 1),
    ]


@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_features_are_ranked_by_name_when_a_class_is_missing(spark, labels):
    ranked = enumerate(sorted(FEATURES), 1)
    assert compute_importance(spark, labels) == [
        (name, len(labels), None, None, rank) for rank, name in ranked
    ]


def test_swapping_encoded_inputs_matches_rescoring_permuted_rows(spark, small_data):
    model = published_model(spark, small_data, None)
    labelled_df = with_label(
        filter_valid_rows(read_table(spark, small_data, "subscribers"))
    )
    args = labelled_df, model.score, TELECOM.names(), TELECOM.row_key
    assert model.can_swap
    actual = rows(permutation_importance(*args, model.score_swaps))
    assert actual == rows(permutation_importance(*args))
