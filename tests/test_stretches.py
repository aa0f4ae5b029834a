"""Test that curves pack into few rows and AUCs stay exact across batch and partition boundaries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    get,
    isnotnull,
    lit,
    nullif,
    pmod,
    struct,
    when,
)

from holdfast.operators.ranking import AUC_METRICS, evaluate, ranking_metrics
from holdfast.operators.stretches import compute_curve_segments
from tests.support import rows


def make_scored_df(spark, score, group=None):
    row_id = col("id")
    label = when(
        row_id % 50 > 0, (pmod(F.hash(row_id), lit(60_000)) < row_id).cast("int")
    )
    columns = {
        "model": row_id % 3 if group is None else group,
        "score": score,
        "actual": label,
    }
    return spark.range(0, 60_000, 1, 6).withColumns({**columns, "predicted": lit(0)})


def test_distinct_scores_are_packed_into_few_segments(spark):
    segments_df = compute_curve_segments(
        make_scored_df(spark, col("id") / 60_000), ["model"]
    )
    ((n_rows, n_steps),) = rows(
        segments_df.agg(count("*"), F.sum(array_size("pos_steps")))
    )
    assert n_steps == 58_800
    assert n_rows < 200


@pytest.mark.parametrize("groups", ["none", "few", "many", "nested"])
def test_ties_across_batches_and_partitions_count_as_one_threshold(
    spark, many_partitions, groups
):
    row_id = col("id")
    edge_case_scores = array(
        *map(lit, [0.5, 0.5, 0.5, 0.0, -0.0, float("nan"), float("inf"), None])
    )
    score = when(
        row_id % 11 < 8, get(edge_case_scores, (row_id % 11).cast("int"))
    ).otherwise(F.round(row_id / 6e4, 3))
    nullable_key = nullif(row_id % 3, lit(0))
    group = {
        "few": nullable_key,
        "many": row_id % 1999,
        "nested": struct(nullable_key.alias("kind")),
    }.get(groups)
    scored_df = make_scored_df(spark, score, group)
    group_cols = [] if group is None else ["model"]

    def collect_by_group(metrics_df, *columns):
        return {
            tuple(row[: len(group_cols)]): row[len(group_cols) :]
            for row in metrics_df[*group_cols, *columns].collect()
        }

    actual = collect_by_group(
        ranking_metrics(scored_df, group_cols), "n_thresholds", *AUC_METRICS
    )
    non_null_df = scored_df.filter(isnotnull("actual") & isnotnull("score"))
    threshold_counts = collect_by_group(
        non_null_df.select(*group_cols, "score")
        .distinct()
        .groupBy(*group_cols)
        .count(),
        "count",
    )
    expected = collect_by_group(evaluate(non_null_df, group_cols), *AUC_METRICS)
    assert actual == {
        key: (*threshold_counts[key], roc, pytest.approx(pr, abs=1e-12))
        for key, (roc, pr) in expected.items()
    }


def test_auc_is_null_without_scored_rows(spark):
    null_scores_df = make_scored_df(spark, lit(None).cast("double"))
    assert rows(ranking_metrics(null_scores_df)) == [(None, None, 0, None, None)]
