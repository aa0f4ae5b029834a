"""Tests for running totals, ranks, quantiles and salted joins against brute force on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from holdfast.operators import joins
from holdfast.operators.ordering import exact_quantiles, rank_within, running_totals
from holdfast.operators.records import get_latest_records
from holdfast.runtime import create_small_df
from tests.support import assert_same_rows, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture
def points():
    rng = random.Random(1)
    return [
        (i, rng.choice(GROUPS), float(rng.randrange(40)), rng.randrange(4))
        for i in range(600)
    ]


@pytest.fixture
def frame(spark, points):
    return create_small_df(spark, points, "id bigint, g string, value double, n bigint")


def largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_running_totals_aggregate_tied_rows_together(frame, points):
    def sum_where(group, predicate):
        return sum(n for _, g, value, n in points if g == group and predicate(value))

    expected = [
        (
            i,
            sum_where(g, value.__gt__),
            sum_where(g, value.__ge__),
            sum_where(g, lambda _: True),
        )
        for i, g, value, _ in points
    ]
    totals_df = running_totals(frame, ["g"], ["value"], ["n"])
    assert rows(totals_df, "id", "n_before", "n_through", "n_total") == expected


def test_rank_within_supports_descending_order(frame, points):
    expected = []
    for group in set(GROUPS):
        members = sorted((-value, i) for i, g, value, _ in points if g == group)
        expected += [(i, rank, len(members)) for rank, (_, i) in enumerate(members, 1)]
    ranked_df = rank_within(frame, ["g"], [desc("value"), "id"])
    assert rows(ranked_df, "id", "rank", "group_size") == sorted(expected)


def test_rank_within_distributes_single_group_across_partitions(spark):
    tied_df = spark.range(8_000).withColumn("score", lit(0.5))
    ranked_df = rank_within(tied_df, [], ["score", "id"]).checkpoint()
    assert largest_partition_share(ranked_df) < 0.2
    assert ranked_df.filter("rank != id + 1").isEmpty()


def test_exact_quantiles_interpolate(frame, points):
    quantiles = {"lowest": 0.0, "q1": 0.25, "p95": 0.95, "highest": 1.0}
    expected = []
    for group in set(GROUPS):
        values = [value for _, g, value, _ in points if g == group]
        expected.append(
            (
                group,
                len(values),
                *np.quantile(values, list(quantiles.values())).tolist(),
            )
        )
    assert_same_rows(rows(exact_quantiles(frame, ["g"], "value", quantiles)), expected)


def test_rank_within_handles_empty_input(frame):
    assert rows(rank_within(frame.filter("id < 0"), ["g"], ["id"])) == []


def test_get_latest_records_preserves_nulls_in_latest_row(spark):
    data = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "alone"),
    ]
    df = create_small_df(spark, data, "key string, at int, line int, note string")
    assert rows(get_latest_records(df, ["key"], ["at", "line"])) == [
        ("a", 2, 2, None),
        (None, 1, 1, "alone"),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "g string, code int"
    )
    salted_df = joins.salted_join(
        frame, lookup_df, ["g"], joins.detect_hot_keys(frame, ["g"]), "id", how
    )
    assert rows(salted_df) == rows(frame.join(lookup_df, "g", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(9_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    lookup_df = spark.range(-1, 9_000).select(
        col("id").alias("key"), col("id").alias("code")
    )
    joined_df = joins.salted_join(
        facts_df, lookup_df, ["key"], joins.detect_hot_keys(facts_df, ["key"]), "id"
    )
    assert largest_partition_share(joined_df.checkpoint()) < 0.3


@pytest.mark.parametrize("limit", [1, 100])
def test_join_summary_broadcasts_only_within_row_limit(
    frame, points, monkeypatch, limit
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", limit)
    joined_df = joins.join_summary(frame, frame.groupBy("g").count(), ["g"])
    groups = [g for _, g, _, _ in points]
    assert rows(joined_df, "id", "count") == [
        (i, groups.count(g)) for i, g, _, _ in points
    ]
    assert ("Broadcast" in get_physical_plan(joined_df)) == (limit == 100)
