"""Test that splits, folds and batches have exact sizes and are independent of partitioning."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, desc, lit

from holdfast.operators import splitting
from tests.support import get_physical_plan, rows


def make_labelled_df(spark, n, n_positive):
    return spark.range(n).withColumn("label", (col("id") < n_positive).cast("int"))


def sizes(df, *columns):
    return {row[:-1]: row[-1] for row in rows(df.groupBy(*columns).count())}


@pytest.mark.parametrize(
    ("validation", "expected"),
    [(0.15, (4788, 846, 1409)), (0.2, (4507, 1127, 1409)), (0, (5634, 0, 1409))],
)
def test_split_sizes_are_exact(spark, validation, expected):
    split_df = splitting.stratified_split(
        make_labelled_df(spark, 7043, 1869), "id", validation=validation
    )
    counts = Counter(sizes(split_df, "split", "label"))
    assert (
        tuple(counts[s, 0] + counts[s, 1] for s in ("train", "validation", "test"))
        == expected
    )
    assert counts["test", 1] == 374


@pytest.mark.parametrize(
    ("n", "n_positive", "expected"),
    [
        (0, 0, {}),
        (1, 1, {("test", 1): 1}),
        (2, 1, {("test", 1): 1, ("validation", 0): 1}),
        (10, 0, {("test", 0): 2, ("validation", 0): 2, ("train", 0): 6}),
        (15, 15, {("test", 1): 3, ("validation", 1): 2, ("train", 1): 10}),
    ],
)
def test_split_handles_tiny_and_single_class_tables(spark, n, n_positive, expected):
    split_df = splitting.stratified_split(make_labelled_df(spark, n, n_positive), "id")
    assert sizes(split_df, "split", "label") == expected


def test_split_sizes_are_exact_with_multi_pass_search(spark):
    split_df = splitting.stratified_split(
        make_labelled_df(spark, 4_000_000, 1_000_000), "id"
    )
    assert sizes(split_df.filter("label = 0"), "split") == {
        ("test",): 600_000,
        ("validation",): 360_000,
        ("train",): 2_040_000,
    }


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_labelled_df(spark, 3000, 800)
    split_rows = rows(splitting.stratified_split(df, "id"))
    assert (
        rows(splitting.stratified_split(df.repartition(5).orderBy(desc("id")), "id"))
        == split_rows
    )
    assert rows(splitting.stratified_split(df, "id", seed=7)) != split_rows
    test_ids = [i for i, _, name in split_rows if name == "test"]
    assert sum(test_ids) / len(test_ids) == pytest.approx(1500, abs=100)


def test_split_assignment_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        splitting.stratified_split(make_labelled_df(spark, 100, 30), "id")
    )


def test_non_binary_labels_are_rejected(spark):
    with pytest.raises(ValueError, match="only 0 and 1"):
        splitting.stratified_split(spark.range(5).withColumn("label", col("id")), "id")


@pytest.mark.parametrize(
    ("n", "n_positive"), [(3, 1), (8, 4), (1003, 274), (1001, 499)]
)
def test_folds_differ_by_at_most_one_row(spark, n, n_positive):
    folds_df = splitting.stratified_folds(make_labelled_df(spark, n, n_positive), "id")
    counts = Counter(sizes(folds_df, "label", "fold"))
    assert counts.total() == n
    for labels in ([0], [1], [0, 1]):
        fold_sizes = [sum(counts[label, fold] for label in labels) for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_each_group_is_assigned_to_one_split(spark):
    weekly_df = spark.range(5000).withColumn(
        "customer", concat(lit("c"), col("id") % 500)
    )
    customers_df = (
        splitting.split_by_group(weekly_df, "customer")
        .select("customer", "split")
        .distinct()
    )
    assert sizes(customers_df, "split") == {
        ("train",): 340,
        ("validation",): 60,
        ("test",): 100,
    }


def test_class_weight_is_null_without_churners_in_training_split(spark):
    balance_df = splitting.summarize_split_balance(
        splitting.stratified_split(make_labelled_df(spark, 2, 1), "id")
    )
    assert rows(balance_df, "label", "weight") == [(0, 1.0), (1, None)]


def test_batches_are_full_reshuffled_per_epoch_and_deterministic(spark):
    df = spark.range(5000)
    assignments = rows(
        splitting.assign_batches(df, "id", range(3)), "epoch", "shard", "id", "batch_no"
    )
    batch_numbers = defaultdict(list)
    for epoch, shard, _, batch_no in assignments:
        batch_numbers[epoch, shard].append(batch_no)

    assert len(assignments) == 15_000
    assert {shard for _, shard in batch_numbers} == {0, 1}
    for shard_batch_numbers in batch_numbers.values():
        assert sorted(shard_batch_numbers) == [
            i // 64 for i in range(len(shard_batch_numbers))
        ]
    assert batch_numbers[0, 0] == sorted(batch_numbers[0, 0])
    assert batch_numbers[0, 0] != batch_numbers[1, 0] != batch_numbers[2, 0]
    reassigned_df = splitting.assign_batches(df.repartition(3), "id", range(3))
    assert rows(reassigned_df, "epoch", "shard", "id", "batch_no") == assignments


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**7, 10**12])
def test_shard_size_does_not_exceed_row_limit(n_rows):
    assert (
        math.ceil(n_rows / splitting.choose_shard_count(n_rows))
        <= splitting.MAX_SHARD_ROWS
    )
