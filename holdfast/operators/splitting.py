"""Deterministic stratified splits, folds and mini-batches.

Rows are assigned by a seeded hash of their key, so results do not depend on input order or
partitioning. Keys must be unique for the sizes to be exact.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from holdfast.functions.numbers import exact_fraction
from holdfast.operators.dealing import ClassCounts, deal

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DEFAULT_SEED = 42
MIN_SHARD_ROWS = 1_000
MAX_SHARD_ROWS = 250_000


def seeded_hash(key: str, seed: int, salt: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash of the key, independent for each seed and salt."""
    return xxhash64(xxhash64(lit(seed), lit(salt)), key)


def stratified_split(
    df: DataFrame,
    key: str,
    test: float = 0.2,
    validation: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, stratified by the binary ``label``.

    ``test`` is a fraction of all rows and ``validation`` a fraction of the remainder; both sizes
    are rounded up. Set ``validation`` to 0 for a plain train/test split.
    """
    split = _split_column(df, col("label"), key, test, validation, seed)
    return df.withColumn("split", split)


def stratified_folds(
    df: DataFrame, key: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Sizes differ by at most one row, per binary ``label`` and overall."""
    if k < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {k}")

    def compute_fold_sizes(counts: ClassCounts) -> list[ClassCounts]:
        # The remainder of class 0 goes to the first folds, and that of class 1 to the last.
        return [
            {0: (counts[0] + k - 1 - fold) // k, 1: (counts[1] + fold) // k}
            for fold in range(k - 1)
        ]

    fold = deal(
        df, col("label"), seeded_hash(key, seed, "fold"), range(k), compute_fold_sizes
    )
    return df.withColumn("fold", fold)


def split_by_group(
    df: DataFrame,
    group: str,
    test: float = 0.2,
    validation: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that keeps all rows of a group, such as a customer, in one split.

    The fractions apply to groups rather than rows and are met exactly.
    """
    groups = df.select(group).distinct()
    return df.withColumn(
        "split", _split_column(groups, lit(0), group, test, validation, seed)
    )


def summarize_split_balance(df: DataFrame) -> DataFrame:
    """Return each split's size and class distribution, with weights balancing the training set."""
    counts = df.groupBy("split", "label").agg(count("*").alias("n"))

    def count_train_rows(label: int) -> Column:
        is_train_class = (col("split") == TRAIN) & (col("label") == label)
        return F.sum(when(is_train_class, col("n")).otherwise(0)).over(
            Window.partitionBy()
        )

    # Both windows are cheap: they only run over the six aggregated rows in counts.
    weight = when(col("label") == 0, 1.0).otherwise(
        try_divide(count_train_rows(0), count_train_rows(1))
    )
    split_rows = F.sum("n").over(Window.partitionBy("split"))
    return counts.withColumn("weight", weight).select(
        "split",
        "label",
        "n",
        split_rows.alias("split_rows"),
        (col("n") / split_rows).alias("share"),
        "weight",
    )


def choose_shard_count(
    n_rows: int, min_rows: int = MIN_SHARD_ROWS, max_rows: int = MAX_SHARD_ROWS
) -> int:
    """Choose a training shard count that gives roughly ``min_rows`` to ``max_rows`` rows per shard.

    More shards give more parallelism but fewer sequential steps per epoch; within the limits, both
    grow with the square root of the row count. The shard count is independent of the cluster, so
    the trained model is too.
    """
    balanced_count = 2 ** round(math.log2(max(n_rows / min_rows, 1)) / 2)
    return max(balanced_count, math.ceil(n_rows / max_rows))


def assign_shard(key: str, n_shards: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the zero-based shard index of each row."""
    return pmod(seeded_hash(key, seed, "shard"), lit(n_shards)).cast("int")


def assign_batches(
    df: DataFrame,
    key: str,
    epochs: Sequence[int],
    batch_size: int = 64,
    n_shards: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``epoch``, ``shard`` and ``batch_no``, replicating each row once per epoch.

    Epoch 0 is ordered by key, for validation; every other epoch is shuffled independently. The
    last batch of a shard may be smaller than ``batch_size``.
    """
    epoch = col("epoch")
    sort_key = when(epoch > 0, seeded_hash(key, seed, epoch))
    row_index = (
        row_number().over(Window.partitionBy("shard", "epoch").orderBy(sort_key, key))
        - 1
    )
    n_shards = n_shards or choose_shard_count(df.count())
    return (
        df.withColumn("shard", assign_shard(key, n_shards, seed))
        .repartitionById(n_shards, "shard")
        .withColumn("epoch", explode(lit(list(epochs))))
        .withColumn("batch_no", floor(row_index / batch_size))
    )


def _split_column(
    df: DataFrame, label: Column, key: str, test: float, validation: float, seed: int
) -> Column:
    split_fractions = [exact_fraction(test), exact_fraction(validation)]

    def compute_split_sizes(remaining: ClassCounts) -> list[ClassCounts]:
        allocations = []
        for fraction in split_fractions:
            allocations.append(_allocate_class_counts(remaining, fraction))
            remaining = {
                label: n - allocations[-1][label] for label, n in remaining.items()
            }
        return allocations

    return deal(
        df,
        label,
        seeded_hash(key, seed, "split"),
        [TEST, VALIDATION, TRAIN],
        compute_split_sizes,
    )


def _allocate_class_counts(counts: ClassCounts, fraction: Fraction) -> ClassCounts:
    n = counts[0] + counts[1]
    size = math.ceil(n * fraction)
    positives = math.floor(Fraction(size * counts[1], n) + Fraction(1, 2)) if n else 0
    return {0: size - positives, 1: positives}
