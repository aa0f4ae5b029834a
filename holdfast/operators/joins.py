"""Skew-resistant joins for tables in which a few hot keys account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_SALT = "_salt"
_SMALLEST_HOT_SHARE = 1e-4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_BROADCAST_ROWS = 100_000
_BROADCAST_BYTES = 32 << 20


def detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a condition matching ``key`` values that fill about half a shuffle partition or more.

    Hot keys are detected from a fixed-size sample, and number at most about twice the partition
    count. Misclassifying a key affects partition balance but never changes the result of a join.
    """
    n_rows = rows.count()
    hot_share = max(0.5 / _get_shuffle_partitions(rows), _SMALLEST_HOT_SHARE)
    fraction = _SAMPLED_ROWS_PER_HOT_KEY / max(
        hot_share * n_rows, _SAMPLED_ROWS_PER_HOT_KEY
    )
    key_hash = xxhash64(*key)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    return key_hash.isin([row["key"] for row in hot_keys.collect()])


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting hot keys to spread them across all shuffle partitions.

    Only lookup rows matching ``is_hot`` are replicated. ``spread_by`` is hashed to derive the salt,
    so it should vary within a key. ``how`` may be any join type that drops unmatched lookup rows.
    """
    n_salts = _get_shuffle_partitions(facts)
    salt = (
        when(is_hot, pmod(xxhash64(spread_by), lit(n_salts))).otherwise(0).cast("int")
    )
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted_lookup = lookup.withColumn(_SALT, all_salts)
    return (
        facts.withColumn(_SALT, salt).join(salted_lookup, [*on, _SALT], how).drop(_SALT)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame | None:
    """Return the table with a broadcast hint, or None if it exceeds the row or byte limit."""
    head = table.limit(_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _BROADCAST_ROWS or head.nbytes > _BROADCAST_BYTES:
        return None
    return broadcast(table.sparkSession.createDataFrame(head, table.schema))


def join_summary(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's ``summary`` row, using null-safe equality on ``by``.

    The summary is evaluated first to check its size, so checkpoint it if it is expensive. A small
    summary is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled, with hot
    keys salted.
    """
    if (broadcast_summary := broadcast_if_small(summary)) is not None:
        renamed_summary = broadcast_summary.withColumnsRenamed(
            {name: f"_{name}" for name in by}
        )
        join_condition = [equal_null(name, f"_{name}") for name in by]
        return rows.join(renamed_summary, join_condition).drop(
            *[f"_{name}" for name in by]
        )
    # A struct join key is null-safe, since null fields compare as equal.
    facts = rows.withColumns({"_group": struct(*by), "_row": xxhash64("*")})
    lookup = summary.withColumn("_group", struct(*by)).drop(*by)
    is_hot = detect_hot_keys(facts, ["_group"])
    return salted_join(facts, lookup, ["_group"], is_hot, "_row", "inner").drop(
        "_group", "_row"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, a single-column DataFrame of distinct join key values.

    The key column must have the same name in both. A small key set is broadcast. Otherwise only
    the hot keys are broadcast, so their rows avoid the shuffle, and the remaining rows use a
    regular join. Both inputs may be read more than once.
    """
    (key_col,) = keys.columns
    excluded_key_col = f"_unwanted_{key_col}"

    def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(
            keys.toDF(excluded_key_col), col(key_col) == col(excluded_key_col), "anti"
        )

    if (broadcast_keys := broadcast_if_small(keys)) is not None:
        return anti_join(rows, broadcast_keys)
    is_hot = detect_hot_keys(rows, [key_col])
    unmatched_hot_rows = anti_join(rows.filter(is_hot), broadcast(keys.filter(is_hot)))
    return anti_join(rows.filter(~is_hot), keys).union(unmatched_hot_rows)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
