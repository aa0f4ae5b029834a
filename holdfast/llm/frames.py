"""DataFrame helpers shared by the corpus operators."""

import math
import pickle
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import mul

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from holdfast.llm.words import SMALL_SLICE_BYTES, slice_bounds
from holdfast.operators.joins import detect_hot_keys, salted_join

_MERGE_FAN_IN = 32


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key(*content_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a hash of ``content_cols``.

    The hash distinguishes rows with null or duplicate ids. Keys sort by id, nulls last.
    """
    return F.struct(
        isnull("doc_id").alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols, *map(isnull, content_cols)).alias("content"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to the ``text`` column in batches of about 1 MB."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_bounds(texts, SMALL_SLICE_BYTES)
        return pa.concat_arrays([func(texts[bounds]) for bounds in slices])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        F.col("text").cast("string")
    )


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def look_up(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join with salting on hot keys. ``fact_df`` is read three times, so materialize it first."""
    return salted_join(
        fact_df, lookup_df, on, detect_hot_keys(fact_df, on), spread_by, how
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. ``order_by`` must not have ties.

    Each group is salted across all shuffle partitions, and the partial results are then combined
    in a tree reduction.
    """

    def take_top_n(df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*by, *salt_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)

    n_buckets = _MERGE_FAN_IN * get_shuffle_partitions(df)
    row_hash = xxhash64(*df.columns)
    while (n_buckets := n_buckets // _MERGE_FAN_IN) > 1:
        df = take_top_n(df, pmod(row_hash, lit(n_buckets)))
    return take_top_n(df)


def exact_quotient(
    numerators: Sequence[Column], denominators: Sequence[Column]
) -> Column:
    """Integer-divide one product of integers by another. Each may have up to 38 digits."""
    decimals = (
        [col.cast("decimal(38, 0)") for col in cols]
        for cols in (numerators, denominators)
    )
    return call_function("div", *(reduce(mul, factors) for factors in decimals))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def num_partitions_for(total: int, max_per_partition: int) -> int:
    """Return the partition count (at least 1) for ``total`` at ``max_per_partition`` each."""
    return max(math.ceil(total / max_per_partition), 1)
