"""Tree aggregation of per-task vectors, summed in a fixed order for deterministic results."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PARTIAL_SUM_SCHEMA = "shard int, values binary"


def to_partial_sum_row(index: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize the vector of task or shard ``index`` as a ``PARTIAL_SUM_SCHEMA`` row."""
    payload = np.asarray(values, np.float64).tobytes()
    return pa.record_batch(
        {"shard": pa.array([index], pa.int32()), "values": [payload]}
    )


def add_up(sums: DataFrame, n_sums: int, fan_in: int = 32) -> np.ndarray:
    """Tree-reduce up to ``n_sums`` partial sums, combining at most ``fan_in`` per group."""
    while n_sums > fan_in:
        n_sums = math.ceil(n_sums / fan_in)
        grouped = sums.withColumn("branch", col("shard") % n_sums).groupBy("branch")
        sums = grouped.applyInArrow(_sum_group, PARTIAL_SUM_SCHEMA)
    return _sum_vectors(sums.toArrow())


def _sum_vectors(sums: pa.Table) -> np.ndarray:
    order = np.argsort(sums["shard"].to_numpy())
    return sum(np.frombuffer(sums["values"][row].as_buffer()) for row in order)


def _sum_group(key: tuple, sums: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [to_partial_sum_row(key[0].as_py(), _sum_vectors(sums))]
    )
