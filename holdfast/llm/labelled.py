"""Bounded sampling of labelled documents, and feature storage for iterative training."""

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from holdfast.llm.frames import num_partitions_for
from holdfast.llm.words import SMALL_SLICE_BYTES, rebatch_by_text_size
from holdfast.ml.sums import PARTIAL_SUM_SCHEMA, add_up, to_partial_sum_row
from holdfast.runtime import checkpoint

Block = TypeVar("Block", bound=tuple)

_ROWS_PER_TASK = 1024
_CALIBRATION_FOLDS = 5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, with ``doc_id``, full ``text`` and ``label``.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the lowest label
    and the first text in byte order.
    """
    sampled_labels = (
        labels.filter(col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(column).cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return repartition_sample(sample, max_rows)


def repartition_sample(sample: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a sample of about ``n_rows`` rows by text hash, independently of row order."""
    return sample.repartitionById(
        num_partitions_for(n_rows, _ROWS_PER_TASK), F.hash("text")
    )


def is_calibration_row() -> Column:
    """Flag the 20% of a sample that is held out from training to calibrate the model's margins."""
    return pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0


class FeatureBlocks(Generic[Block]):
    """Checkpointed feature arrays, computed once by ``featurize`` for each megabyte of text.

    Each pass is a single Spark job whose tasks load one block at a time. Only model-sized vectors
    are transferred, and their sum does not depend on how the rows are partitioned.
    """

    def __init__(
        self,
        sample: DataFrame,
        kind: type[Block],
        featurize: Callable[[pa.RecordBatch], Block],
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, SMALL_SLICE_BYTES):
                payload = pickle.dumps(tuple(featurize(batch)))
                yield pa.record_batch({"block": [zstandard.compress(payload, 1)]})

        self._kind = kind
        self._blocks = checkpoint(sample.mapInArrow(serialize_blocks, "block binary"))
        self._n_tasks = self._blocks.rdd.getNumPartitions()

    def total(self, block_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum the vectors that ``block_fn`` returns for each block. Requires at least one block."""
        block_type = self._kind

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id, partial_sum = None, 0.0
            for row in (row for batch in batches for row in batch.to_struct_array()):
                block = block_type(
                    *pickle.loads(zstandard.decompress(row["block"].as_buffer()))
                )
                partition_id = row["task"].as_py()
                partial_sum = partial_sum + block_fn(block)
            if partition_id is not None:
                yield to_partial_sum_row(partition_id, partial_sum)

        blocks_df = self._blocks.withColumn("task", spark_partition_id())
        return add_up(
            blocks_df.mapInArrow(sum_partition, PARTIAL_SUM_SCHEMA), self._n_tasks
        )
