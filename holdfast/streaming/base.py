"""Base class for streams that incrementally maintain tables.

Input rows can arrive days or months late and must still be counted exactly once, so they must not
be dropped by an event-time watermark. Each micro-batch writes only its delta, under its batch id,
and readers merge the deltas with a ``groupBy``. Source offsets and deduplication state are stored
only in the Spark checkpoint.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from holdfast.runtime import checkpoint
from holdfast.session import with_task_size_limits
from holdfast.sources import files
from holdfast.sources.sinks import BatchSink

_ROWS_PER_TASK = 250_000


class TableStream(ABC):
    """A stream that stores its tables and checkpoint under ``output_dir``.

    Attributes:
        identity: The deduplication key columns. Leave empty to skip deduplication.
    """

    identity: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._sinks: list[BatchSink] = []

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter and project the input before any shuffle."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write the delta for one micro-batch of new rows produced by ``narrow``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def start(
        self, stream: DataFrame, remember: str | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        ``remember`` is passed to ``deduplicate_stream`` and must be the same across runs.
        ``trigger`` is passed to Spark unchanged.

        Raises:
            FileNotFoundError: If output exists but its checkpoint is missing. Batch ids would
                restart at 0, so new rows would be treated as replays and dropped.
        """
        checkpoint_dir = files.join(self._output_dir, "checkpoint")
        if not files.exists(self._spark, checkpoint_dir) and any(
            s.is_started() for s in self._sinks
        ):
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone; follow the stream anew into another folder"
            )
        rows = self.narrow(stream)
        new_rows = (
            deduplicate_stream(rows, self.identity, remember) if self.identity else rows
        )
        return (
            new_rows.writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream: DataFrame, remember: str | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream, remember, availableNow=True).awaitTermination()
        return self.read()

    def _stored(self, batch: DataFrame) -> DataFrame:
        """Checkpoint a batch for reuse, and repartition it if it is large.

        A stream keeps its initial partition count regardless of batch size, so a large batch is
        also moved to a session from ``with_task_size_limits``.
        """
        batch = checkpoint(batch)
        n_tasks = math.ceil(batch.count() / _ROWS_PER_TASK)
        if n_tasks <= 1:
            return batch
        if n_tasks > batch.rdd.getNumPartitions():
            batch = checkpoint(batch.repartition(n_tasks, *self.identity))
        session = with_task_size_limits(self._spark, n_tasks)
        view = f"batch_{uuid.uuid4().hex}"
        batch.createGlobalTempView(view)
        try:
            return session.table(
                f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            session.catalog.dropGlobalTempView(view)

    def _sink(self, name: str) -> BatchSink:
        self._sinks.append(BatchSink(self._spark, files.join(self._output_dir, name)))
        return self._sinks[-1]


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], remember: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_columns``.

    Keys stay in Spark's state store indefinitely unless ``remember`` sets a retention period, such
    as ``90 days``, measured from when a key was first read. This bounds the state without dropping
    late rows, but a duplicate that arrives after its key has expired is treated as new.
    """
    keys = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))], [*keys, "_row"]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    # Deduplicate map-side first: on a stream, Spark would shuffle all duplicates of a row to one
    # task before dropping any.
    prededuped = stream.mapInArrow(deduplicate_batches, stream.schema)
    if remember is None:
        return prededuped.dropDuplicates(keys)
    timestamped = prededuped.withColumn("_read_at", current_timestamp())
    deduped = timestamped.withWatermark(
        "_read_at", remember
    ).dropDuplicatesWithinWatermark(keys)
    return deduped.drop("_read_at")
