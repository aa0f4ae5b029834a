"""Parquet sinks that are safe to retry after a failed or repeated job.

All sinks write plain Parquet and never overwrite or delete files. Each directory supports only
one writer at a time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.runtime import run_concurrently
from holdfast.sources import files

_BATCH_ID_COLUMN = "batch_id"
_SNAPSHOT_PREFIX = "snapshot="
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_if_absent(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> bool:
    """Write ``rows`` atomically unless ``path`` exists. Return whether they were written."""
    if files.exists(rows.sparkSession, path):
        return False
    staging_path = files.new_staging_path(path)
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    files.publish(rows.sparkSession, staging_path, path)
    return True


def append_new_keys(rows: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Deduplicate on ``key_cols`` and append only new keys, so that reruns are idempotent."""
    spark, new_df = rows.sparkSession, rows.dropDuplicates(list(key_cols))
    if files.exists(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path).select(*key_cols)
        join_condition = [
            new_df[name].eqNullSafe(existing_df[name]) for name in key_cols
        ]
        new_df = new_df.join(existing_df, join_condition, "anti")
    new_df.write.parquet(path, mode="append")


class BatchSink:
    """An idempotent streaming sink that writes one ``batch_id=<n>`` partition per micro-batch.

    After a restart, Spark replays the last batch with the same ID and rows. The write is skipped
    if that partition already exists.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, which must not be older than the latest stored batch."""
        if files.exists(self._spark, self._folder(batch_id + 1)):
            raise FileExistsError(
                f"{self._path} is past batch {batch_id}, so the checkpoint is not its latest"
            )
        if not write_if_absent(rows, self._folder(batch_id)):
            # Force evaluation: the state store is only updated when the batch is computed.
            rows.write.format("noop").mode("append").save()

    def is_started(self) -> bool:
        """Return whether any batch has been written."""
        return bool(self._batch_ids())

    def read(
        self, batch_ids: range | None = None, spark: SparkSession | None = None
    ) -> DataFrame:
        """Read all batches, or only ``batch_ids``. ``spark`` defaults to the sink's session.

        Consumers aggregate across batches, so a gap in the stored batch IDs raises an error.
        """
        if not (stored_ids := self._batch_ids()):
            raise FileNotFoundError(f"No batch has been written to {self._path}")
        if missing_ids := set(range(min(stored_ids), max(stored_ids))) - stored_ids:
            raise FileNotFoundError(f"{self._path} has lost batch {min(missing_ids)}")
        df = (spark or self._spark).read.parquet(self._path)
        if batch_ids is not None:
            df = df.filter(
                col(_BATCH_ID_COLUMN).between(batch_ids.start, batch_ids.stop - 1)
            )
        return df.drop(_BATCH_ID_COLUMN)

    def _batch_ids(self) -> set[int]:
        return set(_list_partition_ids(self._spark, self._path, f"{_BATCH_ID_COLUMN}="))

    def _folder(self, batch_id: int) -> str:
        return files.join(self._path, f"{_BATCH_ID_COLUMN}={batch_id}")


class SnapshotStore:
    """Versioned snapshots of tables that are updated together, stored in ``snapshot=<n>/<table>``.

    A snapshot is committed once all of its tables have a ``_SUCCESS`` marker. A failed job
    therefore leaves the previous snapshot current, and a table can be rewritten from its own data.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_names: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._tables = table_names

    def current(self) -> str | None:
        """Return the path of the latest committed snapshot, if any. Older ones are never read."""
        for version in reversed(self._numbers()):
            snapshot_dir = self._folder(version)
            markers = [
                files.join(snapshot_dir, table, "_SUCCESS") for table in self._tables
            ]
            if all(files.exists(self._spark, marker) for marker in markers):
                return snapshot_dir
        return None

    def read(self, table: str, default_df: DataFrame | None = None) -> DataFrame:
        """Read a table from the current snapshot, or return ``default_df`` if there is none."""
        if snapshot_dir := self.current():
            return self._spark.read.parquet(files.join(snapshot_dir, table))
        if default_df is None:
            raise FileNotFoundError(f"No snapshot has been finished in {self._path}")
        return default_df

    def write(self, **tables: DataFrame) -> None:
        """Commit a new snapshot. Every table in the store must be provided."""
        snapshot_dir = self._folder(max(self._numbers(), default=0) + 1)
        writers = {
            name: tables[name].write.option(_MARK_SUCCESS_KEY, True)
            for name in self._tables
        }
        actions = [
            partial(writer.parquet, files.join(snapshot_dir, name))
            for name, writer in writers.items()
        ]
        run_concurrently(self._spark, *actions)

    def _numbers(self) -> list[int]:
        return _list_partition_ids(self._spark, self._path, _SNAPSHOT_PREFIX)

    def _folder(self, version: int) -> str:
        return files.join(self._path, f"{_SNAPSHOT_PREFIX}{version}")


def _list_partition_ids(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    names = files.list_names(spark, directory)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
