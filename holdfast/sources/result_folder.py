"""Output directories with stable paths, overwritten fully or by partition on each run."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.formats import read_written_files, write_files

_DESCRIPTION = "_DESCRIPTION"


class ResultFolder:
    """An output directory in which any standard reader sees each current row exactly once.

    New files are written to a staging directory and moved into place once all are complete.
    Replaced files are archived under ``history_dir`` as an audit trail. If a job fails during the
    move, the data being replaced may be missing until the job is rerun, but is never duplicated.

    Args:
        spark: The Spark session.
        path: The output directory that consumers read.
        partition_col: A date column to partition by, giving e.g. ``report_date=2025-06-02``.
        file_format: ``parquet``, ``csv`` or ``json``.
        history_dir: The directory for staged and archived files; by default hidden in ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str | None = None,
        file_format: str = "parquet",
        history_dir: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._by_day = partition_col
        self._format = file_format
        self._history = history_dir or files.join(path, "_history")

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``days``, using the stored schema."""
        schema = StructType.fromJson(self.description()["schema"])
        df = read_written_files(self._spark, self._path, schema, self._format).to(
            schema.toNullable()
        )
        return df if days is None else df.filter(col(self._by_day).isin(list(days)))

    def description(self) -> dict:
        """Return the metadata stored by the most recent write."""
        path = files.join(self._path, _DESCRIPTION)
        if not files.exists(self._spark, path):
            raise FileNotFoundError(f"No result has been written to {self._path}")
        return json.loads(files.read_bytes(self._spark, path))

    def replace(self, rows: DataFrame, days: Iterable = ()) -> None:
        """Overwrite the output or, if partitioned, only the partitions in ``rows`` and ``days``."""
        partition_cols = [self._by_day] if self._by_day else []
        # Rebalancing compacts a small partition into one file and splits a large one across tasks.
        output_df = rows.hint("rebalance", *partition_cols) if partition_cols else rows
        self.replace_files(
            lambda staging_dir: write_files(
                output_df, staging_dir, self._format, partition_cols
            ),
            {"schema": rows.schema.jsonValue()},
            days,
        )

    def replace_files(
        self, write_fn: Callable[[str], None], metadata: Mapping, days: Iterable = ()
    ) -> None:
        """Like ``replace``, but call ``write_fn`` to write the files to a new staging directory."""
        spark = self._spark
        run_dir = files.join(self._history, uuid.uuid4().hex)
        staging_dir = files.join(run_dir, "draft")
        archive_dir = files.join(run_dir, "replaced")
        write_fn(staging_dir)
        files.write_bytes(
            spark, files.join(staging_dir, _DESCRIPTION), json.dumps(metadata).encode()
        )
        staged = self._entries(staging_dir)
        existing = self._entries(self._path)
        if self._by_day:
            existing &= staged | {f"{self._by_day}={day}" for day in days}
        # Swap partitions one at a time. Unpartitioned files must all be archived first.
        files.move_files(spark, sorted(existing - staged), self._path, archive_dir)
        for name in sorted(existing & staged):
            files.move_files(spark, [name], self._path, archive_dir)
            files.move_files(spark, [name], staging_dir, self._path)
        files.move_files(spark, sorted(staged - existing), staging_dir, self._path)

    def _entries(self, directory: str) -> set[str]:
        """Return the data and metadata entries in a directory, ignoring unrelated files."""
        prefix = f"{self._by_day}=" if self._by_day else "part-"
        names = {
            name
            for name in files.list_names(self._spark, directory)
            if name.startswith(prefix)
        }
        has_metadata = files.exists(self._spark, files.join(directory, _DESCRIPTION))
        return names | {_DESCRIPTION} if has_metadata else names
