"""SparkSession creation and tuning."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every row ID in state, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes. Rows of IDs, dates and categories expand about 30x in a
# sort or hash table, so the default limits would put millions of rows in a single task.
TASK_BYTES = 8 << 20
_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.autoBroadcastJoinThreshold": 1 << 20,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the default configuration.

    Results do not depend on this configuration, so jobs can also run in any other session.
    """
    builder = SparkSession.builder.appName("holdfast").config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_task_size_limits(spark: SparkSession, n_tasks: int) -> SparkSession:
    """Return a copy of ``spark`` that caps task size, so larger inputs produce more tasks.

    The new session uses at least ``n_tasks`` shuffle partitions and keeps any stricter limits.
    ``spark`` is not modified. The two sessions share cached data but not temporary views.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static, application-wide configs cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, limit in _TASK_SIZE_LIMITS.items():
        session.conf.set(key, min(_parse_byte_size(spark.conf.get(key)), limit))
    session.conf.set(
        "spark.sql.shuffle.partitions", max(_get_shuffle_partitions(spark), n_tasks)
    )
    return session


def with_max_shuffle_partitions(df: DataFrame, *reference_dfs: DataFrame) -> DataFrame:
    """Rebind ``df`` to the session with the most shuffle partitions among ``reference_dfs``.

    The first session wins ties. This is needed because a join or union uses the session
    configuration of its left side, however small that side is.
    """
    session = max(
        (ref_df.sparkSession for ref_df in reference_dfs), key=_get_shuffle_partitions
    )
    return session.range(0).select().to(df.schema.toNullable()).union(df)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(size: str) -> int:
    normalized = size.strip().lower().removesuffix("b")
    return int(normalized.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(normalized[-1]) + 1)
