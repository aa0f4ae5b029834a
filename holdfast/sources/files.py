"""Small-file I/O and directory listing, using Spark's Hadoop file systems and credentials."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The path must not already exist."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def new_staging_path(path: str) -> str:
    """Return a unique, hidden staging path in the same directory as ``path``."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # Partition discovery treats any name containing "=" as a partition, even a hidden one.
    return join(
        parent_dir or ".", f"_draft-{uuid.uuid4().hex}-{name.replace('=', '-')}"
    )


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename staged output to its final path, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Cannot publish {path}: another writer got there first")


def move_files(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move the named entries from ``source`` to ``target``, where they must not already exist."""
    fs, target_dir = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_dir)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        target_path = path_cls(join(target, name))
        if fs.exists(target_path) or not fs.rename(
            path_cls(join(source, name)), target_path
        ):
            raise FileExistsError(f"Cannot move {name} from {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
