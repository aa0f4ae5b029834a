"""File readers and writers, with format options that round-trip values losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# CSV files written by this module use LF line endings and quote empty strings but not nulls.
# Setting nullValue to a sentinel that never occurs lets the reader distinguish the two.
_ROUND_TRIP_OPTIONS = {"csv": {"lineSep": "\n", "nullValue": "\0"}}


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for ``parquet``, ``json`` or ``csv``.

    CSV follows RFC 4180: whitespace, quotes and line breaks are preserved, and empty strings are
    read as null. The header is validated against the declared schema. Multiline CSV files are not
    splittable, so large tables should be delivered as many files.
    """
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {sorted(_FORMAT_OPTIONS)}"
        )
    return dict(_FORMAT_OPTIONS[file_format])


def read_files(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str
) -> DataFrame:
    """Read files with an explicit schema, avoiding a schema inference pass."""
    return spark.read.load(path, file_format, schema, **get_format_options(file_format))


def read_written_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read ``write_files`` output using its known dialect, preserving empty strings."""
    options = get_format_options(file_format) | _ROUND_TRIP_OPTIONS.get(file_format, {})
    return spark.read.load(path, file_format, schema, **options)


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a directory that must not already exist."""
    writer = df.write.format(file_format).options(**get_format_options(file_format))
    writer.partitionBy(*partition_by).save(path)
