"""Load the labelled customer extract from the first available source."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from holdfast.operators.cleaning import repair_numbers
from holdfast.runtime import checkpoint
from holdfast.sources import files
from holdfast.sources.formats import get_format_options, read_files, write_files
from holdfast.sources.tables import SCHEMAS
from holdfast.spec import TELECOM

logger = logging.getLogger(__name__)

_MIN_LANDING_FILES = 8
_LANDING_FILE_BYTES = 32 << 20


class Source(NamedTuple):
    """A candidate file or directory for the extract, in ``csv`` or ``parquet`` format."""

    path: str
    file_format: str = "csv"

    @classmethod
    def at(cls, path: str) -> "Source":
        """Create a source from a path: Parquet if it ends in ``.parquet``, otherwise CSV."""
        return cls(path, "parquet" if path.rstrip("/").endswith(".parquet") else "csv")


def read_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw, uncleaned rows from a source.

    A source may have any columns, in any order and case. Known columns use their declared types,
    with no schema inference pass. Other columns keep their source type, which is string for CSV.
    """
    known_fields = {
        field.name: field for field in StructType.fromDDL(SCHEMAS["subscribers"])
    }
    source_df = spark.read.load(
        source.path, source.file_format, **get_format_options(source.file_format)
    )
    schema = StructType(
        [known_fields.get(field.name.lower(), field) for field in source_df.schema]
    )
    return read_files(spark, source.path, schema, source.file_format)


def find_source(spark: SparkSession, sources: Sequence[Source | None]) -> Source:
    """Return the first source that exists.

    Raises:
        FileNotFoundError: If no source exists.
    """
    candidates = list(filter(None, sources))
    for source in candidates:
        if files.list_names(spark, source.path):
            return source
    raise FileNotFoundError(
        f"None of these exists: {[source.path for source in candidates]}"
    )


def load_extract(
    spark: SparkSession, sources: Sequence[Source], landing: Source | None = None
) -> DataFrame:
    """Load the extract from the first source that exists and repair its total charges.

    ``landing`` is tried first. If it is missing, the raw data is copied there as multiple files,
    which this run and all later runs read. A single non-splittable CSV file is therefore parsed
    only once. A failed copy only logs a warning.

    Raises:
        FileNotFoundError: If no source exists.
    """
    source = find_source(spark, [landing, *sources])
    if landing and source != landing:
        source = _copy_to_landing(spark, source, landing)
    return repair_numbers(read_extract(spark, source))


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a surrogate row key if the extract has none, checkpointing to keep the IDs stable."""
    if TELECOM.row_key in df.columns:
        return df
    return checkpoint(
        df.select(monotonically_increasing_id().alias(TELECOM.row_key), "*")
    )


def _copy_to_landing(spark: SparkSession, source: Source, landing: Source) -> Source:
    """Copy ``source`` to ``landing``. Return ``landing`` on success and ``source`` on failure."""
    raw_df = read_extract(spark, source)
    staging_path = files.new_staging_path(landing.path)
    n_files = max(
        _MIN_LANDING_FILES, files.size(spark, source.path) // _LANDING_FILE_BYTES
    )
    try:
        write_files(raw_df.repartition(n_files), staging_path, landing.file_format)
        files.publish(spark, staging_path, landing.path)
    except (OSError, Py4JJavaError, PySparkException) as error:
        logger.warning("Could not copy the extract to %s: %s", landing.path, error)
        return source
    return landing
