"""Encode the full extract as one table for downstream tools and stages that need flat columns.

All transformers here are fitted on the full dataset, which is fine for exports. To avoid data
leakage, models evaluated on held-out rows should use the preprocessing in ``datasets``.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_prepend,
    array_repeat,
    array_size,
    col,
    flatten,
    lit,
    nullif,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from holdfast.ml.features import FEATURES, ArrayAssembler, CategoryEncoder, ColumnScaler
from holdfast.ml.vectors import sparse_vector
from holdfast.operators.cleaning import (
    booleans_to_integers,
    columns_of_type,
    repair_numbers,
    truncate_floats,
)
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.sources.indicator_csv import read_indicator_csv, write_indicator_csv
from holdfast.sources.result_folder import ResultFolder
from holdfast.spec import TELECOM, FeatureSpec


class ProcessedTable(NamedTuple):
    """A table of standardized numeric features and one-hot indicators.

    Attributes:
        rows: The encoded data. Its ``indicators`` column holds the indices of active indicators.
        names: The indicator names, formatted as ``feature_value``.
    """

    rows: DataFrame
    names: list[str]

    def column_names(self) -> list[str]:
        """Return the indicator names, suffixed to avoid case-insensitive column collisions."""
        return _deduplicate_column_names(
            self.names, taken=self.rows.drop("indicators").columns
        )


def process_table(df: DataFrame, spec: FeatureSpec = TELECOM) -> ProcessedTable:
    """Standardize numeric features and one-hot encode categorical features.

    The first category of each feature is dropped. Other columns pass through unchanged.
    """
    cleaned_df = repair_numbers(df, spec)
    encoder = CategoryEncoder(
        inputCols=spec.text, outputCol="_set", dropFirst=True, sparse=True
    )
    scaler_model, encoder_model = run_concurrently(
        df.sparkSession,
        lambda: ColumnScaler(inputCols=spec.numeric, outputCols=spec.numeric).fit(
            cleaned_df
        ),
        lambda: encoder.fit(cleaned_df),
    )
    encoded_df = encoder_model.transform(scaler_model.transform(cleaned_df))
    result_df = encoded_df.withColumn("indicators", col("_set.indices")).drop(
        "_set", *spec.text
    )
    return ProcessedTable(
        result_df,
        [f"{feature}_{value}" for feature, value in encoder_model.categories()],
    )


def export_table(df: DataFrame, path: str, spec: FeatureSpec = TELECOM) -> None:
    """Write the processed table as CSV with a header, overwriting any previous export.

    Empty strings are written as null, since most CSV readers cannot distinguish the two.
    """
    processed = process_table(df, spec)
    string_cols = columns_of_type(processed.rows, "string")
    export_df = processed.rows.withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    )
    ResultFolder(df.sparkSession, path).replace_files(
        lambda staging_path: write_indicator_csv(
            export_df, processed.column_names(), staging_path
        ),
        {
            "others": export_df.drop("indicators").schema.jsonValue(),
            "indicators": processed.names,
        },
    )


def read_export(spark: SparkSession, path: str) -> ProcessedTable:
    """Read the table most recently written by ``export_table``."""
    metadata = ResultFolder(spark, path).description()
    base_schema = StructType.fromJson(metadata["others"])
    names = metadata["indicators"]
    return ProcessedTable(
        read_indicator_csv(spark, path, base_schema, len(names)), names
    )


def with_indicator_columns(processed: ProcessedTable) -> DataFrame:
    """Expand each indicator into a 0/1 column. Suitable for up to a few hundred indicators."""
    columns = processed.column_names()
    flags = [
        array_contains("indicators", i).alias(name) for i, name in enumerate(columns)
    ]
    return booleans_to_integers(
        processed.rows.select("*", *flags).drop("indicators"), columns
    )


def with_indicator_names(processed: ProcessedTable) -> DataFrame:
    """Replace the indices in ``indicators`` with the corresponding indicator names."""
    names_df = create_small_df(
        processed.rows.sparkSession, [(processed.names,)], "names array<string>"
    )
    active_names = transform("indicators", lambda index: col("_names")[index])
    df = processed.rows.withColumn("_names", names_df.scalar())
    return df.withColumn("indicators", active_names).drop("_names")


def as_integers(processed: ProcessedTable, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Truncate the standardized features and convert ``indicators`` to a dense 0/1 array."""

    def encode_gap(prev_index: Column, index: Column) -> Column:
        return array_append(array_repeat(lit(0), index - prev_index - 1), 1)

    n_indicators = len(processed.names)
    starts = array_prepend("indicators", -1)
    ends = array_append("indicators", n_indicators)
    flags = F.slice(flatten(zip_with(starts, ends, encode_gap)), 1, n_indicators)
    return truncate_floats(processed.rows.withColumn("indicators", flags), spec.numeric)


def as_integer_vectors(
    processed: ProcessedTable, spec: FeatureSpec = TELECOM
) -> DataFrame:
    """Assemble the same values as ``as_integers`` into a sparse ``features`` vector.

    Rows with a null numeric feature are dropped.
    """
    ones = array_repeat(lit(1.0), array_size("indicators"))
    indicators = sparse_vector(lit(len(processed.names)), col("indicators"), ones)
    df = truncate_floats(
        processed.rows.withColumn("indicators", indicators), spec.numeric
    )
    assembler = ArrayAssembler(
        inputCols=["indicators", *spec.numeric], outputCol=FEATURES
    )
    return assembler.transform(df.dropna(subset=spec.numeric))


def _deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier name or one in ``taken``.

    The comparison ignores case, as Spark and most other readers of the file do.
    """
    seen = {name.casefold() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}#{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names
