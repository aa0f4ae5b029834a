"""Encoders, scalers and the two preprocessing pipelines.

Fitting runs an aggregation and collects only summary statistics; vocabularies remain DataFrames.
Transforming is a projection plus one lookup per categorical column, so fitted stages support
streaming and need no shuffle as long as the vocabulary is small enough to broadcast.

MLlib's built-in stages would give different results: its scaler divides by the sample standard
deviation and zeroes constant columns, and its one-hot encoder drops the last category instead of
the first.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    asc_nulls_last,
    avg,
    coalesce,
    collect_list,
    count,
    equal_null,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from holdfast.functions.constants import array_literal
from holdfast.ml.params import Stage, TableStage, param
from holdfast.ml.vectors import (
    concat_dense,
    concat_sparse,
    is_sparse,
    double_array_literal,
    sparse_vector,
)
from holdfast.operators.encoding import binary_codes
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ordering import rank_within
from holdfast.runtime import checkpoint, run_concurrently, create_small_df
from holdfast.spec import BINARY, CATEGORICAL, NUMERIC, TELECOM, FeatureSpec

FEATURES = "features"

_CATEGORIES_PER_TASK = 1_000_000
_LISTED_CATEGORIES = 500
_LISTED_BYTES = 1 << 20
_SPELLED_OUT_WIDTH = 16


class BinaryEncoder(Stage, Transformer, HasInputCols, HasOutputCol):
    """Encodes binary columns as an array of 0s and 1s, with null for unrecognized values."""

    strict = param("strict", "whether an unrecognized value fails the job")
    trueWords = param("trueWords", "the values that mean 1, if not the usual ones")
    falseWords = param("falseWords", "the values that mean 0, if not the usual ones")
    defaults: ClassVar = {"strict": False, "trueWords": (), "falseWords": ()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        options = map(self.getOrDefault, (self.strict, self.trueWords, self.falseWords))
        codes = binary_codes(dataset, self.getInputCols(), *options)
        return dataset.withColumn(
            self.getOutputCol(), _to_double_array(list(codes.values()))
        )


class CategoryEncoder(Stage, Estimator, HasInputCols, HasOutputCol):
    """Learns each column's distinct non-null values in code point order, at any cardinality."""

    dropFirst = param(
        "dropFirst", "whether each column's first category gets no indicator"
    )
    sparse = param("sparse", "whether the indicators are given as a sparse vector")
    defaults: ClassVar = {"dropFirst": False, "sparse": False}

    def _fit(self, dataset: DataFrame) -> "CategoryModel":
        exploded = explode_categories(self.getInputCols())
        return self.model_of(checkpoint(dataset.select(exploded).dropna().distinct()))

    def model_of(self, categories_df: DataFrame) -> "CategoryModel":
        """Build a model from a materialized table of distinct ``column`` index and ``category`` pairs."""
        columns = self.getInputCols()
        table, sizes = _with_positions(categories_df.select("column", "category"))
        model = CategoryModel(
            inputCols=columns,
            outputCol=self.getOutputCol(),
            dropFirst=self.getOrDefault(self.dropFirst),
            sparse=self.getOrDefault(self.sparse),
            sizes=[sizes.get(i, 0) for i in range(len(columns))],
        )
        return model.with_table(table)


class CategoryLookup(TableStage, Model, HasInputCols, HasOutputCol):
    """A fitted stage whose lookup table maps a ``column`` index and a ``category`` to one value."""

    def with_table(self, table: DataFrame) -> Self:
        value_field = table.schema[2]
        if (collected := _collect_if_small(table)) is not None:
            # Searching a small array literal is cheaper than even planning a join.
            mappings = [{} for _ in self.getInputCols()]
            for row in collected.to_pylist():
                mappings[row["column"]][row["category"]] = row[value_field.name]
            self._lookup = [
                (
                    array_literal(list(values), "array<string>"),
                    array_literal(
                        [None, *values.values()], ArrayType(value_field.dataType)
                    ),
                )
                for values in mappings
            ]
        else:
            # All columns join to the same lookup table, so it is broadcast at most once.
            values = map_from_entries(collect_list(struct("column", value_field.name)))
            lookup_df = table.groupBy("category").agg(values.alias("values"))
            self._lookup = broadcast_if_small(lookup_df) or lookup_df
        return super().with_table(table)

    def look_up(self, dataset: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the lookup value of each input column under ``names``, or null if there is no match."""
        string_cols = [F.col(column).cast("string") for column in self.getInputCols()]
        if isinstance(self._lookup, list):
            lookup_exprs = [
                get(values, array_position(categories, col).cast("int"))
                for (categories, values), col in zip(
                    self._lookup, string_cols, strict=True
                )
            ]
            return dataset.withColumns(dict(zip(names, lookup_exprs, strict=True)))
        join_keys = [f"{name}_category" for name in names]
        for col, join_key, name in zip(string_cols, join_keys, names, strict=True):
            dataset = dataset.join(
                self._lookup.toDF(join_key, name), col == F.col(join_key), "left"
            )
        value_cols = {name: F.col(name)[i] for i, name in enumerate(names)}
        return dataset.withColumns(value_cols).drop(*join_keys)


class CategoryModel(CategoryLookup):
    """One-hot encodes categorical columns, dense or sparse. Null and unseen values give all zeros.

    The lookup table holds the ``position`` of each ``category`` for each ``column`` index.
    """

    dropFirst = param(
        "dropFirst", "whether each column's first category gets no indicator"
    )
    sizes = param("sizes", "the number of categories of each input column")
    sparse = param("sparse", "whether the indicators are given as a sparse vector")
    heights = param(
        "heights", "the value of each indicator when it is set, if that is not 1"
    )
    defaults: ClassVar = {"sparse": False, "heights": ()}

    def widths(self) -> list[int]:
        """Return the number of indicators for each column."""
        return [
            max(size - self._skipped(), 0) for size in self.getOrDefault(self.sizes)
        ]

    def categories(self) -> list[tuple[str, str]]:
        """Collect each indicator's column and category, for output that needs every feature name."""
        indicators_df = self.table.filter(F.col("position") >= self._skipped())
        rows = sorted(indicators_df.select("column", "position", "category").collect())
        return [(self.getInputCols()[column], category) for column, _, category in rows]

    def _skipped(self) -> int:
        return int(self.getOrDefault(self.dropFirst))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = [f"_position_{i}" for i in range(len(self.getInputCols()))]
        widths = self.widths()
        heights = self.getOrDefault(self.heights)
        *offsets, size = accumulate(widths, initial=0)
        n_dropped = self._skipped()
        positions = list(map(F.col, names))
        if self.getOrDefault(self.sparse):
            indices = [
                when(position >= n_dropped, position + (offset - n_dropped)).otherwise(
                    -1
                )
                for position, offset in zip(positions, offsets, strict=True)
            ]
            active_indices = array_remove(array(*indices).cast("array<int>"), -1)
            if heights:
                values = transform(
                    active_indices,
                    lambda index: get(double_array_literal(heights), index),
                )
            else:
                values = array_repeat(lit(1.0), array_size(active_indices))
            vector = sparse_vector(lit(size), active_indices, values)
        else:
            one_hot_arrays = [
                _one_hot_encode(
                    position, n_dropped, width, heights[offset : offset + width]
                )
                for position, offset, width in zip(
                    positions, offsets, widths, strict=True
                )
            ]
            vector = F.concat(_to_double_array([]), *one_hot_arrays)
        return (
            self.look_up(dataset, names)
            .withColumn(self.getOutputCol(), vector)
            .drop(*names)
        )


class ColumnScaler(Stage, Estimator, HasInputCols, HasOutputCols):
    """Learns the mean and population standard deviation of numeric columns, ignoring nulls."""

    centre = param("centre", "whether the mean is subtracted before dividing")
    defaults: ClassVar = {"centre": True}

    def _fit(self, dataset: DataFrame) -> "ColumnScalerModel":
        columns = self.getInputCols()
        means, deviations = dataset.agg(
            _to_double_array([avg(name) for name in columns]),
            _to_double_array([_scaling_divisor(name) for name in columns]),
        ).first()
        return ColumnScalerModel(
            inputCols=columns,
            outputCols=self.getOutputCols(),
            centre=self.getOrDefault(self.centre),
            means=means,
            deviations=deviations,
        )


class ColumnScalerModel(Stage, Model, HasInputCols, HasOutputCols):
    """Scales numeric columns.

    A column that was constant during fitting is divided by 1; one that was all null gives null.
    """

    centre = param("centre", "whether the mean is subtracted before dividing")
    means = param("means", "the fitted mean of each input column")
    deviations = param("deviations", "the divisor of each input column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centre = self.getOrDefault(self.centre)
        means = self.getOrDefault(self.means)
        deviations = self.getOrDefault(self.deviations)
        column_stats = zip(
            self.getOutputCols(), self.getInputCols(), means, deviations, strict=True
        )
        scaled_cols = {}
        for output_col, input_col, mean, deviation in column_stats:
            value = F.col(input_col).cast("double")
            scaled_cols[output_col] = (value - mean if centre else value) / deviation
        return dataset.withColumns(scaled_cols)


class ArrayScaler(Stage, Estimator, HasInputCol, HasOutputCol):
    """Learns the element-wise population standard deviation of an array column without nulls."""

    def _fit(self, dataset: DataFrame) -> "ArrayScalerModel":
        summarizer = Summarizer.metrics("count", "variance", "min", "max")
        summary = summarizer.summary(array_to_vector(F.col(self.getInputCol())))
        # Group by a constant so that empty input returns no rows instead of failing the task.
        summaries = dataset.groupBy(lit(True)).agg(summary).collect()
        if not summaries:
            raise ValueError("There are no rows to fit the scaler on")
        n, variance, mins, maxs = summaries[0][1]
        deviations = np.sqrt(variance.toArray() * (n - 1) / n)
        return ArrayScalerModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            deviations=np.where(
                mins.toArray() == maxs.toArray(), 1.0, deviations
            ).tolist(),
        )


class ArrayScalerModel(Stage, Model, HasInputCol, HasOutputCol):
    """Scales each element to unit variance without centring. Arrays of the wrong length give null."""

    deviations = param("deviations", "the divisor of each entry")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        deviations = self.getOrDefault(self.deviations)
        if len(deviations) <= _SPELLED_OUT_WIDTH:
            scaled = _to_double_array(
                [get(input_col, i) / divisor for i, divisor in enumerate(deviations)]
            )
        else:
            scaled = zip_with(
                input_col,
                double_array_literal(deviations),
                lambda x, divisor: x / divisor,
            )
        # Referencing the input twice also keeps it in its own codegen projection, outside the lambda.
        validated = when(array_size(input_col) == len(deviations), scaled)
        return dataset.withColumn(self.getOutputCol(), validated)


class ArrayAssembler(Stage, Transformer, HasInputCols, HasOutputCol):
    """Concatenates scalars and vectors into an array, or a sparse vector if any input is sparse."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        concat = (
            concat_sparse
            if any(is_sparse(dataset, name) for name in names)
            else concat_dense
        )
        return dataset.withColumn(self.getOutputCol(), concat(dataset, names))


class InputTable(Stage, Transformer):
    """Applies externally fitted preprocessing, specified as one rule per model input."""

    inputs = param(
        "inputs", "[feature, category, sigma] per input; no category for a number"
    )

    def slots_of(self, feature: str) -> list[int]:
        """Return the indices of the inputs derived from ``feature``. They depend on no other feature."""
        rules = enumerate(self.getOrDefault(self.inputs))
        return [slot for slot, (name, *_) in rules if name.lower() == feature.lower()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_exprs = [
            (
                when(equal_null(feature, lit(category)), 1 / sigma).otherwise(0.0)
                if category
                else F.col(feature) / sigma
            )
            for feature, category, sigma in self.getOrDefault(self.inputs)
        ]
        return dataset.withColumn(FEATURES, array(*input_exprs))


class OnePassEncoder(Estimator):
    """Fits the default stages of ``production_pipeline`` in a single aggregation.

    An indicator that is set in a fraction p of the rows has standard deviation sqrt(p (1 - p)). The
    category counts therefore also determine the scale, so fitting never builds the indicators.
    """

    def __init__(self, spec: FeatureSpec, sparse: bool = False) -> None:
        super().__init__()
        self.spec = spec
        self.sparse = sparse

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        binary, categorical, numeric = (
            self.spec.names(role) for role in (BINARY, CATEGORICAL, NUMERIC)
        )
        numeric_exprs = [*binary_codes(dataset, binary).values(), *map(F.col, numeric)]
        # Categorical and numeric values share a single explode and a single shuffle.
        padded = _to_double_array(
            [*[lit(None)] * len(categorical), *numeric_exprs]
        ).alias("number")
        exploded = posexplode(
            arrays_zip(_to_string_array(categorical).alias("category"), padded)
        )
        summary_df = checkpoint(
            dataset.select(exploded.alias("column", "entry"))
            .groupBy("column", "entry.category")
            .agg(
                count("*").alias("n"),
                _scaling_divisor("entry.number").alias("deviation"),
            )
        )
        encoder = CategoryEncoder(
            inputCols=categorical,
            outputCol="_indicators",
            dropFirst=True,
            sparse=self.sparse,
        )
        sorted_df = summary_df.orderBy("column", asc_nulls_last("category")).drop(
            "category"
        )
        category_model, stats = run_concurrently(
            dataset.sparkSession,
            lambda: encoder.model_of(summary_df.filter(isnotnull("category"))),
            lambda: _collect_if_small(summary_df) or sorted_df.toArrow(),
        )
        if not stats.num_rows:
            raise ValueError("There are no rows to fit the scaler on")
        col_idx = stats["column"].to_numpy()
        counts = stats["n"].to_numpy()
        frequencies = [
            frequency
            for i, width in enumerate(category_model.widths())
            for frequency in (counts[col_idx == i] / counts[col_idx == 0].sum())[
                1 : width + 1
            ].tolist()
        ]
        deviations = stats["deviation"].filter(col_idx >= len(categorical)).to_pylist()
        scaled_cols = [f"_scaled_{name}" for name in numeric]
        return PipelineModel(
            [
                BinaryEncoder(inputCols=binary, outputCol="_codes"),
                ArrayScalerModel(
                    inputCol="_codes",
                    outputCol="_binary",
                    deviations=deviations[: len(binary)],
                ),
                copy_with_params(
                    category_model, heights=[(p * (1 - p)) ** -0.5 for p in frequencies]
                ),
                ColumnScalerModel(
                    inputCols=numeric,
                    outputCols=scaled_cols,
                    centre=False,
                    means=[0.0] * len(numeric),
                    deviations=deviations[len(binary) :],
                ),
                ArrayAssembler(
                    inputCols=["_binary", "_indicators", *scaled_cols],
                    outputCol=FEATURES,
                ),
            ]
        )


def production_pipeline(
    spec: FeatureSpec = TELECOM,
    binary_encoder: Transformer | Estimator | None = None,
    category_encoder: Transformer | Estimator | None = None,
    scaler: Transformer | Estimator | None = None,
    sparse: bool = False,
) -> Estimator:
    """Build the preprocessing pipeline for the weighted network.

    The features are binary codes, drop-first one-hot indicators and numeric columns, all scaled to
    unit variance without centring. Any of the three stages can be replaced by one with the same
    column parameters, which are set here. The default stages can also output ``sparse`` vectors,
    whose storage does not grow with the vocabulary.
    """
    if binary_encoder is category_encoder is scaler is None:
        return OnePassEncoder(spec, sparse)
    if sparse:
        raise ValueError(
            "Replaced steps work on dense arrays, so they cannot give sparse vectors"
        )
    encoders = {
        BINARY: binary_encoder or BinaryEncoder(),
        CATEGORICAL: category_encoder or CategoryEncoder(dropFirst=True),
    }
    encoded_cols = {role: f"_{role}" for role in encoders}
    return Pipeline(
        stages=[
            *[
                copy_with_params(
                    encoder, inputCols=spec.names(role), outputCol=encoded_cols[role]
                )
                for role, encoder in encoders.items()
            ],
            ArrayAssembler(
                inputCols=[*encoded_cols.values(), *spec.numeric], outputCol="_unscaled"
            ),
            copy_with_params(
                scaler or ArrayScaler(), inputCol="_unscaled", outputCol=FEATURES
            ),
        ]
    )


def baseline_pipeline(spec: FeatureSpec = TELECOM, sparse: bool = False) -> Pipeline:
    """Build the preprocessing pipeline for the baseline models.

    The features are standardized numeric columns followed by an unscaled indicator for every
    category. With ``sparse`` vectors, row size does not grow with the vocabulary. For tree models,
    ``rates`` serves the same purpose.
    """
    standardized_cols = [f"_standard_{name}" for name in spec.numeric]
    return Pipeline(
        stages=[
            ColumnScaler(inputCols=spec.numeric, outputCols=standardized_cols),
            CategoryEncoder(
                inputCols=spec.text, outputCol="_indicators", sparse=sparse
            ),
            ArrayAssembler(
                inputCols=[*standardized_cols, "_indicators"], outputCol=FEATURES
            ),
        ]
    )


def copy_with_params(
    stage: Transformer | Estimator, **values: object
) -> Transformer | Estimator:
    """Return a copy of ``stage`` with the given parameters overridden."""
    return stage.copy({stage.getParam(name): value for name, value in values.items()})


def explode_categories(columns: Sequence[str]) -> Column:
    """Explode ``columns`` into one row each, holding the ``column`` index and its ``category``."""
    return posexplode(_to_string_array(columns)).alias("column", "category")


def _collect_if_small(table: DataFrame) -> pa.Table | None:
    """Collect and sort a category table with nulls last, or return None if it is too large."""
    head = table.limit(_LISTED_CATEGORIES + 1).toArrow()
    if head.num_rows > _LISTED_CATEGORIES or head.nbytes > _LISTED_BYTES:
        return None
    return head.sort_by([("column", "ascending"), ("category", "ascending")])


def _with_positions(categories_df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add each category's ``position`` within its column, and return each column's cardinality."""
    if (collected := _collect_if_small(categories_df)) is not None:
        columns, categories = collected.to_pydict().values()
        sizes = Counter(columns)
        positions = [position for size in sizes.values() for position in range(size)]
        rows = zip(columns, categories, positions, strict=True)
        schema = "column int, category string, position int"
        return (
            create_small_df(categories_df.sparkSession, rows, schema).coalesce(1),
            sizes,
        )
    sizes = dict(categories_df.groupBy("column").count().collect())
    if max(sizes.values(), default=0) <= _CATEGORIES_PER_TASK:
        window = Window.partitionBy("column").orderBy("category")
        ranked_df = categories_df.withColumn("rank", row_number().over(window))
    else:
        ranked_df = rank_within(categories_df, ["column"], ["category"])
    position = (F.col("rank") - 1).cast("int").alias("position")
    return ranked_df.select("column", "category", position), sizes


def _one_hot_encode(
    position: Column, n_dropped: int, width: int, heights: Sequence[float]
) -> Column:
    """One-hot encode one column. Null and the first ``n_dropped`` positions give all zeros."""
    if width <= _SPELLED_OUT_WIDTH:
        # Indexing into precomputed rows keeps the generated code small enough to compile as a whole.
        zeros = [0.0] * width
        encodings = [
            *[zeros] * n_dropped,
            *np.diag(heights or [1.0] * width).tolist(),
            zeros,
        ]
        encoding_idx = coalesce(position, lit(len(encodings) - 1))
        return get(array_literal(encodings, "array<array<double>>"), encoding_idx)
    hot_idx = coalesce(position - n_dropped, lit(-1))
    run_lengths = hot_idx, (hot_idx >= 0).cast("int"), width - 1 - hot_idx
    hot_value = get(double_array_literal(heights), hot_idx) if heights else lit(1.0)
    return F.concat(*map(array_repeat, (lit(0.0), hot_value, lit(0.0)), run_lengths))


def _to_string_array(columns: Sequence[str]) -> Column:
    return array(*[F.col(name).cast("string") for name in columns]).cast(
        "array<string>"
    )


def _scaling_divisor(column: str) -> Column:
    """Return the population standard deviation, or 1 for a constant column.

    The computed standard deviation of a constant column is only floating-point noise.
    """
    return when(F.min(column) == F.max(column), 1.0).otherwise(stddev_pop(column))


def _to_double_array(elements: list[Column]) -> Column:
    return array(*elements).cast("array<double>")
