"""Sparse vectors stored as a struct column of ``size``, ascending ``indices`` and ``values``.

Unlike MLlib's vector type, it can be built and read by SQL expressions and passed through Arrow.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby
from typing import Literal, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from holdfast.functions.constants import array_literal


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an ``array<double>`` literal with ``array_literal``."""
    return array_literal(list(map(float, values)), "array<double>")


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector struct with ``values`` at ``indices`` and zeros elsewhere."""
    return struct(size.alias("size"), indices.alias("indices"), values.alias("values"))


def is_sparse(rows: DataFrame, name: str) -> bool:
    """Return whether a column holds sparse vectors."""
    return isinstance(rows.schema[name].dataType, StructType)


def concat_dense(rows: DataFrame, names: Iterable[str]) -> Column:
    """Concatenate numeric and numeric array columns into one array of doubles."""
    arrays = []
    for is_array, group in groupby(
        names, lambda n: isinstance(rows.schema[n].dataType, ArrayType)
    ):
        if is_array:
            arrays += [col(name).cast("array<double>") for name in group]
        else:
            arrays.append(F.array(*[col(name).cast("double") for name in group]))
    return arrays[0] if len(arrays) == 1 else concat(*arrays)


def concat_sparse(rows: DataFrame, names: Sequence[str]) -> Column:
    """Concatenate numeric, array and sparse vector columns into one sparse vector."""
    size, indices, values = lit(0), [], []
    for is_sparse_group, group in groupby(names, partial(is_sparse, rows)):
        if is_sparse_group:
            for vector in map(col, group):
                indices.append(
                    _offset_indices(vector["indices"], size)
                    if indices
                    else vector["indices"]
                )
                values.append(vector["values"])
                size += vector["size"]
        else:
            values.append(concat_dense(rows, group))
            width = array_size(values[-1])
            indices.append(F.slice(sequence(size, size + width), 1, width))
            size += width
    return sparse_vector(size, concat(*indices), concat(*values))


def _offset_indices(indices: Column, offset: Column) -> Column:
    return transform(indices, lambda index: index + offset)


def dot(rows: DataFrame, name: str, weights: Sequence[float]) -> Column:
    """Return the dot product of a dense or sparse column and ``weights``; null if sizes differ."""
    vector = col(name)
    weights_col = double_array_literal(weights)
    if is_sparse(rows, name):
        size = vector["size"]
        terms = zip_with(
            vector["indices"], vector["values"], lambda i, x: x * weights_col[i]
        )
    else:
        size = array_size(vector)
        terms = zip_with(vector, weights_col, lambda x, w: x * w)
    return when(
        size == len(weights), aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    )


class SparseMatrix(NamedTuple):
    """A task-local compressed sparse row (CSR) matrix. Row ``i`` spans ``cuts[i]:cuts[i + 1]``.

    ``shape``, ``take`` and ``@`` behave like their NumPy equivalents.
    """

    width: int
    cuts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> Self:
        """Build a matrix from a non-empty Arrow array of non-null sparse vectors."""
        size, indices, values = vectors.flatten()
        offsets = np.concatenate([[0], np.cumsum(indices.value_lengths().to_numpy())])
        flattened = (
            array.flatten().to_numpy(zero_copy_only=False)
            for array in (indices, values)
        )
        return cls(size[0].as_py(), offsets, *flattened)

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return len(self.cuts) - 1, self.width

    def take(self, rows: np.ndarray, axis: Literal[0]) -> Self:
        """Select rows by index."""
        lengths = self.cuts[rows + 1] - self.cuts[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        entries = np.repeat(self.cuts[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return self._replace(
            cuts=offsets, columns=self.columns[entries], values=self.values[entries]
        )

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, summing each row in order. Cost is independent of width."""
        lengths = np.diff(self.cuts)
        product = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
        for position in range(lengths.max(initial=0)):
            entries = np.where(position < lengths, self.cuts[:-1] + position, 0)
            factors = np.where(position < lengths, self.values[entries], 0).astype(
                matrix.dtype
            )
            terms = matrix[self.columns[entries]]
            terms *= factors[:, None]
            product += terms
        return product

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self._rows(), self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return per-column sums of the values raised to ``power``, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values**power * row_weights[self._rows()], self.width
        )

    def dense(self, start: int, stop: int, columns: np.ndarray) -> np.ndarray:
        """Return the given columns of rows ``start:stop`` as a dense array."""
        offsets = self.cuts[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        # Map unselected columns to an extra trailing column, which is dropped on return.
        column_map = np.full(self.width, len(columns))
        column_map[columns] = np.arange(len(columns))
        block = np.zeros((len(offsets) - 1, len(columns) + 1))
        rows = np.repeat(np.arange(len(block)), np.diff(offsets))
        block[rows, column_map[self.columns[entries]]] = self.values[entries]
        return block[:, :-1]

    def spread(self) -> np.ndarray:
        """Convert the whole matrix to a dense array."""
        matrix = np.zeros(self.shape, self.values.dtype)
        matrix[self._rows(), self.columns] = self.values
        return matrix

    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.shape[0]), np.diff(self.cuts))


Matrix = np.ndarray | SparseMatrix


def to_matrix(vectors: pa.Array, width: int) -> Matrix:
    """Convert one or more dense or sparse vectors to a matrix. Null elements become NaN."""
    is_struct = pa.types.is_struct(vectors.type)
    sizes = vectors.field("size") if is_struct else vectors.value_lengths()
    if sizes.unique().to_pylist() != [width]:
        raise ValueError(
            f"The model takes {width} inputs, but preprocessing gave others"
        )
    if is_struct:
        return SparseMatrix.of(vectors)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_dense(matrix: Matrix) -> np.ndarray:
    """Return the matrix as a dense array. Intended for small batches of rows."""
    return matrix if isinstance(matrix, np.ndarray) else matrix.spread()
