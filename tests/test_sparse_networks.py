"""Test that sparse and dense network inputs are equivalent, regardless of vocabulary size."""

from dataclasses import replace

import numpy as np
import pytest
from holdfast.jobs.processed_table import as_integer_vectors, as_integers, process_table
from holdfast.ml.features import ArrayScaler, production_pipeline
from holdfast.ml.vectors import SparseMatrix
from holdfast.sources.tables import read_table
from holdfast.spec import TELECOM
from tests.support import rows

SPARSE_SCHEMA = (
    "id int, features struct<size int, indices array<int>, values array<double>>"
)


def sparse(matrix):
    indptr = np.append(0, np.count_nonzero(matrix, axis=1).cumsum())
    return SparseMatrix(
        matrix.shape[1], indptr, np.nonzero(matrix)[1], matrix[matrix != 0]
    )


def test_sparse_integer_vectors_match_dense_integer_table(spark, small_data):
    processed_df = process_table(read_table(spark, small_data, "subscribers"))
    dense_rows = rows(
        as_integers(processed_df), "line_no", "indicators", *TELECOM.numeric
    )
    expected = {line_no: [*flags, *numbers] for line_no, flags, *numbers in dense_rows}
    actual = {}
    vectors_df = as_integer_vectors(processed_df).select("line_no", "features.*")
    for line_no, size, indices, values in rows(vectors_df):
        assert len(indices) <= len(TELECOM.features)
        actual[line_no] = np.bincount(indices, values, size).tolist()
    assert actual == {
        line_no: entries for line_no, entries in expected.items() if None not in entries
    }


def test_sparse_pipeline_rejects_custom_stages():
    with pytest.raises(ValueError, match="dense arrays"):
        production_pipeline(scaler=ArrayScaler(), sparse=True)
