"""Tests for encoders, scalers, feature pipelines and the processed table export."""

import csv
import io
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from holdfast.jobs import processed_table
from holdfast.ml import features
from holdfast.ml.baselines import MajorityModel
from holdfast.ml.model import ChurnModel
from holdfast.operators import joins
from holdfast.operators.validation import filter_valid_rows
from holdfast.runtime import create_small_df
from holdfast.sources import indicator_csv
from holdfast.sources.formats import write_files
from holdfast.sources.tables import read_table
from holdfast.spec import FeatureSpec
from tests.support import assert_same_rows, customer, get_physical_plan, rows, table

SCHEMA = "line_no int, gender string, Plan string, Months bigint, fixed double"


@pytest.fixture
def pair(spark):
    return create_small_df(
        spark, [(1, "Male", "basic", 1, 3.0), (2, "female", "plus", 12, 3.0)], SCHEMA
    )


@pytest.fixture
def spec(pair):
    return FeatureSpec.infer(pair.schema, binary=["gender"])


def test_category_encoder_plan_does_not_grow_with_cardinality(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 20_000)
    monkeypatch.setattr(features, "_CATEGORIES_PER_TASK", 20_000)
    test_df = create_small_df(
        spark, enumerate(["0", "7", "unseen", None]), "n int, id string"
    )
    plans = []
    for size in 10, 1_000, 12_000, 25_000:
        train_df = spark.range(size).select(col("id").cast("string"))
        encoder = features.CategoryEncoder(
            inputCols=["id"], outputCol="hot", dropFirst=True
        )
        encoded_df = encoder.fit(train_df).transform(test_df.repartition(2))
        plans.append(get_physical_plan(encoded_df))
        arrays = np.array([one_hot for _, one_hot in rows(encoded_df, "n", "hot")])
        assert arrays.shape == (4, size - 1)
        assert np.argwhere(arrays).tolist() == [
            [1, sorted(map(str, range(size))).index("7") - 1]
        ]
    assert len(plans[2]) < 1.1 * len(plans[1])


def test_production_features_are_scaled_but_not_centred(spark, pair, spec):
    fitted = features.production_pipeline(spec).fit(pair)
    unseen_df = create_small_df(spark, [(3, "Male", "gold", 11, 4.0)], SCHEMA)
    assert_same_rows(
        rows(fitted.transform(pair.union(unseen_df)), "line_no", "features"),
        [(1, [2, 0, 1 / 5.5, 3]), (2, [0, 2, 12 / 5.5, 3]), (3, [2, 0, 2, 4])],
    )


def test_sparse_features_match_dense_features(spark, pair, spec):
    test_df = pair.union(create_small_df(spark, [(3, None, "gold", 11, 4.0)], SCHEMA))
    dense_df, sparse_df = (
        features.baseline_pipeline(spec, sparse)
        .fit(pair)
        .transform(test_df)
        .sort("line_no")
        for sparse in (False, True)
    )
    for dense_row, sparse_row in zip(
        dense_df.collect(), sparse_df.collect(), strict=True
    ):
        size, indices, values = sparse_row.features
        assert np.bincount(indices, values, size).tolist() == dense_row.features


def test_baseline_features_are_standardized_and_fully_one_hot_encoded(pair, spec):
    encoded_df = features.baseline_pipeline(spec).fit(pair).transform(pair)
    assert rows(encoded_df, "features") == [
        ([-1, 0, 1, 0, 1, 0],),
        ([1, 0, 0, 1, 0, 1],),
    ]


def test_production_pipeline_stages_can_be_overridden(pair, spec):
    pipeline = features.production_pipeline(
        spec,
        binary_encoder=features.BinaryEncoder(
            trueWords=["female"], falseWords=["male"]
        ),
        category_encoder=features.CategoryEncoder(dropFirst=False),
        scaler=features.ArrayScalerModel(deviations=[1.0, 1.0, 1.0, 2.0, 3.0]),
    )
    encoded_df = pipeline.fit(pair).transform(pair)
    assert rows(encoded_df, "features") == [([0, 1, 0, 0.5, 1],), ([1, 0, 1, 6, 1],)]


def test_detects_constant_column_across_partitions(spark):
    constant_df = spark.range(49 * 3, numPartitions=3).select("id", lit(1.0).alias("x"))
    spec = FeatureSpec.infer(constant_df.schema, row_key="id")
    for build_pipeline, expected in (
        (features.production_pipeline, 1.0),
        (features.baseline_pipeline, 0.0),
    ):
        assert build_pipeline(spec).fit(constant_df).transform(
            constant_df
        ).first().features == [expected]


def test_scaler_fitted_on_all_null_column_returns_null(spark):
    null_df = create_small_df(spark, [(None,)], "x double")
    scaler = features.ColumnScaler(inputCols=["x"], outputCols=["z"], centre=False).fit(
        null_df
    )
    assert rows(scaler.transform(create_small_df(spark, [(4.0,)], "x double"))) == [
        (4.0, None)
    ]


def test_valid_rows_yield_30_production_and_45_baseline_features(spark, small_data):
    valid_df = filter_valid_rows(read_table(spark, small_data, "subscribers"))
    pipelines = (features.production_pipeline(), features.baseline_pipeline())
    assert [
        len(p.fit(valid_df).transform(valid_df).first().features) for p in pipelines
    ] == [30, 45]


def test_churn_model_rejects_unfitted_preprocessing():
    with pytest.raises(TypeError, match="preprocessing must be fitted"):
        ChurnModel(features.production_pipeline(), MajorityModel(majority=0))


def test_pipeline_round_trips_through_spark_ml_persistence(pair, spec, tmp_path):
    fitted = features.production_pipeline(spec).fit(pair)
    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    assert rows(loaded.transform(pair)) == rows(fitted.transform(pair))


def test_export_disambiguates_indicator_names_and_overwrites_on_rerun(spark, tmp_path):
    contracts = [
        "A",
        "B\r\nb",
        "Two year",
        "two year",
        "Two year ",
        'x.`y`, "z"\nw',
        None,
    ]
    customers = [
        customer(line_no=i, contract=contract) for i, contract in enumerate(contracts)
    ]
    path = str(tmp_path / "export")
    processed_table.export_table(table(spark, "subscribers", customers[:2]), path)
    processed_table.export_table(table(spark, "subscribers", customers), path)

    exported = processed_table.with_indicator_names(
        processed_table.read_export(spark, path)
    )
    names = [[f"contract_{contract}"] for contract in contracts[1:-1]]
    assert rows(exported, "line_no", "indicators") == list(enumerate([[], *names, []]))
    parts = [
        io.StringIO(part.read_bytes().decode(), "") for part in Path(path).glob("*.csv")
    ]
    actual = [
        row["contract_two year#2"] for part in parts for row in csv.DictReader(part)
    ]
    assert sorted(actual) == ["0"] * 6 + ["1"]


def test_export_matches_spark_csv_writer_on_wide_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(indicator_csv, "_FILE_BYTES", 500)
    texts = [
        "plain",
        " padded ",
        "a,1",
        'say "hi"',
        "two\nlines",
        "back\\slash",
        "é😀",
        None,
    ]
    customers = [
        customer(line_no=i, contract=x, customerid=x, churn=x)
        for i, x in enumerate(texts)
    ]
    subscribers_df = table(spark, "subscribers", customers).coalesce(1)
    processed_table.export_table(subscribers_df, str(tmp_path / "lines"))
    processed = processed_table.process_table(subscribers_df)
    write_files(
        processed_table.with_indicator_columns(processed), str(tmp_path / "wide"), "csv"
    )

    (expected,) = (part.read_text() for part in tmp_path.glob("wide/*.csv"))
    header = expected[: expected.index("\n0,plain") + 1]
    parts = [part.read_text() for part in sorted(tmp_path.glob("lines/*.csv"))]
    assert len(parts) > 1 and all(part.startswith(header) for part in parts)
    assert header + "".join(part.removeprefix(header) for part in parts) == expected
    exported = processed_table.read_export(spark, str(tmp_path / "lines"))
    assert (rows(exported.rows), exported.names) == (
        rows(processed.rows),
        processed.names,
    )


def test_export_plan_does_not_grow_with_vocabulary_size(spark, tmp_path, monkeypatch):
    plans = []
    original_write_text = DataFrameWriter.text

    def spy_write_text(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    for size in 10, 25_000:
        input_rows = [(1, [0, size - 1]), (2, []), (3, [4, 5])]
        df = create_small_df(spark, input_rows, "id int, indicators array<int>")
        path = str(tmp_path / str(size))
        indicator_csv.write_indicator_csv(df, [f"x_{n}" for n in range(size)], path)
        base_schema = df.drop("indicators").schema
        assert (
            rows(indicator_csv.read_indicator_csv(spark, path, base_schema, size))
            == input_rows
        )
    assert len(plans[1]) < 1.1 * len(plans[0])


def test_export_of_empty_table_writes_header_only(spark, tmp_path):
    processed_table.export_table(table(spark, "subscribers", []), str(tmp_path))
    assert [part.read_text()[:19] for part in tmp_path.glob("*.csv")] == [
        "line_no,customerid,"
    ]
    assert processed_table.read_export(spark, str(tmp_path)).rows.isEmpty()
