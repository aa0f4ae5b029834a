"""Test extract loading and atomic, idempotent result writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from holdfast.runtime import new_scratch_path, get_shared_dir, create_small_df
from holdfast.sources import files
from holdfast.sources.extract import Source, load_extract
from holdfast.sources.formats import write_files
from holdfast.sources.result_folder import ResultFolder
from holdfast.sources.sinks import BatchSink, SnapshotStore, append_new_keys
from tests.support import customer, get_parquet_mtimes, rows, table

# Synthetic values that CSV readers and writers often corrupt.
EDGE_CASE_STRINGS = [
    *(
        " padded\t",
        " ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "#hash",
        "null",
        "Débito 😀",
    ),
    *(
        "two\nlines",
        "windows\r\nbreak",
        "lone\rreturn",
        "\n",
        "ends in a break\n",
        "x" * 50_000,
    ),
]
MON, TUE, WED = (date(2025, 6, day) for day in (2, 3, 4))


@pytest.fixture
def entries(spark):
    return lambda *values: create_small_df(
        spark, values, "day date, id int, version int"
    )


@pytest.fixture
def failing(entries):
    """Return a DataFrame that fails partway through a write, after some rows are written."""
    failing_version = when(col("id") == 2, raise_error(lit("stop"))).otherwise(
        col("version")
    )
    return (
        entries((MON, 1, 9), (TUE, 2, 9))
        .checkpoint()
        .withColumn("version", failing_version)
    )


def test_values_round_trip_through_csv_and_landing_copy(spark, tmp_path):
    records = [
        customer(line_no=i, contract=text, churn=text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, ""])
    ]
    missing_source, source, landing = (
        Source(str(tmp_path / name)) for name in ("absent", "source", "landing")
    )
    write_files(table(spark, "subscribers", records), source.path, "csv")

    extract_df = load_extract(spark, [missing_source, source], landing)
    expected = [
        (i, text, text, 195.0) for i, text in enumerate([*EDGE_CASE_STRINGS, None])
    ]
    assert rows(extract_df, "line_no", "contract", "churn", "totalcharges") == expected
    assert rows(load_extract(spark, [missing_source], landing)) == rows(extract_df)


def test_header_accepts_arbitrary_columns_case_insensitively(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"TotalCharges,Tenure\r\n10.5,3\r\n ,0\r\njunk,1\r\n"
    )
    (tmp_path / "b.csv").write_bytes(b"region,code\nnorth,01\n")
    assert rows(load_extract(spark, [Source(str(tmp_path / "a.csv"))])) == [
        (0, 0),
        (0, 1),
        (10.5, 3),
    ]
    assert rows(load_extract(spark, [Source(str(tmp_path / "b.csv"))])) == [
        ("north", "01")
    ]


def test_single_csv_is_parsed_once_into_multiple_landing_files(spark, tmp_path):
    source = tmp_path / "source.csv"
    source.write_text("tenure\n" + "".join(f"{n}\n" for n in range(100)))
    extract_df = load_extract(
        spark, [Source(str(source))], Source(str(tmp_path / "landing"))
    )
    assert len(extract_df.inputFiles()) > 1
    assert all("/landing/" in path for path in extract_df.inputFiles())
    assert rows(extract_df) == list(zip(range(100)))


def test_failed_landing_copy_only_logs_warning(spark, tmp_path, caplog):
    source = tmp_path / "source.csv"
    source.write_text("tenure\n4\n")
    unwritable_landing = Source(str(source / "landing"))
    assert rows(load_extract(spark, [Source(str(source))], unwritable_landing)) == [
        (4,)
    ]
    assert "Could not copy" in caplog.text


def test_loading_fails_without_any_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_extract(spark, [Source(str(tmp_path / "nowhere"))])


def test_partition_overwrite_preserves_other_partitions_and_deletes_no_files(
    spark, tmp_path, entries
):
    result = ResultFolder(spark, str(tmp_path), "day")
    result.replace(entries((MON, 1, 1), (TUE, 2, 1), (WED, 3, 1), (None, 4, 1)))
    original_filenames = {path.name for path in get_parquet_mtimes(tmp_path)}
    original_mtimes = get_parquet_mtimes(tmp_path / f"day={WED}")
    result.replace(entries((MON, 1, 2)), [TUE])
    assert rows(result.read()) == [(MON, 1, 2), (WED, 3, 1), (None, 4, 1)]
    assert rows(spark.read.parquet(str(tmp_path)), "day", "id", "version") == rows(
        result.read()
    )
    assert rows(result.read([TUE])) == []
    assert get_parquet_mtimes(tmp_path / f"day={WED}") == original_mtimes
    assert original_filenames < {path.name for path in get_parquet_mtimes(tmp_path)}


def test_failed_overwrite_preserves_existing_result(spark, tmp_path, entries, failing):
    result = ResultFolder(spark, str(tmp_path))
    result.replace(entries((MON, 1, 1)))
    with pytest.raises(PySparkException):
        result.replace(failing)
    assert (
        rows(result.read()) == rows(spark.read.parquet(str(tmp_path))) == [(MON, 1, 1)]
    )


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path, entries, failing):
    sink = BatchSink(spark, str(tmp_path))
    sink.write(entries((MON, 1, 1)), 0)
    with pytest.raises(PySparkException):
        sink.write(failing, 1)
    assert rows(spark.read.parquet(str(tmp_path))) == [(MON, 1, 1, 0)]
    for version in 2, 3:
        sink.write(entries((MON, 1, version)), 1)
    assert rows(sink.read()) == [(MON, 1, 1), (MON, 1, 2)]
    assert rows(sink.read(range(1))) == [(MON, 1, 1)]


def test_snapshot_commits_only_after_all_tables_are_written(
    spark, tmp_path, entries, failing
):
    snapshots = SnapshotStore(spark, str(tmp_path), ["left", "right"])
    with pytest.raises(FileNotFoundError):
        snapshots.read("left")
    snapshots.write(left=entries((MON, 1, 1)), right=entries())
    updated_df = snapshots.read("left").withColumn("version", col("version") + 1)
    with pytest.raises(PySparkException):
        snapshots.write(left=updated_df, right=failing)
    assert (rows(snapshots.read("left")), rows(snapshots.read("right"))) == (
        [(MON, 1, 1)],
        [],
    )
    snapshots.write(left=updated_df, right=entries())
    assert rows(spark.read.parquet(f"{snapshots.current()}/left")) == [(MON, 1, 2)]


def test_repeated_append_inserts_only_new_keys(spark, tmp_path, entries):
    path = str(tmp_path / "table")
    append_new_keys(
        entries((MON, 1, 1), (MON, 1, 1), (None, 2, 1)), path, ["day", "id"]
    )
    append_new_keys(
        entries((MON, 1, 2), (None, 2, 2), (TUE, 1, 2)), path, ["day", "id"]
    )
    assert rows(spark.read.parquet(path)) == [(MON, 1, 1), (TUE, 1, 2), (None, 2, 1)]


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.write_bytes(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, path, b"second")
    assert files.read_bytes(spark, path) == b"first"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (new_scratch_path(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
