"""Tests that a purge removes only expired and erased-customer rows and resumes after a failure."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from holdfast.jobs.purge import purge_history
from holdfast.operators import joins
from holdfast.sources.tables import read_table
from tests.support import make_cancellation, get_parquet_mtimes, prediction, rows, table

AS_OF = date(2026, 4, 1)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
RETAINED_ROWS = [
    prediction(1, "a", "2025-04-01"),
    prediction(1, "a", "2025-04-01"),
    prediction(2, None, "2025-04-02"),
    prediction(3, "a", "2099-01-01"),
]
PURGED_ROWS = [
    prediction(4, "a", "2025-03-31 23:59:59.999999"),
    prediction(5, "gone", "2025-03-01"),
    *[
        prediction(6 + n, customer_id, "2025-04-09")
        for n, customer_id in enumerate(["gone", "A", "a ", ""])
    ],
]
EXPECTED_PURGE_REPORT = [
    ("cancellations", MARCH, 1, 1, 0, 0, 0),
    ("cancellations", APRIL, 1, 0, 0, 1, 1),
    ("inference_log", MARCH, 2, 2, 0, 0, 0),
    ("inference_log", APRIL, 7, 0, 4, 3, 1),
    ("inference_log", date(2099, 1, 1), 1, 0, 0, 1, 1),
]


@pytest.fixture
def accounts(spark):
    return table(spark, "crm_accounts", [{"customerid": "a"}])


@pytest.fixture
def history(spark):
    cancellations = [
        make_cancellation(1, "a", None, "2025-03-05"),
        make_cancellation(2, "a", APRIL, "2025-03-05"),
    ]
    return {
        "inference_log": table(spark, "inference_log", RETAINED_ROWS + PURGED_ROWS),
        "cancellations": table(spark, "cancellations", cancellations),
    }


def test_purge_reconciles_row_counts_and_is_idempotent(
    spark, history, accounts, tmp_path
):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    assert (
        rows(purge_history(history, accounts, AS_OF, first_path))
        == EXPECTED_PURGE_REPORT
    )
    parquet_files = map(
        str, get_parquet_mtimes(tmp_path / "first" / "inference_log.parquet")
    )
    assert rows(spark.read.parquet(*parquet_files)) == rows(
        table(spark, "inference_log", RETAINED_ROWS)
    )

    purged_tables = {name: read_table(spark, first_path, name) for name in history}
    second_report_df = purge_history(purged_tables, accounts, AS_OF, second_path)
    assert rows(second_report_df, "n_before", "n_kept") == [(1, 1), (1, 1), (3, 3)]
    with pytest.raises(FileExistsError, match="another purge"):
        purge_history(history, accounts, AS_OF, first_path, months=1)


def test_failed_purge_resumes_on_rerun(history, accounts, tmp_path):
    failing_score = when(col("prediction_id") == 3, raise_error(lit("stop"))).otherwise(
        0.5
    )
    failing_history = history | {
        "inference_log": history["inference_log"].withColumn("score", failing_score)
    }
    with pytest.raises(PySparkException):
        purge_history(failing_history, accounts, AS_OF, str(tmp_path))
    assert not (tmp_path / "inference_log.parquet").exists()
    mtimes_before = get_parquet_mtimes(tmp_path / "cancellations.parquet")
    assert (
        rows(purge_history(history, accounts, AS_OF, str(tmp_path)))
        == EXPECTED_PURGE_REPORT
    )
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / "cancellations.parquet") == mtimes_before
    )


@pytest.mark.parametrize("hot", ["POOL", "0", None])
def test_anti_join_avoids_skew_when_erased_keys_exceed_broadcast_limit(
    spark, many_partitions, monkeypatch, hot
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 100)
    customer_id = when(col("id") % 3 == 0, hot).otherwise(col("id").cast("string"))
    log_df = spark.range(30_000, numPartitions=8).withColumn("customerid", customer_id)
    erased_df = spark.range(0, 30_000, 2).select(
        col("id").cast("string").alias("customerid")
    )
    retained_df = joins.anti_join_keys(log_df, erased_df)
    partition_sizes = [
        n for _, n in rows(retained_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == (10_000 if hot == "0" else 20_000)
    assert max(partition_sizes) < 4_000
