"""Tests that the weekly jobs give the same results when rerun, interrupted or run incrementally."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from holdfast.jobs import weekly
from holdfast.operators.joins import join_summary
from holdfast.plans import scoring, scoring_sql
from holdfast.sources.tables import read_table
from tests.support import (
    LOYAL_RECORD,
    MONDAY,
    assert_matches_sql,
    make_cancellation,
    get_parquet_mtimes,
    prediction,
    make_report_row,
    rows,
    table,
)

NEXT_MONDAY = MONDAY + timedelta(7)


@pytest.fixture(scope="module")
def model(spark, small_data):
    return scoring.published_model(spark, small_data)


@pytest.fixture
def tables(spark, tmp_path):
    return weekly.WeeklyTables(spark, str(tmp_path))


@pytest.fixture
def stopped_merge(monkeypatch):
    """Return a context manager that makes the merged accounts write fail and expects the error."""

    def failing_apply_flags(accounts, _):
        return accounts.withColumn("risk_flag", raise_error(lit("stop")).cast("int"))

    @contextmanager
    def inject_merge_failure():
        with monkeypatch.context() as patch, pytest.raises(PySparkException):
            patch.setattr(weekly, "apply_flags", failing_apply_flags)
            yield

    return inject_merge_failure


def test_export_uses_latest_record_even_if_invalid(spark, model, tables):
    report_rows = [
        make_report_row(1, "corrected", hour=2, record=LOYAL_RECORD),
        make_report_row(2, "corrected", hour=1),
        make_report_row(3, "spoiled"),
        make_report_row(4, "spoiled", totalcharges="n/a"),
        make_report_row(5, None),
        make_report_row(6, None),
    ]
    weekly.export_scores(table(spark, "crm_reports", report_rows), model, tables)
    assert rows(tables.exports.read()) == [
        ("corrected", MONDAY, 0, datetime(2025, 6, 2))
    ]
    assert rows(
        tables.export_quarantine.read(), "line_no", "bad_fields", "totalcharges"
    ) == [
        (4, ["totalcharges"], "n/a"),
        (5, ["customerid"], "195.0"),
        (6, ["customerid"], "195.0"),
    ]


def test_rerun_overwrites_only_that_weeks_partition(spark, model, tmp_path):
    tables = weekly.WeeklyTables(spark, str(tmp_path), export_format="json")
    initial_rows = [
        make_report_row(1, "a"),
        make_report_row(2, None),
        make_report_row(3, "a", NEXT_MONDAY),
    ]
    weekly.export_scores(table(spark, "crm_reports", initial_rows), model, tables)
    rerun_reports = table(spark, "crm_reports", [make_report_row(4, "b")])
    weekly.export_scores(
        rerun_reports, model, tables, scored_at=lit("2025-06-03 08:00:00")
    )

    assert rows(
        spark.read.parquet(str(tmp_path / "audit_log")), "customerid", "report_date"
    ) == [
        ("a", NEXT_MONDAY),
        ("b", MONDAY),
    ]
    assert tables.export_quarantine.read().isEmpty()
    assert rows(spark.read.json(str(tmp_path / "exports")), "customerid") == [
        ("a",),
        ("b",),
    ]
    assert len(list(tmp_path.glob("exports/**/*.json"))) == 2
    (export_file,) = tmp_path.glob(f"exports/report_date={MONDAY}/*.json")
    assert (
        json.loads(export_file.read_text())["scored_at"] == "2025-06-03T08:00:00.000000"
    )


def test_every_row_remains_accepted_or_quarantined_after_export(
    spark, small_data, model, tables
):
    reports = read_table(spark, small_data, "crm_reports")
    weekly.validate_reports(reports, tables)
    weekly.export_scores(reports, model, tables)
    accepted = tables.accepted.read()
    quarantined = tables.quarantine.read()
    stored_line_numbers = rows(accepted, "line_no") + rows(quarantined, "line_no")
    assert sorted(stored_line_numbers) == rows(reports, "line_no")
    assert dict(accepted.dtypes)["totalcharges"] == "double"


def test_flag_merge_is_order_independent_and_idempotent(spark, tables):
    manually_flagged_at = datetime(2025, 6, 9)
    accounts = table(
        spark,
        "crm_accounts",
        [
            {"customerid": "a"},
            {"customerid": "b", "risk_flag": 0, "flagged_at": manually_flagged_at},
            {"customerid": "c"},
        ],
    )
    newer_batch = [
        prediction(i, customer_id, "2025-06-09", 1)
        for i, customer_id in enumerate(["a", "b", "stranger", None])
    ]
    for batch in (newer_batch, [prediction(9, "a", "2025-06-02", 0)], newer_batch):
        weekly.merge_predictions(accounts, table(spark, "inference_log", batch), tables)
    assert rows(tables.crm.read("accounts"), "customerid", "risk_flag") == [
        ("a", 1),
        ("b", 0),
        ("c", None),
    ]
    assert rows(spark.read.parquet(tables.unmatched), "customerid") == [
        ("stranger",),
        (None,),
    ]


def test_failed_merge_leaves_accounts_unchanged(spark, tables, stopped_merge):
    accounts = table(spark, "crm_accounts", [{"customerid": "a"}, {"customerid": "b"}])
    first_batch, second_batch = (
        table(spark, "inference_log", [prediction(1, c, MONDAY, 1)]) for c in "ab"
    )
    weekly.merge_predictions(accounts, first_batch, tables)
    with stopped_merge():
        weekly.merge_predictions(accounts, second_batch, tables)
    assert rows(tables.crm.read("accounts"), "risk_flag") == [(1,), (None,)]
    weekly.merge_predictions(accounts, second_batch, tables)
    assert rows(tables.crm.read("accounts"), "risk_flag") == [(1,), (1,)]


def test_skewed_join_key_is_spread_across_partitions_when_too_large_to_broadcast(
    spark, many_partitions
):
    skewed_key = when(col("id") % 3 == 0, "POOL").otherwise(col("id").cast("string"))
    log = spark.range(180_000).withColumn("customerid", skewed_key)
    joined = join_summary(log, log.select("customerid").distinct(), ["customerid"])
    partition_sizes = [n for _, n in rows(joined.groupBy(spark_partition_id()).count())]
    assert sum(partition_sizes) == 180_000
    assert max(partition_sizes) < 50_000


def test_threshold_rollout_reexports_only_open_weeks(spark, model, tables, tmp_path):
    open_week = MONDAY + timedelta(35)
    report_rows = [
        make_report_row(1, "a", record=LOYAL_RECORD),
        make_report_row(
            2, "b", open_week, record=LOYAL_RECORD, contract="One year", tenure=50
        ),
    ]
    reports = table(spark, "crm_reports", report_rows)
    cancellations = table(
        spark, "cancellations", [make_cancellation(1, "a", NEXT_MONDAY)]
    )
    weekly.export_scores(reports, model, tables)
    for _ in range(2):
        threshold, weeks = weekly.roll_out_threshold(
            reports,
            cancellations,
            model,
            tables,
            open_week + timedelta(30),
            lit("2025-08-06"),
            0.7,
        )
    assert threshold < 0.5 and weeks == [open_week]
    exported = spark.read.csv(str(tmp_path / "exports"), header=True)
    assert rows(exported, "customerid", "churn") == [("a", "0"), ("b", "1")]
    assert rows(tables.audit_log.read().drop("score")) == rows(tables.exports.read())


def test_exports_can_be_merged_without_transformation(spark, model, tables):
    weekly.export_scores(
        table(spark, "crm_reports", [make_report_row(1, "a")]), model, tables
    )
    accounts = table(spark, "crm_accounts", [{"customerid": "a"}])
    weekly.merge_predictions(accounts, tables.exports.read(), tables)
    assert rows(tables.crm.read("accounts")) == [("a", None, 1, datetime(2025, 6, 2))]


def test_call_lists_are_partitioned_by_week_and_preserve_ids(spark, tables):
    log_rows = [
        prediction(1, "", MONDAY, score=0.9),
        prediction(2, " a,b ", NEXT_MONDAY, score=0.1),
    ]
    weekly.write_call_lists(table(spark, "inference_log", log_rows), tables)
    assert rows(tables.call_lists.read([MONDAY])) == [(MONDAY, "", 1, 0.9)]
    assert rows(tables.call_lists.read([NEXT_MONDAY]), "customerid") == [(" a,b ",)]


def test_cycle_resumes_after_failure_without_reprocessing_completed_weeks(
    spark, small_data, model, tables, tmp_path, stopped_merge
):
    reports, accounts = (
        read_table(spark, small_data, name) for name in ("crm_reports", "crm_accounts")
    )
    cutoff_week = date(2025, 7, 7)
    assert (
        weekly.run_cycle(
            reports, accounts, model, tables, last_week=cutoff_week
        ).count()
        < 30
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "audit_log")
    initial_ledger = rows(tables.crm.read("ledger"))

    with stopped_merge():
        weekly.run_cycle(reports, accounts, model, tables)
    assert rows(tables.crm.read("ledger")) == initial_ledger

    ledger = weekly.run_cycle(reports, accounts, model, tables)
    assert_matches_sql(ledger, small_data, scoring_sql.WEEKLY_RETENTION_CYCLE)
    final_mtimes = get_parquet_mtimes(tmp_path)
    assert initial_mtimes and initial_mtimes.items() < final_mtimes.items()
    assert rows(weekly.run_cycle(reports, accounts, model, tables)) == rows(ledger)
    assert get_parquet_mtimes(tmp_path) == final_mtimes
