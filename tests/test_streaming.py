"""Test exactly-once processing of late and duplicate rows across stream restarts and crashes."""

import shutil
import time
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.plans import streams
from holdfast.plans.scoring import published_model
from holdfast.sources.sinks import BatchSink
from holdfast.sources.tables import read_table, stream_table, table_path
from holdfast.streaming import base
from holdfast.streaming.monitoring import (
    ApiHealthStream,
    PositiveRateStream,
    ServiceAlertStream,
    create_clock_stream,
)
from holdfast.streaming.risk import ConfirmedChurnStream, CurrentRiskStream
from holdfast.streaming.scoring import ReportScoringStream, RequestScoringStream
from tests.support import (
    LOYAL_RECORD,
    RISKY_RECORD,
    make_cancellation,
    get_parquet_mtimes,
    prediction,
    make_report_row,
    make_request,
    rows,
    table,
)


@pytest.fixture(scope="module")
def model(spark, small_data):
    return published_model(spark, small_data)


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_source(name, records):
        input_path = table_path(str(tmp_path), name)
        table(spark, name, records).coalesce(1).write.mode("append").parquet(input_path)
        return stream_table(spark, str(tmp_path), name)

    return append_to_source


@pytest.fixture
def follow(spark, tmp_path, deliver):
    def run(make_job, name, *batches):
        for batch in batches:
            job = make_job(spark, str(tmp_path / "output"))
            job.catch_up(deliver(name, batch))
        return job

    return run


def make_log_line(
    line_id, hour, event="request_finished", status=200, duration=100.0, path="/predict"
):
    return {
        "line_id": line_id,
        "logged_at": datetime(2026, 3, 8, hour, 30),
        "event_name": event,
        "url_path": path,
        "status_code": status,
        "duration_ms": duration,
    }


def test_each_request_is_processed_exactly_once(follow, model):
    first = [
        make_request(1, RISKY_RECORD),
        make_request(1, RISKY_RECORD),
        make_request(2, "{"),
    ]
    second = [
        make_request(2, "{"),
        make_request(3, [LOYAL_RECORD, RISKY_RECORD], received_at="2020-01-01"),
    ]
    job = follow(
        partial(RequestScoringStream, model=model),
        "predict_requests",
        first,
        second,
        first,
    )
    assert rows(job.read(), "request_id", "predictions", "error") == [
        (1, ["Yes"], None),
        (2, None, "Malformed JSON"),
        (3, ["No", "Yes"], None),
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "corrections first"])
def test_corrections_supersede_originals_regardless_of_arrival_order(
    follow, model, order
):
    originals = [
        make_report_row(1, "a"),
        make_report_row(2, "b"),
        make_report_row(3, None),
    ]
    corrections = [
        make_report_row(4, "a", hour=5, record=LOYAL_RECORD),
        make_report_row(5, "b", gender="?"),
    ]
    batches = [originals, corrections][::order]
    job = follow(
        partial(ReportScoringStream, model=model), "crm_reports", *batches, originals
    )
    assert rows(job.read(), "customerid", "line_no", "churn") == [
        ("a", 4, 0),
        ("b", 5, None),
    ]
    assert rows(job.quarantined(), "line_no", "bad_fields") == [
        (3, ["customerid"]),
        (5, ["gender"]),
    ]


def test_stale_prediction_does_not_overwrite_newer_one(follow):
    first = [
        prediction(5, "a", "2025-06-09", 1, None),
        prediction(6, "b", "2025-06-02", 0, 0.1),
    ]
    late = [
        prediction(7, "a", "2025-06-02", 0, 0.2),
        prediction(8, "b", "2025-06-02", 1, 0.9),
    ]
    job = follow(
        CurrentRiskStream,
        "inference_log",
        first,
        [*late, prediction(9, None, "2025-06-02")],
        first,
    )
    assert [row[:4] for row in rows(job.read())] == [
        ("a", 5, 1, None),
        ("b", 8, 1, 0.9),
    ]


@pytest.mark.parametrize(
    "is_written", [True, False], ids=["after writing", "before writing"]
)
def test_failed_batch_is_counted_once_after_restart(follow, tmp_path, is_written):
    class CrashingStream(PositiveRateStream):
        def absorb(self, batch, batch_id):
            if is_written:
                super().absorb(batch, batch_id)
            else:
                batch.collect()
            raise ConnectionError("lost before the checkpoint")

    first = [
        prediction(1, "a", "2025-01-06", 1, 0.75),
        prediction(2, None, "2025-09-01", 0),
    ]
    with pytest.raises(StreamingQueryException):
        follow(CrashingStream, "inference_log", first)
    written_files = get_parquet_mtimes(tmp_path / "output")
    job = follow(
        PositiveRateStream,
        "inference_log",
        [prediction(3, "a", "2025-01-06", 0, 0.25)],
        first,
    )
    assert rows(job.read()) == [
        (date(2025, 1, 6), 2, 1, 0.5, 0.5),
        (date(2025, 9, 1), 1, 0, 0, None),
    ]
    assert bool(written_files) == is_written
    assert (
        not written_files
        or get_parquet_mtimes(tmp_path / "output" / "days" / "batch_id=0")
        == written_files
    )


def test_crash_between_table_writes_loses_no_data(
    spark, tmp_path, deliver, monkeypatch
):
    def run_stream(cancellations, predictions):
        job = ConfirmedChurnStream(spark, str(tmp_path / "output"))
        input_streams = deliver("cancellations", cancellations), deliver(
            "inference_log", predictions
        )
        return job.catch_up(job.events(*input_streams))

    def fail_on_cancellation_write(sink, changes, batch_id, write=BatchSink.write):
        if "cancel_id" in changes.columns:
            raise ConnectionError
        write(sink, changes, batch_id)

    churn_prediction = prediction(1, "a", "2025-03-30", 1)
    run_stream([make_cancellation(1, "a", "2025-03-31")], [])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchSink, "write", fail_on_cancellation_write)
        run_stream([make_cancellation(2, "a", "2025-04-01")], [churn_prediction])
    assert rows(run_stream([], [churn_prediction]), "cancel_id", "n_warnings") == [
        (1, 1),
        (2, 1),
    ]


def test_large_batch_join_scales_up_shuffle_partitions(
    spark, tmp_path, deliver, monkeypatch
):
    def spy_write(sink, changes, batch_id, write=BatchSink.write):
        partition_counts.append(
            int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        write(sink, changes, batch_id)

    partition_counts = []
    monkeypatch.setattr(base, "_ROWS_PER_TASK", 2)
    monkeypatch.setattr(BatchSink, "write", spy_write)
    for cancel_id, ids in (1, range(19)), (2, range(19, 42)):
        job = ConfirmedChurnStream(spark, str(tmp_path / "output"))
        cancellations = deliver(
            "cancellations", [make_cancellation(cancel_id, "a", "2025-03-31")]
        )
        predictions = deliver(
            "inference_log", [prediction(n, "a", "2025-03-30", 1) for n in ids]
        )
        job.catch_up(job.events(cancellations, predictions))
    assert partition_counts == [10, 10, 12, 12]
    assert rows(job.read(), "cancel_id", "n_warnings") == [(1, 42), (2, 42)]
    assert spark.catalog.listTables("global_temp", "batch_*") == []


def test_inconsistent_output_and_checkpoint_are_rejected(spark, tmp_path, deliver):
    def run_stream(output_dir, prediction_id):
        stream = deliver(
            "inference_log",
            [prediction(prediction_id, f"c{prediction_id}", "2025-06-02")],
        )
        return CurrentRiskStream(spark, str(output_dir)).catch_up(stream)

    def copy_output(name, exclude):
        return shutil.copytree(
            output, tmp_path / name, ignore=shutil.ignore_patterns(exclude)
        )

    output = tmp_path / "output"
    run_stream(output, 0)
    stale_output = copy_output("outdated", exclude="risk")
    run_stream(output, 1)
    assert run_stream(output, 2).count() == 3

    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        run_stream(copy_output("forgetful", exclude="checkpoint"), 3)
    with pytest.raises(FileNotFoundError, match="lost batch 1"):
        CurrentRiskStream(
            spark, str(copy_output("gapped", exclude="batch_id=1"))
        ).read()
    shutil.copytree(output / "risk", stale_output / "risk")
    with pytest.raises(StreamingQueryException, match="is past batch 1"):
        run_stream(stale_output, 4)


def test_rows_are_partially_deduplicated_before_shuffle(spark, tmp_path, deliver):
    stream = deliver("inference_log", [prediction(1, "a", "2025-01-06", 1)] * 30_000)
    job = PositiveRateStream(spark, str(tmp_path / "output"))
    query = job.start(stream, availableNow=True)
    query.awaitTermination()
    assert rows(job.read(), "n") == [(1,)]
    (state,) = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_deduplication_state_expires_without_dropping_late_rows(
    spark, tmp_path, deliver
):
    job = PositiveRateStream(spark, str(tmp_path / "output"))
    for i, day in enumerate(["2025-06-02", "2001-01-01"]):
        time.sleep(i)
        stream = deliver("inference_log", [prediction(i, "a", day)] * 2)
        query = job.start(stream, remember="1 second", availableNow=True)
        query.awaitTermination()
    assert rows(job.read(), "n") == [(1,), (1,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal < 2


def test_late_log_lines_update_hourly_aggregates(follow):
    first = [
        make_log_line(1, 2, "request_started", None, None),
        make_log_line(2, 2),
        make_log_line(3, 20, path="/"),
    ]
    late = [
        make_log_line(2, 2),
        make_log_line(4, 2, "request_failed", None, 2500.0),
        make_log_line(5, 9, "other"),
    ]
    assert rows(follow(ApiHealthStream, "api_log", first, late).read()) == [
        (datetime(2026, 3, 8, 2), 1, 2, 1, "critical", 2500.0, "critical"),
        (datetime(2026, 3, 8, 20), 0, 1, 0, "ok", None, "ok"),
    ]


def collect_notifications(job):
    notifications_df = job.notices().withColumn("hour", F.hour("hour_start"))
    return rows(
        notifications_df,
        "metric",
        "hour",
        "revision",
        "previous_status",
        "status",
        "recipients",
    )


def test_late_log_lines_raise_escalate_and_clear_alerts_with_one_notification_each(
    follow,
):
    def make_start_events(hour, n_lines):
        line_ids = range(100 * hour, 100 * hour + n_lines)
        return [
            make_log_line(line_id, hour, "request_started", None, None)
            for line_id in line_ids
        ]

    # Hour 2 initially appears to have no traffic, and hour 4 is still incomplete.
    first = [
        *make_start_events(1, 10),
        *make_start_events(3, 10),
        *make_start_events(4, 1),
        make_log_line(1, 1, duration=900.0),
    ]
    late = [*make_start_events(2, 3), make_log_line(2, 1, status=500, duration=2500.0)]
    job = follow(
        ServiceAlertStream, "api_log", first, late, [*first, *make_start_events(2, 10)]
    )
    assert collect_notifications(job) == [
        ("error_rate", 1, 1, "ok", "critical", None),
        ("latency", 1, 1, "ok", "alert", None),
        ("latency", 1, 2, "alert", "critical", ["ml", "infra"]),
        ("volume", 2, 1, "ok", "critical", ["ml", "infra"]),
        ("volume", 2, 2, "critical", "alert", None),
        ("volume", 2, 3, "alert", "ok", None),
    ]
    assert rows(job.read(), "metric", "status", "deadline_days") == [
        ("error_rate", "critical", None),
        ("latency", "critical", 0),
    ]


def test_clock_alerts_once_on_stalled_log_and_late_lines_clear_alert(
    spark, tmp_path, deliver
):
    output = str(tmp_path / "output")

    def get_active_alerts(now=None):
        alerts_df = streams.follow_service_alerts(spark, str(tmp_path), output, now)
        return rows(alerts_df.select("metric", F.hour("hour_start"), "status"))

    deliver("api_log", [make_log_line(1, 1, "request_started", None, None)])
    assert get_active_alerts() == []
    # Hour 3 has ended, but one minute of its grace period for late lines remains.
    assert get_active_alerts("2026-03-08T04:14") == [("volume", 2, "critical")]
    deliver("api_log", [make_log_line(2, 2, "request_started", None, None)])
    assert get_active_alerts("2026-03-08T04:15") == [("volume", 3, "critical")]
    assert [
        notification[1:5]
        for notification in collect_notifications(ServiceAlertStream(spark, output))
    ] == [
        (2, 1, "ok", "critical"),
        (2, 2, "critical", "ok"),
        (3, 1, "ok", "critical"),
    ]


def test_clock_stream_emits_utc_regardless_of_session_time_zone(spark):
    ticks, deadline = [], time.monotonic() + 60
    writer = create_clock_stream(spark).writeStream.foreachBatch(
        lambda batch, _: ticks.extend(rows(batch))
    )
    query = writer.trigger(processingTime="1 second").start()
    while not ticks and time.monotonic() < deadline:
        query.awaitTermination(0.3)
    query.stop()
    assert abs(ticks[0][0].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


@pytest.mark.parametrize(
    "is_told", [True, False], ids=["after the notices", "before them"]
)
def test_notification_is_written_exactly_once_after_crash(follow, monkeypatch, is_told):
    def fail_on_notification_write(sink, changes, batch_id, write=BatchSink.write):
        if is_told or "revision" not in changes.columns:
            write(sink, changes, batch_id)
        if "revision" in changes.columns:
            raise ConnectionError

    slow_requests = [make_log_line(1, 2, duration=2500.0)]
    assert (
        follow(ServiceAlertStream, "api_log", [make_log_line(9, 1, "other")])
        .read()
        .isEmpty()
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchSink, "write", fail_on_notification_write)
        follow(ServiceAlertStream, "api_log", slow_requests)
    job = follow(ServiceAlertStream, "api_log", slow_requests)
    assert collect_notifications(job) == [
        ("latency", 2, 1, "ok", "critical", ["ml", "infra"])
    ]


def test_cancellations_join_predictions_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    batches = [
        (
            [make_cancellation(1, "a", "2025-03-31"), make_cancellation(2, "a", None)],
            [],
        ),
        (
            [],
            [prediction(1, "a", "2025-03-30", 1), prediction(2, "b", "2025-08-01", 0)],
        ),
        (
            [
                make_cancellation(1, "a", "2025-03-31"),
                make_cancellation(3, "b", "2025-08-31"),
            ],
            [prediction(1, "a", "2025-03-30", 1), prediction(3, "a", "2025-03-01", 1)],
        ),
    ]
    for cancellations, predictions in batches:
        job = ConfirmedChurnStream(spark, str(tmp_path / "output"))
        job.catch_up(
            job.events(
                deliver("cancellations", cancellations),
                deliver("inference_log", predictions),
            )
        )
    assert rows(job.read()) == [
        (1, "a", date(2025, 3, 31), 2, 2, datetime(2025, 3, 1)),
        (3, "b", date(2025, 8, 31), 1, 0, None),
    ]


def test_live_feed_emits_each_closed_window_once(spark, tmp_path, deliver):
    for batch in (
        [make_log_line(1, 2)],
        [make_log_line(1, 2), make_log_line(2, 2, status=500), make_log_line(3, 4)],
        [make_log_line(4, 2), make_log_line(5, 6), make_log_line(6, 3)],
    ):
        deliver("api_log", batch)
        feed_df = streams.follow_live_health(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert rows(
        feed_df, "window_start", "n_ended", "n_errors", "state", "n_dropped"
    ) == [
        (datetime(2026, 3, 8, 2), 2, 1, "emitted", 1),
        (datetime(2026, 3, 8, 3), None, None, "missed", 1),
        (datetime(2026, 3, 8, 4), 1, 0, "emitted", 0),
        (datetime(2026, 3, 8, 6), 1, 0, "open", 0),
    ]


@pytest.mark.parametrize(
    "kind",
    [
        CurrentRiskStream,
        PositiveRateStream,
        ApiHealthStream,
        ReportScoringStream,
        ConfirmedChurnStream,
    ],
)
def test_small_batch_writes_few_rows_regardless_of_history_size(
    spark, medium_data, tmp_path, model, kind
):
    name = {ApiHealthStream: "api_log", ReportScoringStream: "crm_reports"}.get(
        kind, "inference_log"
    )
    source_df = read_table(spark, medium_data, name)
    key = source_df.columns[0]
    is_new = col(key).isin([row_id for (row_id,) in rows(source_df, key)[-60:]])
    input_dir = str(tmp_path)
    output = tmp_path / "output"
    cancellations_df = read_table(spark, medium_data, "cancellations")
    cancellations_df.write.parquet(table_path(input_dir, "cancellations"))
    job = kind(spark, str(output), *([model] if kind is ReportScoringStream else []))

    def process_and_count_output_rows(batch_df):
        batch_df.write.mode("append").parquet(table_path(input_dir, name))
        stream = stream_table(spark, input_dir, name)
        if kind is ConfirmedChurnStream:
            stream = kind.events(
                stream_table(spark, input_dir, "cancellations"), stream
            )
        job.catch_up(stream)
        return sum(
            pq.read_metadata(path).num_rows for path in get_parquet_mtimes(output)
        )

    initial_count = process_and_count_output_rows(source_df.filter(~is_new))
    assert (
        0
        < process_and_count_output_rows(source_df.filter(is_new)) - initial_count
        <= min(3 * 60, initial_count / 2)
    )


def test_single_file_table_can_be_streamed(spark, small_data, tmp_path):
    first_df, rerun_df = (
        streams.follow_risk(spark, small_data, str(tmp_path)) for _ in range(2)
    )
    assert not first_df.isEmpty()
    assert rerun_df.inputFiles() == first_df.inputFiles()
