"""Streaming metrics and alerts for the scoring service and its predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from holdfast.functions.labels import OK
from holdfast.functions.periods import (
    day_of,
    epoch_hours,
    epoch_seconds,
    epoch_to_timestamp,
)
from holdfast.operators.alerting import detect_status_changes, with_response
from holdfast.operators.records import get_latest_records
from holdfast.operators.service_health import (
    finalize_health,
    merge_health,
    aggregate_partial_health,
    extract_request_events,
    response_checks,
    summarize_health,
    volume_checks,
)
from holdfast.streaming.base import TableStream

DEFAULT_GRACE = "15 minutes"

_ALERT_KEY = ["metric", "hour_start"]


class ApiHealthStream(TableStream):
    """Tracks hourly request volume, errors and latency, including late-arriving log lines."""

    identity = ("line_id",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._hours = self._sink("hours")

    def narrow(self, stream: DataFrame) -> DataFrame:
        return (
            extract_request_events(stream)
            .withColumn("hour", epoch_hours("logged_at"))
            .drop("logged_at")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.write(aggregate_partial_health(batch, "hour"), batch_id)

    def read(self) -> DataFrame:
        hourly = finalize_health(merge_health(self._hours.read(), "hour"))
        return hourly.select(
            epoch_to_timestamp("HOUR", "hour").alias("hour_start"), *hourly.columns[1:]
        )


class ServiceAlertStream(ApiHealthStream):
    """Emits one on-call notification per status change in an hour's latency, errors or volume.

    Late log lines can raise, escalate or clear the alert for a past hour, and each change is a
    separate notification. Each batch writes its notifications to one directory under ``notices``
    for a paging system to consume.

    An hour's volume is evaluated once the log contains a later hour. That never happens if logging
    stops, so detecting such an outage requires a ``clock``.

    Args:
        spark: The Spark session.
        output_dir: The directory for the tables and the checkpoint.
        clock: A stream with the UTC time in a ``now`` column, such as ``create_clock_stream``
            returns. Runs that share an output directory must either all set it or all omit it.
        grace: How long after the end of an hour the clock waits for that hour's log lines.
    """

    # Clock ticks have a null line id, so deduplication keeps one tick per hour.
    identity = ("line_id", "hour")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        clock: DataFrame | None = None,
        grace: str = DEFAULT_GRACE,
    ) -> None:
        super().__init__(spark, output_dir)
        self._notices = self._sink("notices")
        self._clock = clock
        self._grace = grace

    def narrow(self, stream: DataFrame) -> DataFrame:
        events = super().narrow(stream)
        if self._clock is None:
            return events
        clock_hour = epoch_hours(col("now") - expr(f"interval {self._grace}"))
        ticks = self._clock.select(clock_hour.alias("hour"))
        return events.unionByName(ticks, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        super().absorb(batch, batch_id)
        partials = self._hours.read(range(batch_id + 1))
        updated_hours = self._hours.read(range(batch_id, batch_id + 1)).select("hour")
        merged = merge_health(partials.join(updated_hours, "hour", "left_semi"), "hour")
        checks = response_checks(merged).unionByName(volume_checks(partials))
        history = (
            self._notices.read(range(batch_id)) if self._notices.is_started() else None
        )
        self._notices.write(
            with_response(detect_status_changes(checks, history, _ALERT_KEY)), batch_id
        )

    def notices(self) -> DataFrame:
        """Return all notifications so far, each with the ``value`` that triggered it."""
        return self._notices.read()

    def read(self) -> DataFrame:
        """Return the active alerts with their playbook responses."""
        active = get_latest_records(self.notices(), _ALERT_KEY, ["revision"]).filter(
            col("status") != OK
        )
        return active.drop("value", "previous_status", "revision")


class PositiveRateStream(TableStream):
    """Tracks the daily positive prediction rate and mean score, including late-arriving rows."""

    identity = ("prediction_id",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._days = self._sink("days")

    def narrow(self, stream: DataFrame) -> DataFrame:
        day = day_of("scored_at").alias("scored_on")
        return stream.select("prediction_id", day, "churn", "score")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        daily_totals = batch.groupBy("scored_on").agg(
            count("*").alias("n"),
            count_if(col("churn") == 1).alias("n_positive"),
            count("score").alias("n_scores"),
            F.sum("score").alias("score_sum"),
        )
        self._days.write(daily_totals, batch_id)

    def read(self) -> DataFrame:
        by_day = self._days.read().groupBy("scored_on")
        return by_day.agg(
            F.sum("n").alias("n"),
            F.sum("n_positive").alias("n_positive"),
            (F.sum("n_positive") / F.sum("n")).alias("positive_rate"),
            try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("mean_score"),
        )


def create_clock_stream(spark: SparkSession) -> DataFrame:
    """Create a stream of the UTC time as ``now``, for a long-running ``ServiceAlertStream``."""
    ticks = spark.readStream.format("rate").load()
    return ticks.select(
        epoch_to_timestamp("SECOND", unix_seconds("timestamp")).alias("now")
    )


def stream_live_health(
    log: DataFrame, window: str = "1 hour", lateness: str = "10 minutes"
) -> DataFrame:
    """Stream service health metrics, emitting each window once, ``lateness`` after it ends.

    Use this feed for paging: its state is bounded and it reads no stored history. Log lines that
    arrive after their window was emitted are dropped, but ``ApiHealthStream`` still counts them.
    """
    return _aggregate_health_by_window(
        _events_with_event_time(log).withWatermark("instant", lateness), window
    )


def reconcile_feed(
    feed: DataFrame, log: DataFrame, window: str, lateness: str
) -> DataFrame:
    """Return each window of ``log`` with its ``state`` and dropped-line count in the live ``feed``.

    An ``emitted`` window has the metrics that were emitted, and an ``open`` window has its metrics
    so far. A ``missed`` window closed before any of its lines arrived, so its metrics are null.
    """
    events = _events_with_event_time(log)
    watermark = events.agg(F.max("instant") - expr(f"interval {lateness}")).scalar()
    start = timestamp_seconds(epoch_seconds("window_start"))
    metric_columns = feed.drop("window_start").columns

    def as_struct(health: DataFrame, name: str) -> DataFrame:
        return health.select("window_start", struct(*metric_columns).alias(name))

    def line_count(name: str) -> Column:
        return zeroifnull(col(name)["n_started"] + col(name)["n_ended"])

    is_open = start + expr(f"interval {window}") > watermark
    state = when(isnotnull("sent"), "emitted").when(is_open, "open").otherwise("missed")
    return (
        as_struct(_aggregate_health_by_window(events, window), "logged")
        .join(as_struct(feed, "sent"), "window_start", "left")
        .withColumn("shown", coalesce("sent", when(is_open, col("logged"))))
        .withColumns(
            {"state": state, "n_dropped": line_count("logged") - line_count("shown")}
        )
        .select("window_start", "shown.*", "state", "n_dropped")
    )


def _events_with_event_time(log: DataFrame) -> DataFrame:
    # Watermarks need a TIMESTAMP column. Building it from epoch seconds makes it independent of
    # the session time zone.
    event_time = timestamp_seconds(epoch_seconds("logged_at"))
    return (
        extract_request_events(log).withColumn("instant", event_time).drop("logged_at")
    )


def _aggregate_health_by_window(events: DataFrame, window: str) -> DataFrame:
    # Unlike dropDuplicates, groupBy merges duplicate lines map-side, before the shuffle.
    deduped = events.groupBy(
        F.window("instant", window), *events.drop("instant").columns
    ).count()
    windows = summarize_health(deduped, col("window"))
    start = epoch_to_timestamp("SECOND", unix_seconds("window.start"))
    return windows.select(start.alias("window_start"), *windows.columns[1:])
