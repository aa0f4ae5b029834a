"""Latency, error rate and request volume of the scoring service, from deduplicated log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    sequence,
    stack,
    try_divide,
    when,
)

from holdfast.functions.labels import AlertThresholds
from holdfast.functions.periods import day_of, epoch_hours, epoch_to_timestamp
from holdfast.operators.ordering import exact_quantiles

# Log event names, the scoring endpoint and the alert thresholds from the monitoring plan.
STARTED = "request_started"
FINISHED = "request_finished"
FAILED = "request_failed"
SCORING_PATH = "/predict"
LATENCY_MS = AlertThresholds(800, 2000)
ERROR_RATE = AlertThresholds(0.01, 0.05)
VOLUME_SHARE = AlertThresholds(0.5, 0.2)

_SKETCH_ACCURACY = 2_000
_MERGEABLE_SKETCH_SIZE = 2_000
_HOURS_PER_SPAN = 10_000


def hourly_latency(log: DataFrame, limits: AlertThresholds = LATENCY_MS) -> DataFrame:
    """Compute the exact hourly p95 latency of the scoring endpoint."""
    timings = _deduplicate_log_lines(
        log.filter(_is_timed_scoring_request()), "duration_ms"
    )
    hourly_p95 = exact_quantiles(timings, ["hour"], "duration_ms", {"p95_ms": 0.95})
    return hourly_p95.select(
        _hour_start(), "n", "p95_ms", limits.above(col("p95_ms")).alias("status")
    )


def hourly_errors(log: DataFrame, limits: AlertThresholds = ERROR_RATE) -> DataFrame:
    """Compute the hourly share of requests that returned a 4xx or 5xx status or crashed."""
    return (
        _deduplicate_log_lines(log.filter(_has_ended()), "event_name", "status_code")
        .groupBy(_hour_start())
        .agg(
            count("*").alias("n"),
            count_if(_has_status(400, 499)).alias("n_4xx"),
            count_if(_has_status(500, 599)).alias("n_5xx"),
            count_if(col("event_name") == FAILED).alias("n_failed"),
            (count_if(_is_error()) / count("*")).alias("error_rate"),
        )
        .withColumn("status", limits.above(col("error_rate")))
    )


def hourly_volume(
    log: DataFrame, trailing_hours: int = 24, limits: AlertThresholds = VOLUME_SHARE
) -> DataFrame:
    """Compare hourly request counts with their trailing mean, including hours with no traffic."""
    started = log.filter(col("event_name") == STARTED)
    hour_range = started.agg(
        epoch_hours(F.min("logged_at")), epoch_hours(F.max("logged_at"))
    )
    counts = _deduplicate_log_lines(started).groupBy("hour").count()
    return _evaluate_volume(counts, hour_range, trailing_hours, limits)


def client_latency(log: DataFrame) -> DataFrame:
    """Count scoring requests per day and client, with approximate p50 and p95 latency."""
    client = coalesce("client_ip", lit("unknown")).alias("client_ip")
    percentiles = percentile_approx("duration_ms", [0.5, 0.95], _SKETCH_ACCURACY)
    return (
        _deduplicate_log_lines(
            log.filter(_is_timed_scoring_request()), client, "duration_ms"
        )
        .groupBy(day_of(_hour_start()).alias("logged_on"), "client_ip")
        .agg(
            count("*").alias("n"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def extract_request_events(log: DataFrame) -> DataFrame:
    """Filter the log to request events and select the columns ``summarize_health`` needs."""
    return log.filter(col("event_name").isin(STARTED, FINISHED, FAILED)).select(
        "line_id",
        "logged_at",
        _has_ended().alias("has_ended"),
        _is_error().alias("is_error"),
        when(_is_timed_scoring_request(), col("duration_ms")).alias("scoring_ms"),
    )


def summarize_health(events: DataFrame, period: Column) -> DataFrame:
    """Compute volume, errors and approximate latency per period from deduplicated request events.

    Uses a single aggregation, so it also works on streaming DataFrames.
    """
    p95 = percentile_approx("scoring_ms", 0.95, _SKETCH_ACCURACY).alias("p95_ms")
    return _with_statuses(events.groupBy(period).agg(*_event_counts(), p95))


def aggregate_partial_health(events: DataFrame, period: str) -> DataFrame:
    """Compute per-period counts and a latency sketch that ``merge_health`` can combine."""
    sketch = kll_sketch_agg_double("scoring_ms", _MERGEABLE_SKETCH_SIZE).alias(
        "latencies"
    )
    return events.groupBy(period).agg(*_event_counts(), sketch)


def merge_health(partials: DataFrame, period: str) -> DataFrame:
    """Merge partial aggregates from ``aggregate_partial_health`` into one row per period."""
    counts = [
        F.sum(name).alias(name) for name in partials.drop(period, "latencies").columns
    ]
    sketch = kll_merge_agg_double("latencies", _MERGEABLE_SKETCH_SIZE).alias(
        "latencies"
    )
    return partials.groupBy(period).agg(*counts, sketch)


def finalize_health(merged: DataFrame) -> DataFrame:
    """Convert ``aggregate_partial_health`` output to the schema of ``summarize_health``."""
    has_latencies = kll_sketch_get_n_double("latencies") > 0
    p95 = when(has_latencies, kll_sketch_get_quantile_double("latencies", lit(0.95)))
    return _with_statuses(merged.withColumn("p95_ms", p95).drop("latencies"))


def response_checks(merged: DataFrame) -> DataFrame:
    """Return latency and error rate from ``merge_health``, one row per hour and ``metric``."""
    error_rate = try_divide("n_errors", "n_ended")
    checks = stack(
        lit(2),
        *(lit("latency"), "p95_ms", "latency_status"),
        *(lit("error_rate"), error_rate, "error_status"),
    )
    return finalize_health(merged).select(
        _hour_start(), checks.alias("metric", "value", "status")
    )


def volume_checks(
    partials: DataFrame,
    trailing_hours: int = 24,
    limits: AlertThresholds = VOLUME_SHARE,
) -> DataFrame:
    """Return hourly volume relative to its trailing mean, in the schema of ``response_checks``.

    ``partials`` is the hourly ``aggregate_partial_health`` output for a log that is still growing.
    The latest hour is skipped because it may be incomplete. Earlier hours with no traffic are
    still evaluated.
    """
    first_hour = F.min(when(col("n_started") > 0, col("hour")))
    hour_range = partials.agg(first_hour, F.max("hour") - 1)
    counts = partials.groupBy("hour").agg(F.sum("n_started").alias("count"))
    return _evaluate_volume(counts, hour_range, trailing_hours, limits).select(
        "hour_start",
        lit("volume").alias("metric"),
        try_divide("n", "trailing_mean").alias("value"),
        "status",
    )


def _evaluate_volume(
    counts: DataFrame,
    hour_range: DataFrame,
    trailing_hours: int,
    limits: AlertThresholds,
) -> DataFrame:
    """Evaluate the volume of every hour in ``hour_range``, a single row of inclusive bounds."""
    lag = col("lag")
    rolling_sums = (
        counts.withColumn("lag", explode(sequence(lit(0), lit(trailing_hours))))
        .groupBy((col("hour") + lag).alias("hour"))
        .agg(
            F.sum(when(lag == 0, col("count"))).alias("n"),
            F.sum(when(lag > 0, col("count"))).alias("n_before"),
        )
    )
    lookback_hours = least(col("hour") - col("first_hour"), lit(trailing_hours))
    return (
        _generate_hours(hour_range)
        .join(rolling_sums, "hour", "left")
        .fillna(0)
        .select(
            _hour_start(),
            "n",
            try_divide("n_before", lookback_hours).alias("trailing_mean"),
            limits.below(try_divide(col("n") * lookback_hours, "n_before")).alias(
                "status"
            ),
        )
    )


def _event_counts() -> list[Column]:
    return [
        count_if(~col("has_ended")).alias("n_started"),
        count_if("has_ended").alias("n_ended"),
        count_if("is_error").alias("n_errors"),
    ]


def _with_statuses(totals: DataFrame) -> DataFrame:
    return totals.select(
        *totals.drop("p95_ms").columns,
        ERROR_RATE.above(try_divide("n_errors", "n_ended")).alias("error_status"),
        "p95_ms",
        LATENCY_MS.above(col("p95_ms")).alias("latency_status"),
    )


def _deduplicate_log_lines(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select(
        "line_id", epoch_hours("logged_at").alias("hour"), *columns
    ).distinct()


def _hour_start() -> Column:
    return epoch_to_timestamp("HOUR", "hour").alias("hour_start")


def _has_ended() -> Column:
    return col("event_name").isin(FINISHED, FAILED)


def _has_status(min_code: int, max_code: int) -> Column:
    return (col("event_name") == FINISHED) & col("status_code").between(
        min_code, max_code
    )


def _is_error() -> Column:
    return (col("event_name") == FAILED) | _has_status(400, 599)


def _is_timed_scoring_request() -> Column:
    return _has_ended() & (col("url_path") == SCORING_PATH) & isnotnull("duration_ms")


def _generate_hours(hour_range: DataFrame) -> DataFrame:
    """Generate one row per ``hour`` from ``first_hour`` to ``last_hour``, inclusive.

    Hours are generated in bounded spans so an outlier timestamp cannot create a huge array.
    """
    span_starts = sequence("first_hour", "last_hour", lit(_HOURS_PER_SPAN))
    span = sequence("start", least(col("start") + (_HOURS_PER_SPAN - 1), "last_hour"))
    return (
        hour_range.toDF("first_hour", "last_hour")
        .filter(col("first_hour") <= col("last_hour"))
        .withColumn("start", explode(span_starts))
        .select("first_hour", explode(span).alias("hour"))
    )
