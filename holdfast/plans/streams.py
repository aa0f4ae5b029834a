"""Streaming queries that incrementally process new files in a data directory's tables.

Each call processes the data that arrived since the last call with the same ``output_dir``, stops,
and returns the cumulative result. To run a stream continuously, start its job from ``streaming``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.labels import DEFAULT_THRESHOLD
from holdfast.plans.scoring import published_model
from holdfast.runtime import new_scratch_path, create_small_df
from holdfast.sources import files
from holdfast.sources.tables import read_table, stream_table
from holdfast.streaming.monitoring import (
    DEFAULT_GRACE,
    ApiHealthStream,
    PositiveRateStream,
    ServiceAlertStream,
    reconcile_feed,
    stream_live_health,
)
from holdfast.streaming.risk import ConfirmedChurnStream, CurrentRiskStream
from holdfast.streaming.scoring import ReportScoringStream, RequestScoringStream


def follow_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Process each new scoring request exactly once."""
    model = published_model(spark, data_dir, model_dir)
    job = RequestScoringStream(
        spark, output_dir or new_scratch_path(spark, "answers"), model, threshold
    )
    return job.catch_up(stream_table(spark, data_dir, "predict_requests"))


def follow_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score new report rows, replacing earlier scores when corrections arrive."""
    model = published_model(spark, data_dir, model_dir)
    job = ReportScoringStream(
        spark, output_dir or new_scratch_path(spark, "scores"), model, threshold
    )
    return job.catch_up(stream_table(spark, data_dir, "crm_reports"))


def follow_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's current risk from the inference log."""
    job = CurrentRiskStream(spark, output_dir or new_scratch_path(spark, "risk"))
    return job.catch_up(stream_table(spark, data_dir, "inference_log"))


def follow_confirmed_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match new cancellations and predictions to show which churners were flagged in advance."""
    job = ConfirmedChurnStream(spark, output_dir or new_scratch_path(spark, "churn"))
    cancellations = stream_table(spark, data_dir, "cancellations")
    return job.catch_up(
        job.events(cancellations, stream_table(spark, data_dir, "inference_log"))
    )


def follow_positive_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily positive prediction rate."""
    job = PositiveRateStream(spark, output_dir or new_scratch_path(spark, "rate"))
    return job.catch_up(stream_table(spark, data_dir, "inference_log"))


def follow_api_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the service's hourly volume, error and latency metrics, including late data."""
    job = ApiHealthStream(spark, output_dir or new_scratch_path(spark, "health"))
    return job.catch_up(stream_table(spark, data_dir, "api_log"))


def follow_service_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str | None = None,
    grace: str = DEFAULT_GRACE,
) -> DataFrame:
    """Emit notifications when latency, error or volume alerts change, and return active alerts.

    If ``now`` is given as a UTC time, such as ``2026-04-01T09:30``, hours that ended at least
    ``grace`` ago are evaluated even if the log has not reached them. This detects a stalled log.
    """
    job_dir = output_dir or new_scratch_path(spark, "alerts")
    clock_path = files.join(job_dir, "clock")
    schema = "now timestamp_ntz"
    if now or not files.exists(spark, clock_path):
        ticks = [(datetime.fromisoformat(now),)] if now else []
        create_small_df(spark, ticks, schema).write.parquet(clock_path, mode="append")
    job = ServiceAlertStream(
        spark, job_dir, spark.readStream.schema(schema).parquet(clock_path), grace
    )
    return job.catch_up(stream_table(spark, data_dir, "api_log"))


def follow_live_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: str = "1 hour",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Write the health metrics of each closed window to an append-only feed.

    The result reconciles the feed with the full log: it also includes windows that are still open,
    and counts the late rows dropped by the watermark.
    """
    job_dir = output_dir or new_scratch_path(spark, "live")
    feed_path = files.join(job_dir, "windows")
    checkpoint_path = files.join(job_dir, "checkpoint")
    health = stream_live_health(
        stream_table(spark, data_dir, "api_log"), window, lateness
    )
    writer = health.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    writer.start(feed_path, "parquet").awaitTermination()
    emitted_windows = spark.read.schema(health.schema).parquet(feed_path)
    return reconcile_feed(
        emitted_windows, read_table(spark, data_dir, "api_log"), window, lateness
    )
