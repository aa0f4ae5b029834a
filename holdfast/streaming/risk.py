"""Streams that track each customer's predicted churn risk and actual churn outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, isnotnull

from holdfast.functions.periods import day_of
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.outcomes import (
    HORIZON_DAYS,
    aggregate_daily_warnings,
    merge_daily_warnings,
    count_warnings_before_churn,
)
from holdfast.operators.records import PREDICTION_ORDER, get_latest_records
from holdfast.runtime import checkpoint, run_concurrently
from holdfast.sources.sinks import BatchSink
from holdfast.streaming.base import TableStream

_CANCELLATION_COLUMNS = ["cancel_id", "customerid", "cancelled_on"]
_PREDICTION_COLUMNS = ["prediction_id", "customerid", "scored_at", "churn"]


class CurrentRiskStream(TableStream):
    """Tracks the latest prediction for each customer.

    Duplicates cannot change the result, so no deduplication state is kept.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._risk = self._sink("risk")

    def narrow(self, stream: DataFrame) -> DataFrame:
        with_customer_id = stream.filter(isnotnull("customerid"))
        return with_customer_id.select(
            "customerid", *PREDICTION_ORDER, "churn", "score"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._risk.write(_get_latest_predictions(batch), batch_id)

    def read(self) -> DataFrame:
        return _get_latest_predictions(self._risk.read()).select(
            "customerid",
            "prediction_id",
            col("churn").alias("risk_flag"),
            "score",
            col("scored_at").alias("flagged_at"),
        )


class ConfirmedChurnStream(TableStream):
    """Joins each cancellation to the warnings that preceded it, regardless of arrival order.

    The input is the union built by ``ConfirmedChurnStream.events``. Each batch writes its new
    cancellations joined to all predictions so far, plus the increments that its new predictions
    add to earlier cancellations.
    """

    identity = ("cancel_id", "prediction_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, horizon_days: int = HORIZON_DAYS
    ) -> None:
        super().__init__(spark, output_dir)
        self._horizon_days = horizon_days
        self._warnings = self._sink("warnings")
        self._outcomes = self._sink("outcomes")

    @staticmethod
    def events(cancellations: DataFrame, predictions: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint covers both."""
        return cancellations.select(_CANCELLATION_COLUMNS).unionByName(
            predictions.select(_PREDICTION_COLUMNS), allowMissingColumns=True
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        has_date = isnotnull("cancelled_on") | isnotnull("scored_at")
        return stream.filter(isnotnull("customerid") & has_date)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch, horizon = self._stored(batch), self._horizon_days
        new_warnings = aggregate_daily_warnings(
            batch.select(_PREDICTION_COLUMNS).dropna()
        )
        day = coalesce("cancelled_on", day_of("scored_at"))
        customer_ids = batch.select("customerid").distinct()
        _, date_range, customers = run_concurrently(
            self._spark,
            lambda: self._warnings.write(new_warnings, batch_id),
            batch.agg(
                date_sub(F.min(day), horizon), date_add(F.max(day), horizon)
            ).first,
            lambda: broadcast_if_small(customer_ids) or customer_ids,
        )

        def read_history(
            sink: BatchSink, n_batches: int, date_column: str
        ) -> DataFrame:
            history = sink.read(range(n_batches), batch.sparkSession)
            in_range = history.filter(col(date_column).between(*date_range))
            return in_range.join(customers, "customerid", "left_semi")

        all_warnings = merge_daily_warnings(
            read_history(self._warnings, batch_id + 1, "day")
        )
        changes = count_warnings_before_churn(batch, all_warnings, horizon)
        if self._outcomes.is_started():
            prior_outcomes = read_history(self._outcomes, batch_id, "cancelled_on")
            increments = count_warnings_before_churn(
                checkpoint(prior_outcomes), new_warnings, horizon
            )
            changes = changes.unionByName(increments.filter(col("n_predictions") > 0))
        self._outcomes.write(changes, batch_id)

    def read(self) -> DataFrame:
        by_cancellation = self._outcomes.read().groupBy(_CANCELLATION_COLUMNS)
        return by_cancellation.agg(
            F.sum("n_predictions").alias("n_predictions"),
            F.sum("n_warnings").alias("n_warnings"),
            F.min("first_warning_at").alias("first_warning_at"),
        )


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    return get_latest_records(predictions, ["customerid"], PREDICTION_ORDER)
