"""Streams that score requests and CRM report lines, using a model fixed at construction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from holdfast.functions.labels import DEFAULT_THRESHOLD
from holdfast.jobs.weekly import score_current_lines
from holdfast.ml.model import ChurnModel
from holdfast.operators.records import REPORT_KEY, REPORT_ORDER, get_latest_records
from holdfast.operators.requests import score_requests
from holdfast.operators.validation import quarantine
from holdfast.runtime import checkpoint, run_concurrently
from holdfast.streaming.base import TableStream


class RequestScoringStream(TableStream):
    """Stores one response per request, including rejected requests, and ignores redeliveries."""

    identity = ("request_id",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ChurnModel,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, output_dir)
        self._model = model
        self._threshold = threshold
        self._answers = self._sink("answers")

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "received_at", "body")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # Request bodies are read twice, but stateful deduplication must run only once per batch.
        batch = checkpoint(batch)
        responses = score_requests(
            batch, self._model.score, self._threshold, keep=["received_at"]
        )
        self._answers.write(responses, batch_id)

    def read(self) -> DataFrame:
        return self._answers.read()


class ReportScoringStream(TableStream):
    """Scores the latest extracted line per customer and report. An invalid line gets a null score.

    Duplicates cannot change which line is the latest, so no deduplication state is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ChurnModel,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, output_dir)
        self._model = model
        self._threshold = threshold
        self._scores = self._sink("scores")
        self._quarantine = self._sink("quarantine")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_current_lines(batch, self._model, self._threshold)
        with_customer_id = scored.filter(isnotnull("customerid"))
        scores = with_customer_id.select(*REPORT_KEY, *REPORT_ORDER, "score", "churn")
        _, invalid = quarantine(batch)
        run_concurrently(
            self._spark,
            partial(self._scores.write, scores, batch_id),
            partial(self._quarantine.write, invalid, batch_id),
        )

    def read(self) -> DataFrame:
        return get_latest_records(self._scores.read(), REPORT_KEY, REPORT_ORDER).drop(
            "extracted_at"
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid lines with their ``bad_fields``."""
        return self._quarantine.read().dropDuplicates(["line_no"])
