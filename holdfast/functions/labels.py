"""Convert scores to predictions and metrics to alert levels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

OK = "ok"
ALERT = "alert"
CRITICAL = "critical"

DEFAULT_THRESHOLD = 0.5


def flag_at_threshold(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is at least ``threshold``, 0 if it is lower and null if it is null."""
    return (score >= threshold).cast("int")


def to_yes_no(prediction: Column) -> Column:
    """Map a 0/1 prediction to the No/Yes label returned by the scoring service."""
    return when(prediction == 1, "Yes").when(prediction == 0, "No")


class AlertThresholds(NamedTuple):
    """A monitor's thresholds. A value that is null or equal to a threshold does not breach it."""

    alert: float
    critical: float | None = None

    def above(self, value: Column) -> Column:
        """Return the status of a metric for which higher is worse."""
        return _status(value > lit(self.critical), value > self.alert)

    def below(self, value: Column) -> Column:
        """Return the status of a metric for which lower is worse."""
        return _status(value < lit(self.critical), value < self.alert)

    def describe(self, condition: str) -> str:
        """The limits in words, such as ``alert if below 0.48, critical if below 0.43``."""
        levels = zip((ALERT, CRITICAL), self, strict=True)
        return ", ".join(
            f"{level} if {condition} {threshold:g}"
            for level, threshold in levels
            if threshold is not None
        )


def _status(is_critical: Column, is_alert: Column) -> Column:
    return when(is_critical, CRITICAL).when(is_alert, ALERT).otherwise(OK)
