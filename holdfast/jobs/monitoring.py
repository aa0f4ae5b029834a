"""Monitoring jobs that run checks concurrently and persist the results of each evaluation."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_add,
    last_day,
    lit,
    when,
)

from holdfast.functions.labels import OK
from holdfast.functions.periods import truncate_to_day
from holdfast.operators import alerting, drift, service_health
from holdfast.operators.cleaning import repair_numbers
from holdfast.runtime import checkpoint, run_concurrently
from holdfast.sources.result_folder import ResultFolder

WEEKLY = "weekly"
MONTHLY = "monthly"

_THRESHOLD_DESCRIPTIONS = {
    **dict.fromkeys(
        alerting.MONITORED_FEATURES, drift.FEATURE_P_VALUE.describe("p is below")
    ),
    "score_ks": drift.SCORE_P_VALUE.describe("p is below"),
    "mean_score": drift.MEAN_SCORE_SHIFT.describe("it moves by over"),
    "high_share": drift.HIGH_SHARE_RELATIVE_SHIFT.describe(
        "its relative change exceeds"
    ),
    "uncertain_share": drift.UNCERTAIN_SHARE_RISE.describe("it rises by over"),
    "positive_rate": drift.POSITIVE_RATE_SHIFT.describe("it moves by over"),
    **{
        name: limits.describe("below")
        for name, limits in alerting.QUALITY_LIMITS.items()
    },
    "f1": "reported without limits",
}
_DEFAULT_ACTION = (
    "Look for drift, a seasonal effect or a data fault, and watch for two weeks"
)


class MonitoredData(NamedTuple):
    """Input data for the monitoring checks.

    Attributes:
        baseline: The extract that the model was trained on.
        reports: The weekly CRM reports.
        log: The inference log.
        cancellations: The cancellation records.
        as_of: The evaluation date. Cancellations recorded on or after it are treated as unknown.
    """

    baseline: DataFrame
    reports: DataFrame
    log: DataFrame
    cancellations: DataFrame
    as_of: date

    def so_far(self) -> "MonitoredData":
        """Return a copy with reports and predictions filtered to those before ``as_of``."""
        return self._replace(
            reports=self.reports.filter(col("report_date") < lit(self.as_of)),
            log=self.log.filter(col("scored_at") < truncate_to_day(lit(self.as_of))),
        )


Check = Callable[[MonitoredData], DataFrame]


def check_numeric_inputs(data: MonitoredData) -> DataFrame:
    """Check tenure and charges for weekly drift from the training distribution."""
    samples = map(repair_numbers, (data.baseline, data.reports))
    results = drift.kolmogorov_smirnov(*samples, drift.NUMERIC_FEATURES, "report_date")
    return _to_check_results(results, WEEKLY, col("feature"), "report_date", "p_value")


def check_categorical_inputs(data: MonitoredData) -> DataFrame:
    """Check contracts, services and payment methods for weekly drift from the training data."""
    results = drift.chi_square(
        data.baseline, data.reports, drift.CATEGORICAL_FEATURES, "report_date"
    )
    return _to_check_results(results, WEEKLY, col("feature"), "report_date", "p_value")


def check_predictions(data: MonitoredData) -> DataFrame:
    """Check score metrics and the positive rate for weekly drift from the first week."""
    shifts = drift.prediction_shifts(data.log, [*drift.SCORE_METRICS, "positive_rate"])
    return _to_check_results(shifts, WEEKLY, col("metric"), "week_start", "value")


def check_score_distribution(data: MonitoredData) -> DataFrame:
    """Check the score distribution for monthly drift from the first week."""
    results = drift.score_distribution_shift(data.log)
    return _to_check_results(
        results, MONTHLY, lit("score_ks"), "month_start", "p_value"
    )


def check_performance(data: MonitoredData) -> DataFrame:
    """Check monthly model performance against actual cancellations."""
    monthly_metrics = alerting.monthly_performance(
        data.log, data.cancellations, data.as_of
    )
    results = alerting.quality_checks(monthly_metrics)
    return _to_check_results(results, MONTHLY, col("metric"), "month_start", "value")


INPUT_CHECKS = (check_numeric_inputs, check_categorical_inputs)
WEEKLY_CHECKS = (*INPUT_CHECKS, check_predictions)
ALL_CHECKS = (*WEEKLY_CHECKS, check_score_distribution, check_performance)


def run_checks(data: MonitoredData, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Run the checks concurrently and union their results.

    Output columns: ``cycle``, ``metric``, ``period_start``, ``value``, ``baseline`` and ``status``.
    """
    return _compute_and_union(
        data.log.sparkSession, [partial(check, data) for check in checks]
    )


def record_evaluation(data: MonitoredData, analyst: str, output_dir: str) -> DataFrame:
    """Run all checks, persist the results for ``data.as_of`` and return the stored rows.

    Results are partitioned by evaluation date. Rerunning a date overwrites its partition and
    preserves the others.
    """
    results = alerting.with_response(run_checks(data))
    start = col("period_start")
    end = when(col("cycle") == WEEKLY, date_add(start, 6)).otherwise(last_day(start))
    limits = create_map(
        *[lit(text) for entry in _THRESHOLD_DESCRIPTIONS.items() for text in entry]
    )
    action = when(col("status") != OK, coalesce("action", lit(_DEFAULT_ACTION)))
    evaluation = results.select(
        "cycle",
        "metric",
        start,
        end.alias("period_end"),
        "value",
        "baseline",
        "status",
        lit(data.as_of).alias("evaluated_on"),
        limits[col("metric")].alias("limits"),
        action.alias("action"),
        lit(analyst).alias("analyst"),
    )
    output_table = ResultFolder(results.sparkSession, output_dir, "evaluated_on")
    output_table.replace(evaluation, [data.as_of])
    return output_table.read([data.as_of])


def build_routed_alerts(data: MonitoredData, api_log: DataFrame) -> DataFrame:
    """Return the active model and scoring service alerts with their playbook responses."""
    monitors = {
        "latency": service_health.hourly_latency,
        "error_rate": service_health.hourly_errors,
        "volume": service_health.hourly_volume,
    }

    def run_service_check(metric: str) -> DataFrame:
        hourly_df = monitors[metric](api_log).withColumnRenamed(
            "hour_start", "period_start"
        )
        return hourly_df.select(lit(metric).alias("metric"), "period_start", "status")

    def run_model_check(check: Check) -> DataFrame:
        start = truncate_to_day("period_start").alias("period_start")
        return check(data).select("metric", start, "status")

    builders = [partial(run_model_check, check) for check in ALL_CHECKS]
    builders += [partial(run_service_check, metric) for metric in monitors]
    results = _compute_and_union(api_log.sparkSession, builders)
    return alerting.with_response(alerting.select_active_alerts(results))


def _compute_and_union(
    spark: SparkSession, builders: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Materialize small DataFrames with the same schema concurrently and union them."""

    def materialize(build: Callable[[], DataFrame]) -> DataFrame:
        return checkpoint(build())

    results = run_concurrently(
        spark, *[partial(materialize, build) for build in builders]
    )
    return reduce(DataFrame.unionByName, results)


def _to_check_results(
    results: DataFrame, cycle: str, metric: Column, period_col: str, value_col: str
) -> DataFrame:
    baseline = (
        col("baseline") if "baseline" in results.columns else lit(None).cast("double")
    )
    return results.select(
        lit(cycle).alias("cycle"),
        metric.alias("metric"),
        col(period_col).alias("period_start"),
        col(value_col).alias("value"),
        baseline.alias("baseline"),
        "status",
    )
