"""Monitoring decisions: alert levels, incident playbook, escalation and retraining triggers.

Most functions take a ``checks`` DataFrame: one row per ``metric`` and ``period_start`` with a
``status`` and, where needed, the measured ``value``.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    inline,
    lag,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from holdfast.functions.labels import ALERT, CRITICAL, OK, AlertThresholds
from holdfast.functions.numbers import round_off_float_error
from holdfast.functions.periods import truncate_to_month, truncate_to_quarter
from holdfast.operators.classification import RATES, confusion_counts, with_rates
from holdfast.operators.drift import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.operators.outcomes import HORIZON_DAYS, weekly_outcomes
from holdfast.operators.records import get_latest_records

# Model metrics at release, and the thresholds below which the monitoring plan raises alerts.
RELEASE_BASELINE_METRICS = {
    "recall": 0.53,
    "accuracy": 0.82,
    "precision": 0.70,
    "f1": 0.60,
}
QUALITY_LIMITS = {
    "recall": AlertThresholds(0.48, 0.43),
    "accuracy": AlertThresholds(0.77, 0.72),
    "precision": AlertThresholds(0.63, 0.56),
}

MONITORED_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
FEATURE_DRIFT = "feature_drift"
MIN_DRIFTING_FEATURES = 2


class AlertResponse(NamedTuple):
    """The playbook response to an alert. A deadline of 0 days means immediate action."""

    deadline_days: int
    recipients: Sequence[str]
    action: str


# The incident playbook, keyed by metric and status.
PLAYBOOK = {
    ("recall", ALERT): AlertResponse(
        5, ["ml"], "Profile the missed churners and look for drift"
    ),
    ("recall", CRITICAL): AlertResponse(0, ["ml", "crm"], "Retrain the model"),
    ("accuracy", ALERT): AlertResponse(
        7, ["ml"], "Check the quality of the input data"
    ),
    ("accuracy", CRITICAL): AlertResponse(
        2, ["ml", "crm"], "Decide between rollback and retraining"
    ),
    (FEATURE_DRIFT, ALERT): AlertResponse(
        3, ["ml"], "Bring the performance evaluation forward"
    ),
    ("score_ks", CRITICAL): AlertResponse(
        2, ["ml"], "Check the preprocessing, above all the scaler"
    ),
    ("positive_rate", CRITICAL): AlertResponse(
        0, ["ml"], "Check the scoring job and its scores"
    ),
    ("latency", CRITICAL): AlertResponse(
        0, ["ml", "infra"], "Check the endpoint's infrastructure"
    ),
    ("volume", CRITICAL): AlertResponse(
        0, ["ml", "infra"], "Check the feed from the CRM"
    ),
}


def monthly_performance(
    prediction_log: DataFrame,
    cancellations: DataFrame,
    as_of: date,
    thresholds: Mapping[str, AlertThresholds] = QUALITY_LIMITS,
) -> DataFrame:
    """Compute metrics and alert levels of weekly predictions for each month with mature labels."""
    first_immature_month = (as_of - timedelta(days=HORIZON_DAYS)).replace(day=1)
    outcomes = weekly_outcomes(prediction_log, cancellations, as_of)
    mature_outcomes = outcomes.filter(col("scored_on") < first_immature_month)
    monthly_metrics = with_rates(
        confusion_counts(
            mature_outcomes, [truncate_to_month("scored_on").alias("month_start")]
        )
    )
    return monthly_metrics.withColumns(
        {
            f"{metric}_status": threshold.below(col(metric))
            for metric, threshold in thresholds.items()
        }
    )


def select_active_alerts(checks: DataFrame) -> DataFrame:
    """Return the checks that are not ok, aggregating feature checks into one alert.

    The ``feature_drift`` alert requires at least ``MIN_DRIFTING_FEATURES`` drifting features.
    """
    is_feature = col("metric").isin(*MONITORED_FEATURES)
    return (
        checks.filter(col("status") != OK)
        .groupBy(
            when(is_feature, FEATURE_DRIFT).otherwise(col("metric")).alias("metric"),
            "period_start",
            "status",
        )
        .count()
        .filter(
            (col("metric") != FEATURE_DRIFT) | (col("count") >= MIN_DRIFTING_FEATURES)
        )
        .drop("count")
    )


def detect_status_changes(
    checks: DataFrame, history: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the checks whose status differs from the latest one for their key in ``history``.

    Keys with no history default to ok. Adds ``previous_status`` and a 1-based ``revision``.
    """
    if history is None:
        history = checks.limit(0).withColumn("revision", lit(0))
    previous = history.select(*key, col("status").alias("previous_status"), "revision")
    return (
        checks.join(get_latest_records(previous, key, ["revision"]), list(key), "left")
        .fillna({"previous_status": OK, "revision": 0})
        .filter(col("status") != col("previous_status"))
        .withColumn("revision", col("revision") + 1)
    )


def with_response(
    alerts: DataFrame, playbook: Mapping[tuple[str, str], AlertResponse] = PLAYBOOK
) -> DataFrame:
    """Add ``deadline_days``, ``recipients`` and ``action``; null if no playbook entry matches."""
    rules = [
        when(
            (col("metric") == metric) & (col("status") == status),
            struct(
                lit(response.deadline_days).alias("deadline_days"),
                lit(list(response.recipients)).alias("recipients"),
                lit(response.action).alias("action"),
            ),
        )
        for (metric, status), response in playbook.items()
    ]
    return alerts.withColumn("_response", coalesce(*rules)).select(
        *alerts.columns, "_response.*"
    )


def find_retraining_triggers(checks: DataFrame) -> DataFrame:
    """Return the periods that trigger retraining.

    These are months with critical recall or accuracy, and weeks with at least two drifting
    features that also drifted exactly one week earlier.
    """
    metric, status = col("metric"), col("status")
    critical_quality = checks.filter(
        metric.isin("recall", "accuracy") & (status == CRITICAL)
    ).select(
        metric.alias("reason"),
        "period_start",
        "value",
        array().cast("array<string>").alias("features"),
    )
    metric_window = Window.partitionBy("metric").orderBy(unix_date("period_start"))
    persistent_drift = (
        checks.filter(metric.isin(*MONITORED_FEATURES) & (status != OK))
        .withColumn(
            "drifted_before", count("*").over(metric_window.rangeBetween(-7, -7)) > 0
        )
        .filter("drifted_before")
        .groupBy(lit(FEATURE_DRIFT).alias("reason"), "period_start")
        .agg(
            count("*").cast("double").alias("value"),
            sort_array(collect_list("metric")).alias("features"),
        )
        .filter(col("value") >= MIN_DRIFTING_FEATURES)
    )
    return critical_quality.unionByName(persistent_drift)


def detect_incidents(weekly_checks: DataFrame, grace_weeks: int = 2) -> DataFrame:
    """Group each metric's consecutive alert weeks into incidents, noting when each became critical.

    A non-critical alert that lasts longer than ``grace_weeks`` is escalated as if it had crossed
    the critical threshold.
    """
    week = col("period_start")
    row_number = F.row_number().over(Window.partitionBy("metric").orderBy(week))
    first_week, n_weeks = F.min(week), count("*")
    escalation_week = when(n_weeks > grace_weeks, date_add(first_week, 7 * grace_weeks))
    first_critical = F.min(when(col("status") == CRITICAL, week))
    return (
        select_active_alerts(weekly_checks)
        .withColumn("run", date_sub(week, 7 * row_number))
        .groupBy("metric", "run")
        .agg(
            first_week.alias("first_week"),
            F.max(week).alias("last_week"),
            n_weeks.alias("n_weeks"),
            least(first_critical, escalation_week).alias("critical_from"),
            coalesce(
                escalation_week < first_critical, escalation_week.isNotNull()
            ).alias("escalated"),
        )
        .drop("run")
    )


def quality_checks(performance: DataFrame) -> DataFrame:
    """Unpivot ``monthly_performance`` to one row per month and metric, adding the ``baseline``."""

    def build_check(name: str) -> Column:
        status_col = f"{name}_status"
        return struct(
            lit(name).alias("metric"),
            col(name).alias("value"),
            lit(RELEASE_BASELINE_METRICS[name]).alias("baseline"),
            (col(status_col) if status_col in performance.columns else lit(OK)).alias(
                "status"
            ),
        )

    return performance.select(
        "month_start", inline(array(*map(build_check, RELEASE_BASELINE_METRICS)))
    )


def measure_quality_degradation(
    performance: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare monthly metrics with the release baseline.

    ``retrain`` is true where the relative loss exceeds ``tolerance``.
    """
    relative_loss = 1 - col("value") / col("baseline")
    return (
        quality_checks(performance)
        .drop("status")
        .withColumns(
            {
                "relative_loss": relative_loss,
                "retrain": round_off_float_error(relative_loss) > tolerance,
            }
        )
    )


def review_quarters(checks: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Aggregate checks to one row per quarter, with a recommendation in ``advice``.

    The advice is ``retrain`` for any of three ``reasons``:

    * ``critical_quality``: recall or accuracy was critical in at least one month.
    * ``steady_decline``: a quality metric fell in every evaluated month of the quarter, at least
      twice, and by more than ``tolerance`` in relative terms. It need not cross an alert threshold.
    * ``lasting_drift``: two or more features drifted in at least half of the weeks.

    Otherwise it is ``watch`` if any alert was raised, and ``keep`` only if at least one month was
    evaluated against actual outcomes. All other quarters get ``not enough evidence``.
    """
    metric, value = col("metric"), col("value")
    metric_window = Window.partitionBy("metric").orderBy("period_start")
    lagged_checks = checks.withColumn("before", lag("value").over(metric_window))
    is_feature = metric.isin(*MONITORED_FEATURES)
    is_alerting = col("status") != OK
    is_critical = col("status") == CRITICAL
    periods = lagged_checks.groupBy("period_start").agg(
        bool_or(is_feature).alias("has_report"),
        (count_if(is_feature & is_alerting) >= MIN_DRIFTING_FEATURES).alias("drifts"),
        count_if(~is_feature & is_alerting).alias("n_alerts"),
        count_if(is_critical).alias("n_critical"),
        bool_or(metric.isin("recall", "accuracy") & is_critical).alias("is_poor"),
        *[
            F.max(when(metric == name, struct(value, "before"))).alias(name)
            for name in RATES
        ],
    )

    def is_declining(name: str) -> Column:
        current = col(f"{name}.value")
        previous = col(f"{name}.before")
        is_strictly_decreasing = (count(previous) >= 2) & bool_and(current < previous)
        return is_strictly_decreasing & (
            F.min(current) < (1 - tolerance) * F.max(previous)
        )

    quarters = periods.groupBy(
        truncate_to_quarter("period_start").alias("quarter_start")
    ).agg(
        count("recall").alias("n_months_judged"),
        *[avg(f"{name}.value").alias(f"mean_{name}") for name in RATES],
        _matching_condition_names({name: is_declining(name) for name in RATES}).alias(
            "declining_metrics"
        ),
        count_if("has_report").alias("n_reports"),
        count_if("drifts").alias("n_drift_weeks"),
        (F.sum("n_alerts") + count_if("drifts")).alias("n_alerts"),
        F.sum("n_critical").alias("n_critical"),
        bool_or("is_poor").alias("is_poor"),
    )
    drift_weeks = col("n_drift_weeks")
    reasons = _matching_condition_names(
        {
            "critical_quality": col("is_poor"),
            "steady_decline": array_size("declining_metrics") > 0,
            "lasting_drift": (drift_weeks >= 2) & (2 * drift_weeks >= col("n_reports")),
        }
    )
    advice = (
        when(array_size(reasons) > 0, "retrain")
        .when(col("n_alerts") > 0, "watch")
        .when(col("n_months_judged") > 0, "keep")
        .otherwise("not enough evidence")
    )
    return quarters.withColumns({"reasons": reasons, "advice": advice}).drop("is_poor")


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
