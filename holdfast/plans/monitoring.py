"""Production monitoring and alerting queries for the model and the scoring service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.jobs import monitoring
from holdfast.jobs.weekly import score_current_lines
from holdfast.operators import alerting, drift, segments, service_health
from holdfast.operators.classification import CONFUSION, with_costs, with_rates
from holdfast.operators.cleaning import repair_numbers
from holdfast.operators.outcomes import weekly_outcomes
from holdfast.plans import DEFAULT_AS_OF
from holdfast.plans.scoring import published_model
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_for_sorting, read_table
from holdfast.spec import TELECOM


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekly Kolmogorov-Smirnov tests of tenure and charges against the training data."""
    samples = _read_inputs(spark, data_dir)
    return drift.kolmogorov_smirnov(*samples, drift.NUMERIC_FEATURES, "report_date")


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's weekly KS statistic to within 0.01 in a single pass."""
    samples = _read_inputs(spark, data_dir)
    return drift.estimate_kolmogorov_smirnov(
        *samples, drift.NUMERIC_FEATURES, "report_date"
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekly chi-square tests of the categorical features against the training data."""
    return drift.chi_square(
        *_read_inputs(spark, data_dir), drift.CATEGORICAL_FEATURES, "report_date"
    )


def new_category_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories unseen in training that make up at least 1% of a weekly report."""
    return drift.find_unseen_categories(
        *_read_inputs(spark, data_dir), TELECOM.text, "report_date"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly mean score and high and uncertain score shares with the first week."""
    inference_log = read_for_sorting(spark, data_dir, "inference_log")
    return drift.prediction_shifts(inference_log, drift.SCORE_METRICS).drop("n")


def positive_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly predicted churn rate with the first week."""
    inference_log = read_for_sorting(spark, data_dir, "inference_log")
    shifts = drift.prediction_shifts(inference_log, ["positive_rate"])
    positive_rate = col("value").alias("positive_rate")
    return shifts.select("week_start", "n", positive_rate, "baseline", "status")


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly Kolmogorov-Smirnov tests of the scores against the first week."""
    return drift.score_distribution_shift(
        read_for_sorting(spark, data_dir, "inference_log")
    )


def performance_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return recall, accuracy, precision and alert levels for each month with final outcomes."""
    return alerting.monthly_performance(*_history(spark, data_dir), as_of)


def performance_decline(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare monthly metrics with the release baseline, flagging drops over 5% for retraining."""
    return alerting.measure_quality_degradation(
        performance_alerts(spark, data_dir, as_of)
    )


def missed_churner_profile(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down false negatives by model version and customer segment."""
    outcomes = weekly_outcomes(*_history(spark, data_dir), as_of, "model_version")
    reports = read_for_sorting(spark, data_dir, "crm_reports")
    return segments.missed_churners_by_segment(
        outcomes, reports, drift.CATEGORICAL_FEATURES, ["model_version"]
    )


def rollback_comparison(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare each retired version with the published model on the same customers and outcomes."""
    outcomes = weekly_outcomes(*_history(spark, data_dir), as_of, "model_version")
    reports = read_for_sorting(spark, data_dir, "crm_reports")
    model = published_model(spark, data_dir, model_dir)
    rescored = score_current_lines(reports, model).filter("fit")
    return with_costs(
        with_rates(segments.compare_with_logged(outcomes, rescored))
    ).select(
        "model_version", "source", *CONFUSION, "accuracy", "precision", "recall", "cost"
    )


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring endpoint's exact hourly p95 latency and its alert level."""
    return service_health.hourly_latency(read_table(spark, data_dir, "api_log"))


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's hourly error rate and its alert level."""
    return service_health.hourly_errors(read_table(spark, data_dir, "api_log"))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly request volume with the trailing 24-hour mean to detect upstream failures."""
    return service_health.hourly_volume(read_table(spark, data_dir, "api_log"))


def client_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts and approximate latency per client, for tracing alerts."""
    return service_health.client_latency(read_table(spark, data_dir, "api_log"))


def monitoring_cycle_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    analyst: str = "scheduled run",
) -> DataFrame:
    """Run all weekly and monthly checks, then write and return the evaluation record."""
    output_path = output_dir or new_scratch_path(spark, "monitoring")
    return monitoring.record_evaluation(
        _load_monitored_data(spark, data_dir, as_of), analyst, output_path
    )


def route_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each raised alert with its playbook action, deadline and recipients."""
    api_log = read_table(spark, data_dir, "api_log")
    return monitoring.build_routed_alerts(
        _load_monitored_data(spark, data_dir, as_of), api_log
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive weekly alerts into incidents, escalating those longer than two weeks."""
    data = _load_monitored_data(spark, data_dir, DEFAULT_AS_OF)
    return alerting.detect_incidents(
        monitoring.run_checks(data, monitoring.WEEKLY_CHECKS)
    )


def retraining_triggers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find periods where critically low performance or sustained drift triggers retraining."""
    checks = [*monitoring.INPUT_CHECKS, monitoring.check_performance]
    return alerting.find_retraining_triggers(
        monitoring.run_checks(_load_monitored_data(spark, data_dir, as_of), checks)
    )


def quarterly_model_review(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize quarterly drift and performance to date, recommending retrain, watch or keep."""
    data_to_date = _load_monitored_data(spark, data_dir, as_of).so_far()
    return alerting.review_quarters(monitoring.run_checks(data_to_date))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = (
        read_table(spark, data_dir, name) for name in ("subscribers", "crm_reports")
    )
    return [repair_numbers(table) for table in tables]


def _history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_for_sorting(spark, data_dir, name)
        for name in ("inference_log", "cancellations")
    ]


def _load_monitored_data(
    spark: SparkSession, data_dir: str, as_of: date
) -> monitoring.MonitoredData:
    return monitoring.MonitoredData(
        *_read_inputs(spark, data_dir), *_history(spark, data_dir), as_of
    )
