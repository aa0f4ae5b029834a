"""Tests for drift detection, service health and alerting, focusing on threshold boundaries."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import array, col, lit

from holdfast.operators import alerting, drift, service_health
from holdfast.plans import monitoring
from holdfast.runtime import create_small_df
from holdfast.sources.result_folder import ResultFolder
from tests.support import MONDAY, assert_same_rows, prediction, records, rows, table


def make_drift_samples(spark, data_type, baseline, **values_by_period):
    current = [
        (name, value) for name, values in values_by_period.items() for value in values
    ]
    return (
        create_small_df(spark, [(value,) for value in baseline], f"x {data_type}"),
        create_small_df(spark, current, f"period string, x {data_type}"),
    )


def week(offset):
    return MONDAY + timedelta(7 * offset)


def make_weekly_log(spark, *weekly_scores):
    """Build an inference log with the given scores in consecutive weeks, flagging scores >= 0.5."""
    scores = [
        (week(offset), score)
        for offset, values in enumerate(weekly_scores)
        for score in values
    ]
    predictions = [
        prediction(i, "a", day, int(score >= 0.5), score)
        for i, (day, score) in enumerate(scores)
    ]
    return table(spark, "inference_log", predictions + predictions[:3])


def make_checks_df(spark, *checks):
    return create_small_df(
        spark, checks, "metric string, period_start date, status string, value double"
    )


def test_ks_detects_cdf_gaps_on_either_side_of_a_value(spark, many_partitions):
    samples = make_drift_samples(
        spark,
        "double",
        [1.0, 2.0, 2.0, 3.0, None],
        same=[3.0, 2.0, 2.0, 1.0],
        above=[9.0],
        below=[-9.0],
        tied=[2.0, 2.0],
        between=[2.5, 3.0],
        empty=[None],
    )
    expected = [
        ("above", 1),
        ("below", 1),
        ("between", 0.75),
        ("empty", None),
        ("same", 0),
        ("tied", 0.25),
    ]
    exact_df = drift.kolmogorov_smirnov(*samples, ["x"], "period")
    assert rows(exact_df, "period", "ks") == expected
    assert rows(exact_df.filter("period = 'empty'")) == [
        ("empty", "x", 4, 0, None, None, "ok")
    ]
    estimated_df = drift.estimate_kolmogorov_smirnov(*samples, ["x"], "period")
    assert_same_rows(rows(estimated_df, "period", "ks"), expected, tolerance=0.01)


def test_empty_baseline_raises_no_alert(spark):
    samples = make_drift_samples(spark, "double", [], now=[1.0])
    assert rows(drift.kolmogorov_smirnov(*samples, ["x"], "period")) == [
        ("now", "x", 0, 1, None, None, "ok")
    ]
    assert rows(drift.chi_square(*samples, ["x"], "period")) == [
        ("now", "x", 0, 1, None, None, None, "ok")
    ]


def test_chi_square_matches_mllib_when_each_sample_lacks_a_category(spark):
    baseline_df, current_df = make_drift_samples(
        spark, "double", [0.0] * 9 + [1.0] * 5, now=[1.0] * 6 + [2.0] * 2
    )
    (actual,) = rows(
        drift.chi_square(baseline_df, current_df, ["x"], "period"),
        "chi_square",
        "dof",
        "p_value",
    )
    combined_df = baseline_df.select("x", lit(0.0).alias("side")).union(
        current_df.select("x", lit(1.0))
    )
    vectors_df = combined_df.select(array_to_vector(array("x")).alias("x"), "side")
    expected = ChiSquareTest.test(vectors_df, "x", "side", flatten=True).first()
    assert actual == pytest.approx(
        (expected.statistic, expected.degreesOfFreedom, expected.pValue), abs=1e-6
    )


def test_chi_square_handles_single_category_and_all_null_samples(spark):
    result_df = drift.chi_square(
        *make_drift_samples(spark, "string", ["a"], one=["a", None], none=[None]),
        ["x"],
        "period",
    )
    assert rows(result_df) == [
        ("none", "x", 1, 0, None, None, None, "ok"),
        ("one", "x", 1, 1, 0, 0, 1, "ok"),
    ]


def test_prediction_shift_thresholds_are_exclusive(spark):
    log_df = make_weekly_log(
        spark,
        *[
            [1.0] * n_flagged + [0.0] * (10 - n_flagged)
            for n_flagged in (7, 8, 9, 10, 4)
        ],
    )
    statuses = rows(
        drift.prediction_shifts(log_df, ["positive_rate"]), "week_start", "status"
    )
    assert [status for _, status in statuses] == [
        "ok",
        "ok",
        "alert",
        "critical",
        "critical",
    ]


def test_high_share_rise_from_zero_is_critical_and_uncertain_share_drop_is_ok(spark):
    shifts_df = drift.prediction_shifts(
        make_weekly_log(spark, [0.4, 0.6], [0.1, 0.9]), drift.SCORE_METRICS
    )
    assert rows(shifts_df.filter(col("week_start") == week(1)), "metric", "status") == [
        ("high_share", "critical"),
        ("mean_score", "ok"),
        ("uncertain_share", "ok"),
    ]


def test_hourly_volume_includes_hours_without_requests(spark):
    hours = [hour for hour, n in enumerate([10, 5, 0, 1, 4], start=2) for _ in range(n)]
    events = [
        {
            "line_id": i,
            "logged_at": datetime(2026, 3, 8, hour, 30),
            "event_name": "request_started",
        }
        for i, hour in enumerate(hours)
    ]
    volume_df = service_health.hourly_volume(
        table(spark, "api_log", events * 2), trailing_hours=3
    )
    assert [row[1:] for row in rows(volume_df)] == [
        (10, None, "ok"),
        (5, 10.0, "ok"),
        (0, 7.5, "critical"),
        (1, 5.0, "alert"),
        (4, 2.0, "ok"),
    ]


def test_retraining_requires_same_two_features_to_drift_in_consecutive_weeks(spark):
    drifted_by_week = {
        0: ["tenure", "contract"],
        1: ["tenure", "contract", "paymentmethod"],
        2: ["tenure", "monthlycharges"],
        4: ["tenure", "monthlycharges"],
    }
    checks = [
        (name, week(n), "alert", 0.0)
        for n, names in drifted_by_week.items()
        for name in names
    ]
    month = date(2025, 6, 1)
    checks += [
        ("recall", month, "critical", 0.4),
        ("precision", month, "critical", 0.1),
    ]
    assert rows(alerting.find_retraining_triggers(make_checks_df(spark, *checks))) == [
        ("feature_drift", week(1), 2.0, ["contract", "tenure"]),
        ("recall", month, 0.4, []),
    ]


def test_alert_persisting_beyond_watch_period_is_escalated(spark):
    statuses = [
        "alert",
        "alert",
        "ok",
        "alert",
        "alert",
        "alert",
        "ok",
        "alert",
        "critical",
        "alert",
    ]
    checks = [("mean_score", week(n), status, 0.0) for n, status in enumerate(statuses)]
    assert rows(
        alerting.detect_incidents(
            make_checks_df(spark, *checks, ("tenure", week(0), "alert", 0.0))
        )
    ) == [
        ("mean_score", week(0), week(1), 2, None, False),
        ("mean_score", week(3), week(5), 3, week(5), True),
        ("mean_score", week(7), week(9), 3, week(8), False),
    ]


def test_steady_recall_decline_recommends_retraining_without_monthly_alerts(spark):
    recalls = [0.70, 0.66, 0.71, 0.68, 0.65, 0.62, 0.615, 0.61, 0.605, 0.62, 0.47, 0.62]
    checks = [
        ("recall", date(2025, month, 1), "alert" if recall < 0.48 else "ok", recall)
        for month, recall in enumerate(recalls, 1)
    ]
    review_df = alerting.review_quarters(make_checks_df(spark, *checks))
    assert [
        quarter[1:] for quarter in rows(review_df, "quarter_start", "advice", "reasons")
    ] == [
        ("keep", []),
        ("retrain", ["steady_decline"]),
        ("keep", []),
        ("watch", []),
    ]


def test_quarterly_review_reconciles_with_incidents_and_performance_alerts(
    spark, medium_data
):
    quarters = records(monitoring.quarterly_model_review(spark, medium_data))
    incidents = records(
        monitoring.alert_incidents(spark, medium_data).filter(
            "metric = 'feature_drift'"
        )
    )
    assert (
        sum(q["n_drift_weeks"] for q in quarters)
        == sum(i["n_weeks"] for i in incidents)
        > 0
    )
    n_months = monitoring.performance_alerts(spark, medium_data).count()
    assert sum(quarter["n_months_judged"] for quarter in quarters) == n_months


def test_quarter_without_evaluated_months_reports_insufficient_evidence(spark):
    review_df = alerting.review_quarters(
        make_checks_df(spark, ("mean_score", MONDAY, "ok", 0.3))
    )
    assert rows(review_df, "advice") == [("not enough evidence",)]


def test_quarterly_review_ends_at_as_of_date(spark, small_data):
    review_df = monitoring.quarterly_model_review(
        spark, small_data, as_of=date(2025, 4, 14)
    )
    assert rows(review_df, "quarter_start", "n_months_judged", "n_reports")[-1] == (
        date(2025, 4, 1),
        0,
        1,
    )


def test_new_evaluation_preserves_earlier_partitions(spark, small_data, tmp_path):
    evaluation_dates = [date(2025, 6, 1), date(2025, 9, 1)]
    first_report, _ = (
        rows(monitoring.monitoring_cycle_report(spark, small_data, str(tmp_path), day))
        for day in evaluation_dates
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert rows(stored_df.select("evaluated_on").distinct()) == list(
        zip(evaluation_dates)
    )
    assert (
        rows(
            ResultFolder(spark, str(tmp_path), "evaluated_on").read(
                evaluation_dates[:1]
            )
        )
        == first_report
    )
