"""Small test cases with hand-computed expected results, focusing on boundary values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from holdfast.operators import (
    alerting,
    campaigns,
    classification,
    drift,
    label_checks,
    outcomes,
    profiling,
    risk,
    segments,
    service_health,
)
from holdfast.operators.cleaning import is_unparseable, with_label
from holdfast.operators.ranking import recall_threshold
from holdfast.runtime import create_small_df
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_cancellation,
    customer,
    prediction,
    make_report_row,
    rows,
    table,
)

AS_OF = date(2026, 4, 1)


def day(offset):
    return MONDAY + timedelta(offset)


@pytest.fixture
def extract(spark):
    subscriber_rows = [
        customer(line_no=9, customerid="a", churn="Yes", tenure=1, contract="B"),
        customer(line_no=2, customerid="a", churn="Yes", tenure=1, contract="B"),
        customer(
            line_no=7,
            customerid="a",
            churn="No",
            tenure=10,
            contract="A",
            totalcharges="x",
        ),
        customer(line_no=4, churn="yes", tenure=0, contract="A", totalcharges=" "),
        customer(line_no=5, churn=None, tenure=None, contract=None, totalcharges="1e2"),
    ]
    return table(spark, "subscribers", subscriber_rows)


def test_extract_profiling_statistics(extract):
    assert rows(profiling.preview(extract, "line_no", 2), "line_no") == [(2,), (4,)]
    assert rows(extract.filter(is_unparseable("totalcharges")), "line_no") == [
        (4,),
        (7,),
    ]
    assert rows(profiling.readiness(extract)) == [(5, 21, 1, 3, 2, 1, 1, 0.5)]
    assert ("tenure", 6, "numeric", "bigint", 5, 4, 1) in rows(
        profiling.profile_columns(extract)
    )
    assert rows(profiling.describe_text(extract, ["contract"])) == [
        ("contract", 4, 2, "A", 2)
    ]
    assert rows(profiling.count_duplicates(extract, "customerid", ["tenure"])) == [
        (5, 1, 3, 2, 3)
    ]
    assert_same_rows(
        rows(profiling.describe_numeric(extract, ["tenure"])),
        [("tenure", 4, 3.0, 22**0.5, 0.0, 0.75, 1.0, 3.25, 10.0)],
    )
    assert rows(
        profiling.count_labels_by_category(with_label(extract), ["contract"])
    ) == [
        ("contract", "A", 0, 2, 0),
        ("contract", "B", 2, 0, 1),
    ]


def test_percentages_round_half_to_even(spark):
    df = create_small_df(spark, zip("a" + "b" * 3 + "c" * 28), "x string")
    shares = rows(profiling.value_shares(df, "x"), "x", "percent")
    assert shares == [("a", 3.12), ("b", 9.38), ("c", 87.5)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-2.5, -2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 14.0, 14.5]
    df = create_small_df(spark, [(1, value) for value in values], "g int, x double")
    assert rows(profiling.box_plot_stats(df, ["x"], ["g"])) == [
        ("x", 1, 9, 4, 6, 8, -2, 14, 2)
    ]


def test_classification_report_metrics(spark):
    pairs = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 1)] * 2
    report = classification.class_report(
        create_small_df(spark, pairs, "actual int, predicted int")
    )
    assert_same_rows(
        rows(report, "entry", "precision", "recall", "f1", "support"),
        [
            ("No", 1.0, 0.75, 6 / 7, 8),
            ("Yes", 0.5, 1.0, 2 / 3, 2),
            ("accuracy", 0.8, 0.8, 0.8, 10),
            ("macro avg", 0.75, 0.875, 16 / 21, 10),
            ("weighted avg", 0.9, 0.8, 86 / 105, 10),
        ],
    )


def test_latency_and_error_rate_alert_only_above_threshold(spark):
    hourly_cases = [(800.0, 1), (800.5, 2), (2000.0, 5), (2000.5, 6)]
    log_rows = [
        {
            "line_id": hour * 100 + n,
            "logged_at": datetime(2026, 3, 20, hour),
            "event_name": "request_finished",
            "url_path": "/predict",
            "status_code": 503 if n < n_errors else 200,
            "duration_ms": duration,
        }
        for hour, (duration, n_errors) in enumerate(hourly_cases)
        for n in range(100)
    ]
    for monitor in service_health.hourly_latency, service_health.hourly_errors:
        result = rows(
            monitor(table(spark, "api_log", log_rows)), "hour_start", "status"
        )
        assert [status for _, status in result] == ["ok", "alert", "alert", "critical"]


def test_recall_alerts_only_below_threshold_and_alerts_follow_playbook(spark):
    true_positives = {5: 48, 6: 47, 7: 43, 8: 42}
    cases = [
        (month * 100 + n, month, n < true_positives[month])
        for month in true_positives
        for n in range(100)
    ]
    log_rows = [
        prediction(i, str(i), date(2025, month, 9), int(flagged))
        for i, month, flagged in cases
    ]
    cancellation_rows = [
        make_cancellation(i, str(i), date(2025, month, 10)) for i, month, _ in cases
    ]
    monthly_metrics = alerting.monthly_performance(
        table(spark, "inference_log", log_rows),
        table(spark, "cancellations", cancellation_rows),
        AS_OF,
    )
    assert rows(monthly_metrics, "recall", "recall_status", "precision_status") == [
        (0.42, "critical", "ok"),
        (0.43, "alert", "ok"),
        (0.47, "alert", "ok"),
        (0.48, "ok", "ok"),
    ]
    alerts = monthly_metrics.selectExpr(
        "'recall' metric", "recall_status status"
    ).distinct()
    assert rows(
        alerting.with_response(alerts), "status", "deadline_days", "recipients"
    ) == [
        ("alert", 5, ["ml"]),
        ("critical", 0, ["ml", "crm"]),
        ("ok", None, None),
    ]


def test_degradation_of_exactly_five_percent_does_not_trigger_retraining(spark):
    monthly_metrics = create_small_df(
        spark, [(day(0), 0.665), (day(30), 0.63)], "month_start date, x double"
    )
    rates = {name: col("x") for name in classification.RATES}
    statuses = {f"{name}_status": lit("ok") for name in alerting.QUALITY_LIMITS}
    degradation = alerting.measure_quality_degradation(
        monthly_metrics.withColumns(rates | statuses)
    )
    result = rows(
        degradation.filter("metric = 'precision'"), "relative_loss", "retrain"
    )
    assert_same_rows(result, [(0.05, False), (0.1, True)])


def test_monthly_score_drift_uses_first_week_as_baseline(spark):
    scores = [(0, 0.1), (0, 0.2), (0, 0.3), (0, 0.4), (35, 0.3), (35, 0.9)]
    log_rows = [
        prediction(n, "a", day(offset), score=score)
        for n, (offset, score) in enumerate(scores)
    ]
    shifts = drift.score_distribution_shift(table(spark, "inference_log", log_rows))
    assert rows(shifts, "month_start", "n_baseline", "n_current", "ks", "status") == [
        (date(2025, 6, 1), 4, 4, 0, "ok"),
        (date(2025, 7, 1), 4, 2, 0.5, "ok"),
    ]


def test_unseen_category_is_reported_at_one_percent_or_more(spark):
    baseline = create_small_df(spark, [("old",)], "x string")
    values = ["new"] * 2 + ["rare"] + [None] * 7 + ["old"] * 190
    current = create_small_df(
        spark, [(1, value) for value in values], "week int, x string"
    )
    unseen = drift.find_unseen_categories(baseline, current, ["x"], "week")
    assert rows(unseen) == [(1, "x", "new", 2, 0.01)]


def test_campaign_return_is_based_on_targeted_customers(spark):
    scored_rows = [
        (MONDAY, f"{n:02}", n / 20, int(n in (19, 17, 3, 2))) for n in range(20)
    ]
    schema = "week_start date, customerid string, score double, actual int"
    assert_same_rows(
        rows(
            risk.evaluate_campaign_return(
                create_small_df(spark, scored_rows, schema)
            ).drop("week_start")
        ),
        [
            (10, 20, 2, 4, 1, 2.5, 100, 500, 5.0),
            (15, 20, 3, 4, 2, 10 / 3, 150, 1000, 20 / 3),
        ],
    )


def test_segments_use_latest_record_per_customer(spark):
    report_rows = [
        make_report_row(1, "a", contract="Two year"),
        make_report_row(2, "a", contract="One year", monthlycharges=30.0),
        make_report_row(3, "b", contract="One year", monthlycharges=50.0),
    ]
    reports = table(spark, "crm_reports", report_rows)
    labelled_predictions = create_small_df(
        spark,
        [
            (customer_id, MONDAY, "v1", 1, int(customer_id == "a"))
            for customer_id in "abc"
        ],
        "customerid string, week_start date, model_version string, actual int, predicted int",
    )
    assert rows(
        segments.confusion_by_segment(labelled_predictions, reports, "contract")
    ) == [
        ("One year", 0, 0, 1, 1),
        ("unknown", 0, 0, 1, 0),
    ]
    assert rows(
        segments.missed_churners_by_segment(labelled_predictions, reports, ["contract"])
    ) == [
        ("contract", "One year", 2, 1, 0.5),
        ("contract", "unknown", 1, 1, 1),
    ]
    log = table(spark, "inference_log", [prediction(1, "a", day(2), 1)])
    assert rows(segments.revenue_at_risk(reports, log)) == [
        (MONDAY, "One year", 2, 1, 1, 80, 30)
    ]
    rescored = reports.filter("line_no > 1").selectExpr(
        "customerid", "report_date", "1 churn"
    )
    assert rows(segments.compare_with_logged(labelled_predictions, rescored)) == [
        ("v1", "logged", 0, 0, 1, 1),
        ("v1", "published", 0, 0, 0, 2),
    ]


def test_tuned_threshold_is_highest_that_meets_target_recall(spark):
    scores = create_small_df(
        spark, zip([0.9] * 6 + [0.4, 0.3, 0.3, 0.1]), "score double"
    )
    assert [recall_threshold(scores, recall) for recall in (0.5, 0.7, 0.71)] == [
        0.9,
        0.4,
        0.3,
    ]
    assert recall_threshold(scores.limit(0), 0.7) is None


def test_suspect_labels_are_flagged_for_all_four_reasons(spark):
    customer_ids = ["gone", "listed", "sound", "late", "prompt", "quiet"]
    report_rows = [
        make_report_row(n, customer_id) for n, customer_id in enumerate(customer_ids)
    ]
    report_rows += [
        make_report_row(10 + n, customer_id, day(30))
        for n, customer_id in enumerate(customer_ids[:3])
    ]
    cancellations = [
        make_cancellation(1, "gone", MONDAY),
        make_cancellation(2, "late", day(30), str(day(31))),
        make_cancellation(3, "prompt", day(3), str(day(31))),
        make_cancellation(4, "prompt", day(9), f"{day(30)} 23:59"),
        make_cancellation(5, "listed", day(29)),
    ]
    reports = table(spark, "crm_reports", report_rows)
    cancellations = table(spark, "cancellations", cancellations * 2)
    observed = reports.filter("line_no < 10").select("customerid", "report_date")
    labelled = outcomes.label_churn(observed, cancellations, "report_date", AS_OF)
    assert rows(
        label_checks.find_suspect_labels(labelled, reports, cancellations).drop(
            "report_date"
        )
    ) == [
        ("gone", "already_cancelled", 0),
        ("late", "recorded_late", 1),
        ("listed", "still_reported", 1),
        ("quiet", "vanished", 0),
    ]


def test_offer_outcomes_use_contract_as_of_contact_date(spark):
    def make_contact(contact_id, customer_id, contacted_on, cost_cents=100):
        base_fields = {
            "contact_id": contact_id,
            "customerid": customer_id,
            "contacted_on": contacted_on,
        }
        return base_fields | {"offer": "discount", "cost_cents": cost_cents}

    contact_rows = [
        make_contact(1, "a", day(-1)),
        make_contact(2, "a", day(0), None),
        make_contact(3, "a", day(1)),
    ]
    contact_rows += [make_contact(4, "a", day(7)), make_contact(5, None, day(0))]
    contact_rows += [make_contact(6, "a", date(2026, 3, 2))]
    report_rows = [
        make_report_row(1, "a", contract="One year"),
        make_report_row(2, "a", day(7), contract=None),
    ]
    cancellation_rows = [
        make_cancellation(1, "a", day(31)),
        make_cancellation(2, "a", day(2), str(AS_OF)),
    ]
    result = campaigns.summarize_offer_outcomes(
        table(spark, "campaign_contacts", contact_rows * 2),
        table(spark, "crm_reports", report_rows),
        table(spark, "cancellations", cancellation_rows),
        AS_OF,
    )
    assert rows(result) == [
        ("discount", "One year", 2, 1, 1, 0.5, 51),
        ("discount", "unknown", 2, 1, 1, 0.5, 2),
    ]
