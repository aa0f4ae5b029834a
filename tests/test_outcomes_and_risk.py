"""Edge-case tests for churn labels derived from cancellations, call lists and KPIs."""

import random
from datetime import date, timedelta

import pytest

from holdfast.operators import kpis, outcomes, risk
from holdfast.runtime import create_small_df
from tests.support import make_cancellation, customer, prediction, rows, table

AS_OF = date(2025, 6, 1)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(4)
    customer_ids = ["pool"] * 8 + list("abcdefghij")

    def random_date():
        return date(2025, 1, 1) + timedelta(rng.randrange(170))

    predictions = [
        prediction(
            i,
            rng.choice([*customer_ids, None]),
            f"{random_date()}T23:59",
            rng.randrange(2),
        )
        for i in range(500)
    ]
    cancellations = [
        make_cancellation(
            i, rng.choice(customer_ids), random_date(), str(random_date())
        )
        for i in range(30)
    ]
    return predictions, [*cancellations, make_cancellation(30, "a", None)]


def days_between(pred, cancellation):
    """Return days from prediction to cancellation, or 0 if customers differ or the date is null."""
    if (
        pred["customerid"] != cancellation["customerid"]
        or cancellation["cancelled_on"] is None
    ):
        return 0
    return (cancellation["cancelled_on"] - pred["scored_at"].date()).days


@pytest.mark.parametrize("horizon", [1, 30, 45])
def test_outcomes_match_brute_force(spark, many_partitions, history, horizon):
    predictions, cancellations = history
    known_cancellations = [c for c in cancellations if c["recorded_at"].date() < AS_OF]

    def expected_label(pred):
        if (
            pred["customerid"] is None
            or pred["scored_at"].date() + timedelta(horizon) >= AS_OF
        ):
            return None
        return int(
            any(1 <= days_between(pred, c) <= horizon for c in known_cancellations)
        )

    log_df = table(spark, "inference_log", predictions * 2)
    cancellations_df = table(spark, "cancellations", cancellations * 2)
    labelled_df = outcomes.prediction_outcomes(log_df, cancellations_df, AS_OF, horizon)
    assert rows(labelled_df, "prediction_id", "actual") == list(
        enumerate(map(expected_label, predictions))
    )


def test_warnings_match_brute_force(spark, many_partitions, history):
    predictions, cancellations = history
    expected = []
    for cancellation in cancellations[:-1]:
        prior_predictions = [
            pred for pred in predictions if 1 <= days_between(pred, cancellation) <= 30
        ]
        warning_times = [
            pred["scored_at"] for pred in prior_predictions if pred["churn"]
        ]
        expected.append(
            (
                cancellation["cancel_id"],
                len(prior_predictions),
                len(warning_times),
                min(warning_times, default=None),
            )
        )
    daily_df = outcomes.aggregate_daily_warnings(
        table(spark, "inference_log", predictions)
    )
    matched_df = outcomes.count_warnings_before_churn(
        table(spark, "cancellations", cancellations), daily_df
    )
    assert rows(matched_df.drop("customerid", "cancelled_on")) == expected


def test_label_horizon_covers_days_1_through_30(spark):
    observation_dates = [
        date(2025, 3, 1),
        date(2025, 3, 2),
        date(2025, 4, 1),
        date(2025, 5, 1),
        date(2025, 5, 2),
    ]
    observations_df = create_small_df(
        spark, [("a", day) for day in observation_dates], "customerid string, day date"
    )
    cancellations_df = table(
        spark,
        "cancellations",
        [
            make_cancellation(1, "a", "2025-04-01"),
            make_cancellation(2, "a", "2025-05-09"),
        ],
    )
    labelled_df = outcomes.label_churn(observations_df, cancellations_df, "day", AS_OF)
    assert [label for _, label in rows(labelled_df, "day", "label")] == [
        0,
        1,
        0,
        1,
        None,
    ]


def test_call_list_uses_latest_prediction_and_breaks_ties_by_id(spark):
    predictions = [
        prediction(i, f"c{i:02d}", "2025-06-02", score=0.5) for i in range(22)
    ]
    predictions += [
        prediction(90, "c00", "2025-06-08T23:59", score=None),
        prediction(91, "c20", "2025-06-02", score=0.9),
        prediction(92, None, "2025-06-02", score=1.0),
    ]
    top_risk_df = risk.select_top_risk(
        risk.weekly_scores(table(spark, "inference_log", predictions)), 0.1
    )
    assert rows(top_risk_df, "risk_rank", "customerid") == [
        (1, "c20"),
        (2, "c01"),
        (3, "c02"),
    ]


def test_week_over_week_changes_require_consecutive_weeks(spark):
    flags_by_week = {"2025-06-02": 0, "2025-06-09": 1, "2025-06-23": 0}
    log_df = table(
        spark,
        "inference_log",
        [
            prediction(i, "a", *week_flag)
            for i, week_flag in enumerate(flags_by_week.items())
        ],
    )
    assert rows(risk.detect_flag_changes(log_df), "week_start", "direction") == [
        (date(2025, 6, 9), "raised")
    ]
    trend = rows(risk.risk_trend(log_df), "week_start", "flagged_change")
    assert [change for _, change in trend] == [None, 1, None]


def test_rule_scores_match_hand_computed_values(spark):
    low_risk_fields = {
        "contract": "Two year",
        "paymentmethod": "Mailed check",
        "onlinesecurity": "Yes",
    }
    customers = [
        customer(line_no=1, seniorcitizen=0, tenure=7, monthlycharges=89.1),
        customer(line_no=2, seniorcitizen=1, tenure=3, monthlycharges=89.1),
        customer(
            line_no=3,
            seniorcitizen=0,
            tenure=48,
            monthlycharges=59.4,
            **low_risk_fields,
        ),
    ]
    scored = rows(
        risk.with_rule_score(table(spark, "subscribers", customers)), "line_no", "score"
    )
    assert [score for _, score in scored] == pytest.approx(
        [0.8953, 0.9565, 0.2112], abs=5e-5
    )


def test_kpis_include_empty_periods_and_goal_is_met_at_boundary(spark):
    cancellation_dates = ["2024-01-05"] * 4 + ["2025-02-01"] * 3 + ["2025-04-30"]
    cancellations_df = table(
        spark,
        "cancellations",
        [make_cancellation(i, f"c{i}", day) for i, day in enumerate(cancellation_dates)]
        * 2,
    )
    assert [
        quarter[1:] for quarter in rows(kpis.yearly_reduction(cancellations_df))
    ] == [
        (4, None, None, None),
        *[(0, None, None, None)] * 3,
        (3, 4, -0.25, True),
        (1, 0, None, None),
    ]
    open_dates = {"c0": date(2024, 1, 1), "c1": date(2024, 2, 1), "c2": None}
    accounts_df = table(
        spark,
        "crm_accounts",
        [{"customerid": c, "opened_on": d} for c, d in open_dates.items()],
    )
    months = rows(kpis.monthly_cancellations(cancellations_df, accounts_df))
    assert len(months) == 16
    assert months[:2] == [
        (date(2024, 1, 1), 4, 4, 1, 4.0),
        (date(2024, 2, 1), 0, 0, 0, None),
    ]
