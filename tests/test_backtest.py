"""Tests that the backtest trains each month's model on point-in-time correct data."""

from datetime import date, datetime

import numpy as np
import pytest

from holdfast.jobs.backtest import backtest_retraining, known_on, build_report_history
from holdfast.plans.training_sql import POINT_IN_TIME_ROWS
from holdfast.spec import TELECOM
from tests.support import (
    MONDAY,
    make_cancellation,
    make_report_row,
    rows,
    run_sql,
    table,
)


def query_point_in_time_rows(data_dir, as_of_date):
    return run_sql(
        data_dir, POINT_IN_TIME_ROWS.replace("$day", f"DATE '{as_of_date}'")
    ).to_pandas()


def fit_reference_model(train_pdf):
    """Fit the logistic baseline on ``train_pdf`` and return a function that predicts logits."""
    numeric_values = train_pdf[TELECOM.numeric].to_numpy(float)
    categories = [
        (name, value) for name in TELECOM.text for value in set(train_pdf[name])
    ]

    def build_design_matrix(pdf):
        standardized = (
            pdf[TELECOM.numeric].to_numpy(float) - numeric_values.mean(0)
        ) / numeric_values.std(0)
        indicators = [pdf[name] == value for name, value in categories]
        return np.column_stack([np.ones(len(pdf)), standardized, *indicators])

    x = build_design_matrix(train_pdf)
    penalty, weights = np.diag([0.0] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_pdf["label"].to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    return lambda pdf: (build_design_matrix(pdf) * weights).sum(axis=1)


def reference_metrics(logits, labels):
    pairwise_diffs = logits[labels == 1][:, None] - logits[labels == 0]
    auc = (
        float(np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2))
        if pairwise_diffs.size
        else None
    )
    log_loss = np.mean(np.logaddexp(0, logits) - labels * logits)
    return (
        len(labels),
        labels.sum(),
        float(np.mean(1 / (1 + np.exp(-logits)))),
        float(log_loss),
        auc,
    )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (date(2025, 7, 1), []),
        (date(2025, 8, 1), [(1, 0), (3, 0)]),
        (date(2025, 9, 1), [(2, 0)]),
        (date(2025, 10, 1), [(2, 1)]),
        (date(2026, 7, 1), []),
    ],
)
def test_late_corrections_and_cancellations_apply_only_after_arrival(
    spark, day, expected
):
    late_arrival = {"extracted_at": datetime(2025, 8, 1)}
    reports = [
        make_report_row(1, "corrected"),
        make_report_row(2, "corrected") | late_arrival,
        make_report_row(3, "spoiled"),
        make_report_row(4, "spoiled", gender="?") | late_arrival,
        make_report_row(5, None),
    ]
    cancellations = [make_cancellation(1, "corrected", "2025-07-02", "2025-09-01")] * 2
    cancellations += [
        make_cancellation(2, "spoiled", MONDAY),
        make_cancellation(3, "spoiled", None),
    ]
    tables = table(spark, "crm_reports", reports), table(
        spark, "cancellations", cancellations
    )
    history = build_report_history(*tables, date(2027, 1, 1))
    assert rows(known_on(history, day), "line_no", "label") == expected


def test_backtest_is_empty_without_churners(spark):
    tables = table(spark, "crm_reports", [make_report_row(1, "a")]), table(
        spark, "cancellations", []
    )
    assert backtest_retraining(
        *tables, MONDAY, date(2025, 9, 1), date(2026, 1, 1)
    ).isEmpty()
