"""Tests that sketch-based approximate queries stay within their documented error bounds."""

import math

import pytest

from holdfast.operators.drift import NUMERIC_FEATURES
from holdfast.plans import (
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    profiling,
    retention,
)
from holdfast.plans.shared_sql import (
    WEEKLY_PREDICTIONS,
    unpivot_features,
    with_repaired_charges,
)
from holdfast.spec import TELECOM
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


def pair_with_sql_rows(result, data_dir, sql, n_keys):
    """Join result and SQL rows on the first ``n_keys`` columns; return pairs of non-key values."""
    sql_rows = [tuple(record.values()) for record in run_sql(data_dir, sql).to_pylist()]
    expected = {row[:n_keys]: row[n_keys:] for row in sql_rows}
    actual = {row[:n_keys]: row[n_keys:] for row in rows(result)}
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in actual]


def assert_near_rank(value, sorted_values, p, rank_error):
    n = len(sorted_values)
    min_rank = max(math.floor((p - rank_error) * n), 1)
    max_rank = min(math.ceil((p + rank_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def test_weekly_quartiles(spark, large_data):
    sql = f"""
        SELECT report_date, feature, list(value ORDER BY value)
        FROM {unpivot_features(with_repaired_charges("crm_reports"), NUMERIC_FEATURES, "report_date")}
        WHERE value IS NOT NULL GROUP BY ALL"""
    result = profiling.weekly_quartiles_approx(spark, large_data)
    for (n, mean, minimum, *quartiles, maximum), (values,) in pair_with_sql_rows(
        result, large_data, sql, 2
    ):
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        assert mean == pytest.approx(sum(values) / n)
        for quartile, p in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(quartile, values, p, 0.005)


def test_distinct_counts(spark, large_data):
    sql = " UNION ALL ".join(
        f"""SELECT coalesce(month, 'all') AS period, '{name}' AS name, count({name}) AS n,
                   count(DISTINCT {name}) AS n_distinct
            FROM (SELECT *, strftime(report_date, '%Y-%m') AS month FROM crm_reports)
            GROUP BY ROLLUP (month)"""
        for name in ["customerid", *TELECOM.names()]
    )
    result = profiling.distinct_counts_approx(spark, large_data)
    for (n, estimate), (exact_n, exact) in pair_with_sql_rows(
        result, large_data, sql, 2
    ):
        assert n == exact_n
        assert abs(estimate - exact) <= 0.05 * exact


def test_client_latency(spark, large_data):
    sql = """
        SELECT logged_at::DATE, coalesce(client_ip, 'unknown'),
               list(duration_ms ORDER BY duration_ms)
        FROM (SELECT DISTINCT * FROM api_log)
        WHERE event_name IN ('request_finished', 'request_failed') AND url_path = '/predict'
          AND duration_ms IS NOT NULL
        GROUP BY ALL"""
    result = monitoring.client_latency_approx(spark, large_data)
    for (n, p50, p95, max_latency), (values,) in pair_with_sql_rows(
        result, large_data, sql, 2
    ):
        assert (n, max_latency) == (len(values), values[-1])
        assert_near_rank(p50, values, 0.5, 0.01)
        assert_near_rank(p95, values, 0.95, 0.01)


def test_top_risk_cutoffs(spark, large_data):
    sql = f"""
        SELECT week_start, top_pct, top_pct / 100 AS share, list(score)
        FROM {WEEKLY_PREDICTIONS}, (VALUES (10), (15)) lists(top_pct)
        WHERE score IS NOT NULL GROUP BY ALL"""
    result = retention.top_risk_cutoffs_approx(spark, large_data)
    for (n, cutoff, n_selected), (share, scores) in pair_with_sql_rows(
        result, large_data, sql, 2
    ):
        assert cutoff in scores
        assert (n, n_selected) == (
            len(scores),
            sum(score >= cutoff for score in scores),
        )
        assert n_selected >= (share - 0.005) * n - 1
        assert sum(score > cutoff for score in scores) <= (share + 0.005) * n + 1


def test_numeric_drift(spark, large_data):
    result = monitoring.numeric_drift_approx(spark, large_data)
    for estimate, exact in pair_with_sql_rows(
        result, large_data, monitoring_sql.NUMERIC_DRIFT, 2
    ):
        assert estimate == pytest.approx(exact[:3], abs=0.01)


def test_ranking_metrics(spark, large_data):
    sql = f"""
        SELECT model_name, n_positive, n_negative, roc_auc, average_precision
        FROM ({evaluation_sql.ROC_AUC})
        JOIN ({evaluation_sql.AVERAGE_PRECISION}) USING (model_name)"""
    result = evaluation.ranking_metrics_approx(spark, large_data)
    for estimate, exact in pair_with_sql_rows(result, large_data, sql, 1):
        assert estimate == pytest.approx(exact, abs=0.005)
