"""DuckDB SQL for the monitoring queries."""

from holdfast.plans.scoring_sql import WEEKLY_SCORING_EXPORT
from holdfast.plans.shared_sql import (
    AS_OF,
    CONFUSION_COUNTS,
    LATEST_REPORT_ROWS,
    CLASSIFICATION_METRICS,
    WEEKLY_PREDICTIONS,
    unpivot_features,
    with_repaired_charges,
    with_actual,
)
from holdfast.spec import TELECOM

_NUMERIC_FEATURES = ["tenure", "monthlycharges", "totalcharges"]
_CATEGORICAL_FEATURES = ["contract", "internetservice", "paymentmethod"]
_PREDICTIONS_WITH_OUTCOMES = with_actual(WEEKLY_PREDICTIONS)
_PREDICTIONS = """(
    SELECT DISTINCT *, date_trunc('week', scored_at)::DATE AS week_start FROM inference_log)"""
_API_LOG_EVENTS = (
    "(SELECT DISTINCT *, date_trunc('hour', logged_at) AS hour_start FROM api_log)"
)
_IS_TERMINAL_EVENT = "event_name IN ('request_finished', 'request_failed')"


def _status(critical_condition: str, alert_condition: str) -> str:
    return f"CASE WHEN {critical_condition} THEN 'critical' WHEN {alert_condition} THEN 'alert' ELSE 'ok' END"


def _paired_counts_sql(baseline: str, current: str) -> str:
    """Build a subquery of baseline (``a``) and current (``b``) counts per period, feature and value."""
    return f"""(
        SELECT period, feature, value, count(value) FILTER (is_baseline) AS a,
               count(value) FILTER (NOT is_baseline) AS b,
               sum(a) OVER (PARTITION BY period, feature)::BIGINT AS n,
               sum(b) OVER (PARTITION BY period, feature)::BIGINT AS m
        FROM (SELECT period, feature, value, false AS is_baseline FROM {current}
              UNION ALL
              SELECT period, feature, value, true
              FROM {baseline}, (SELECT DISTINCT period FROM {current}))
        GROUP BY period, feature, value
    )"""


def _ks_tests_sql(baseline: str, current: str) -> str:
    return f"""(
        SELECT *, if(scaled < 0.2, 1, list_sum(
            [2 * (-1) ** (k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)])) AS p
        FROM (
            SELECT period, feature, n AS n_baseline, m AS n_current, max(gap) AS ks,
                   ks * sqrt(n * m / nullif(n + m, 0)) AS scaled
            FROM (SELECT *, abs(sum(a) OVER rising / nullif(n, 0)
                                - sum(b) OVER rising / nullif(m, 0)) AS gap
                  FROM {_paired_counts_sql(baseline, current)}
                  WINDOW rising AS (PARTITION BY period, feature ORDER BY value))
            GROUP BY period, feature, n, m)
    )"""


_NUMERIC_KS_TESTS = _ks_tests_sql(
    unpivot_features(with_repaired_charges("subscribers"), _NUMERIC_FEATURES),
    unpivot_features(
        with_repaired_charges("crm_reports"), _NUMERIC_FEATURES, "report_date AS period"
    ),
)

NUMERIC_DRIFT = f"""
SELECT period AS report_date, feature, n_baseline, n_current, ks, round(p, 6) AS p_value,
       if(p < 0.05, 'alert', 'ok') AS status
FROM {_NUMERIC_KS_TESTS}
"""

_CATEGORY_COUNTS = _paired_counts_sql(
    unpivot_features("subscribers", _CATEGORICAL_FEATURES),
    unpivot_features("crm_reports", _CATEGORICAL_FEATURES, "report_date AS period"),
)

CATEGORICAL_DRIFT = f"""
WITH cells AS (
    SELECT *, nullif((a + b) * n, 0) / (n + m) AS ea, nullif((a + b) * m, 0) / (n + m) AS eb
    FROM {_CATEGORY_COUNTS}
), tests AS (
    SELECT period AS report_date, feature, n AS n_baseline, m AS n_current,
           sum((a - ea) ** 2 / ea + (b - eb) ** 2 / eb) AS chi_square,
           CASE WHEN n > 0 AND m > 0 THEN count(value) - 1 END::INTEGER AS dof
    FROM cells GROUP BY period, feature, n, m
), tails AS (
    SELECT *, CASE WHEN chi_square = 0 THEN 1 WHEN chi_square > 1000 THEN 0 ELSE abs(1 - list_sum([
        exp((dof / 2 + j) * ln(chi_square / 2) - chi_square / 2 - lgamma(dof / 2 + j + 1))
        FOR j IN range(2000)])) END AS p
    FROM tests
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, if(p < 0.05, 'alert', 'ok') AS status FROM tails
"""

NEW_CATEGORY_ALERTS = f"""
SELECT report_date, feature, value AS category, n, share
FROM (SELECT report_date, feature, value, count(*) AS n,
             n / sum(n) OVER (PARTITION BY report_date, feature) AS share
      FROM {unpivot_features("crm_reports", TELECOM.text, "report_date")}
      GROUP BY report_date, feature, value)
ANTI JOIN {unpivot_features("subscribers", TELECOM.text)} USING (feature, value)
WHERE value IS NOT NULL AND share >= 0.01
"""

SCORE_DRIFT = f"""
WITH weeks AS (
    SELECT week_start, avg(score) AS mean_score, avg((score > 0.8)::INTEGER) AS high_share,
           avg((score BETWEEN 0.4 AND 0.6)::INTEGER) AS uncertain_share
    FROM {_PREDICTIONS} WHERE score IS NOT NULL GROUP BY week_start
), shifts AS (
    SELECT *, first(value) OVER (PARTITION BY metric ORDER BY week_start) AS baseline,
           if(metric = 'uncertain_share', value - baseline, abs(value - baseline)) - 1e-12 AS shift
    FROM weeks UNPIVOT (value FOR metric IN (mean_score, high_share, uncertain_share))
)
SELECT week_start, metric, value, baseline,
       CASE metric
           WHEN 'mean_score' THEN {_status("shift > 0.10", "shift > 0.05")}
           WHEN 'high_share' THEN {_status("shift > 0.5 * baseline", "shift > 0.3 * baseline")}
           ELSE {_status("shift > 0.20", "shift > 0.10")}
       END AS status
FROM shifts
"""

POSITIVE_RATE_DRIFT = f"""
SELECT * EXCLUDE (shift), {_status("shift > 0.20", "shift > 0.10")} AS status
FROM (SELECT week_start, count(*) AS n, avg(churn) AS positive_rate,
             first(positive_rate) OVER (ORDER BY week_start) AS baseline,
             abs(positive_rate - baseline) - 1e-12 AS shift
      FROM {_PREDICTIONS} GROUP BY week_start)
"""

_SCORE_KS_TESTS = _ks_tests_sql(
    f"""(SELECT 'score' AS feature, score AS value FROM {_PREDICTIONS} WHERE score IS NOT NULL
         QUALIFY week_start = min(week_start) OVER ())""",
    f"""(SELECT date_trunc('month', scored_at)::DATE AS period, 'score' AS feature, score AS value
         FROM {_PREDICTIONS} WHERE score IS NOT NULL)""",
)

SCORE_DISTRIBUTION_DRIFT = f"""
SELECT period AS month_start, n_baseline, n_current, ks, round(p, 6) AS p_value,
       {_status("p < 0.01", "p < 0.05")} AS status
FROM {_SCORE_KS_TESTS}
"""

PERFORMANCE_ALERTS = f"""
SELECT *, {CLASSIFICATION_METRICS},
       {_status("recall < 0.43", "recall < 0.48")} AS recall_status,
       {_status("accuracy < 0.72", "accuracy < 0.77")} AS accuracy_status,
       {_status('"precision" < 0.56', '"precision" < 0.63')} AS precision_status
FROM (SELECT date_trunc('month', scored_at)::DATE AS month_start, {CONFUSION_COUNTS}
      FROM {_PREDICTIONS_WITH_OUTCOMES} WHERE last_day(scored_at) + 30 < {AS_OF} GROUP BY month_start)
"""

PERFORMANCE_DECLINE = f"""
SELECT month_start, metric, value, at_release::DOUBLE AS baseline,
       1 - value / baseline AS relative_loss, relative_loss > 0.05 + 1e-12 AS retrain
FROM ({PERFORMANCE_ALERTS}), (VALUES
    ('recall', recall, 0.53), ('accuracy', accuracy, 0.82),
    ('precision', "precision", 0.70), ('f1', f1, 0.60)
) quality(metric, value, at_release)
"""

MISSED_CHURNER_PROFILE = f"""
WITH churners AS (
    SELECT * FROM {_PREDICTIONS_WITH_OUTCOMES} p
    LEFT JOIN {LATEST_REPORT_ROWS} l ON l.customerid = p.customerid AND l.report_date = p.week_start
    WHERE actual = 1
)
SELECT model_version, feature, coalesce(value, 'unknown') AS category, count(*) AS n_churners,
       count(*) FILTER (churn = 0) AS n_missed, n_missed / n_churners AS miss_rate
FROM {unpivot_features("churners", _CATEGORICAL_FEATURES, "model_version, churn")}
GROUP BY model_version, feature, category
"""

ROLLBACK_COMPARISON = f"""
WITH pairs AS (
    SELECT model_version, actual, p.churn AS logged, s.churn AS published
    FROM {_PREDICTIONS_WITH_OUTCOMES} p
    JOIN ({WEEKLY_SCORING_EXPORT}) s ON s.customerid = p.customerid AND s.report_date = p.week_start
    WHERE model_version IS NOT NULL AND actual IS NOT NULL
), counts AS (
    SELECT model_version, source, {CONFUSION_COUNTS}
    FROM pairs UNPIVOT (predicted FOR source IN (logged, published)) GROUP BY ALL
)
SELECT * EXCLUDE (f1), 50 * fp + 500 * fn AS cost FROM (SELECT *, {CLASSIFICATION_METRICS} FROM counts)
"""

LATENCY_ALERTS = f"""
SELECT hour_start, count(*) AS n, quantile_cont(duration_ms, 0.95) AS p95_ms,
       {_status("p95_ms > 2000", "p95_ms > 800")} AS status
FROM {_API_LOG_EVENTS} WHERE {_IS_TERMINAL_EVENT} AND url_path = '/predict' AND duration_ms IS NOT NULL
GROUP BY hour_start
"""

ERROR_RATE_ALERTS = f"""
SELECT hour_start, count(*) AS n,
       count(*) FILTER (event_name = 'request_finished' AND status_code // 100 = 4) AS n_4xx,
       count(*) FILTER (event_name = 'request_finished' AND status_code // 100 = 5) AS n_5xx,
       count(*) FILTER (event_name = 'request_failed') AS n_failed,
       (n_4xx + n_5xx + n_failed) / n AS error_rate,
       {_status("error_rate > 0.05", "error_rate > 0.01")} AS status
FROM {_API_LOG_EVENTS} WHERE {_IS_TERMINAL_EVENT}
GROUP BY hour_start
"""

VOLUME_ALERTS = f"""
WITH started AS (SELECT * FROM {_API_LOG_EVENTS} WHERE event_name = 'request_started'),
hours AS (
    SELECT hour_start, count(line_id) AS n
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
              AS hour_start FROM started)
    LEFT JOIN started USING (hour_start)
    GROUP BY hour_start
)
SELECT hour_start, n, total / span AS trailing_mean,
       {_status("5 * n * span < total", "2 * n * span < total")} AS status
FROM (SELECT *, sum(n) OVER day_before AS total, count(*) OVER day_before AS span FROM hours
      WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
"""

RETRAINING_TRIGGERS = f"""
WITH months AS ({PERFORMANCE_ALERTS}),
drifting AS (
    SELECT report_date, feature FROM ({NUMERIC_DRIFT}) WHERE status = 'alert'
    UNION ALL SELECT report_date, feature FROM ({CATEGORICAL_DRIFT}) WHERE status = 'alert'
)
SELECT 'recall' AS reason, month_start AS period_start, recall AS value, []::VARCHAR[] AS features
FROM months WHERE recall_status = 'critical'
UNION ALL
SELECT 'accuracy', month_start, accuracy, [] FROM months WHERE accuracy_status = 'critical'
UNION ALL
SELECT 'feature_drift', d.report_date, count(*), list(d.feature ORDER BY d.feature)
FROM drifting d JOIN drifting b ON b.feature = d.feature AND b.report_date = d.report_date - 7
GROUP BY d.report_date HAVING count(*) >= 2
"""

# The metric columns of the monitoring record, excluding its free-text columns.
MONITORING_CHECKS = f"""
WITH checks AS (
    SELECT 'weekly' AS "cycle", feature AS metric, report_date AS period_start, p_value AS value,
           NULL::DOUBLE AS baseline, status
    FROM ({NUMERIC_DRIFT})
    UNION ALL SELECT 'weekly', feature, report_date, p_value, NULL, status
    FROM ({CATEGORICAL_DRIFT})
    UNION ALL SELECT 'weekly', metric, week_start, value, baseline, status FROM ({SCORE_DRIFT})
    UNION ALL SELECT 'weekly', 'positive_rate', week_start, positive_rate, baseline, status
    FROM ({POSITIVE_RATE_DRIFT})
    UNION ALL SELECT 'monthly', 'score_ks', month_start, p_value, NULL, status
    FROM ({SCORE_DISTRIBUTION_DRIFT})
    UNION ALL SELECT 'monthly', metric, month_start, value, baseline, status
    FROM ({PERFORMANCE_ALERTS}), (VALUES
        ('recall', recall, 0.53, recall_status), ('accuracy', accuracy, 0.82, accuracy_status),
        ('precision', "precision", 0.70, precision_status), ('f1', f1, 0.60, 'ok')
    ) quality(metric, value, baseline, status)
)
SELECT "cycle", metric, period_start,
       if("cycle" = 'weekly', period_start + 6, last_day(period_start)) AS period_end,
       value, baseline, status
FROM checks
"""

# The routed alerts, excluding the free-text action descriptions.
ALERT_ROUTES = f"""
WITH raised AS (
    SELECT metric, period_start::TIMESTAMP AS period_start, status,
           metric IN {tuple(_NUMERIC_FEATURES + _CATEGORICAL_FEATURES)} AS is_feature
    FROM ({MONITORING_CHECKS}) WHERE status <> 'ok'
), alerts AS (
    SELECT metric, period_start, status FROM raised WHERE NOT is_feature
    UNION ALL SELECT 'feature_drift', period_start, 'alert' FROM raised WHERE is_feature
    GROUP BY period_start HAVING count(*) >= 2
    UNION ALL SELECT 'latency', hour_start, status FROM ({LATENCY_ALERTS})
    UNION ALL SELECT 'error_rate', hour_start, status FROM ({ERROR_RATE_ALERTS})
    UNION ALL SELECT 'volume', hour_start, status FROM ({VOLUME_ALERTS})
)
SELECT * FROM alerts LEFT JOIN (VALUES
    ('recall', 'alert', 5, ['ml']), ('recall', 'critical', 0, ['ml', 'crm']),
    ('accuracy', 'alert', 7, ['ml']), ('accuracy', 'critical', 2, ['ml', 'crm']),
    ('feature_drift', 'alert', 3, ['ml']), ('score_ks', 'critical', 2, ['ml']),
    ('positive_rate', 'critical', 0, ['ml']), ('latency', 'critical', 0, ['ml', 'infra']),
    ('volume', 'critical', 0, ['ml', 'infra'])
) playbook(metric, status, deadline_days, recipients) USING (metric, status)
WHERE status <> 'ok'
"""
