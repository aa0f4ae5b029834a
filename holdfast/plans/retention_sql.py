"""DuckDB SQL implementations of the retention queries."""

from holdfast.plans.shared_sql import (
    AS_OF,
    LATEST_REPORT_ROWS,
    IS_VALID,
    WEEKLY_PREDICTIONS,
    with_actual,
)

_DISTINCT_CANCELLATIONS = """(
    SELECT DISTINCT customerid, cancelled_on FROM cancellations WHERE cancelled_on IS NOT NULL
)"""
_RISK_RANK = (
    "row_number() OVER (PARTITION BY week_start ORDER BY score DESC, customerid)"
)


def _calendar_sql(unit: str) -> str:
    return f"""(
        SELECT unnest(generate_series(
            date_trunc('{unit}', min(cancelled_on)), max(cancelled_on), INTERVAL 1 {unit}
        ))::DATE AS {unit}_start
        FROM cancellations
    )"""


WEEKLY_TOP_RISK = f"""
SELECT week_start, customerid, {_RISK_RANK} AS risk_rank, score
FROM {WEEKLY_PREDICTIONS} WHERE score IS NOT NULL
QUALIFY risk_rank <= (count(*) OVER (PARTITION BY week_start) + 9) // 10
"""

CAMPAIGN_RETURN = f"""
WITH ranked AS (
    SELECT week_start, actual, {_RISK_RANK} AS place, count(*) OVER (PARTITION BY week_start) AS size
    FROM {with_actual(WEEKLY_PREDICTIONS)} WHERE score IS NOT NULL AND actual IS NOT NULL
)
SELECT week_start, top_pct, count(*) AS n_customers, count(*) FILTER (contacted) AS n_contacted,
       count(*) FILTER (actual = 1) AS n_churners,
       count(*) FILTER (contacted AND actual = 1) AS n_reached,
       (n_reached / n_contacted) / nullif(n_churners / n_customers, 0) AS lift,
       50 * n_contacted AS campaign_cost, 500 * n_reached AS value_reached,
       value_reached / campaign_cost AS value_per_cost
FROM (SELECT *, place <= (size * top_pct + 99) // 100 AS contacted
      FROM ranked, (VALUES (10), (15)) lists(top_pct))
GROUP BY week_start, top_pct
"""

WEEKLY_RISK_TREND = f"""
WITH weeks AS (
    SELECT week_start, count(*) AS n_customers, avg(score) AS mean_score,
           avg(churn) AS flagged_share
    FROM {WEEKLY_PREDICTIONS} GROUP BY week_start
)
SELECT w.*, w.mean_score - b.mean_score AS score_change,
       w.flagged_share - b.flagged_share AS flagged_change
FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start - 7
"""

CUSTOMER_RISK_CHANGES = f"""
SELECT w.customerid, w.week_start, if(w.churn = 1, 'raised', 'cleared') AS direction, w.score,
       b.score AS previous_score
FROM {WEEKLY_PREDICTIONS} w
JOIN {WEEKLY_PREDICTIONS} b ON b.customerid = w.customerid AND b.week_start = w.week_start - 7
WHERE w.churn <> b.churn
"""

SEGMENT_REVENUE_AT_RISK = f"""
SELECT report_date, contract, count(*) AS n_customers, count(churn) AS n_scored,
       count(*) FILTER (churn = 1) AS n_flagged, sum(monthlycharges) AS revenue,
       coalesce(sum(monthlycharges) FILTER (churn = 1), 0) AS revenue_at_risk
FROM {LATEST_REPORT_ROWS} l
LEFT JOIN {WEEKLY_PREDICTIONS} p ON p.customerid = l.customerid AND p.week_start = l.report_date
WHERE {IS_VALID}
GROUP BY report_date, contract
"""

LABEL_OBSERVATIONS = f"""
SELECT customerid, report_date,
       CASE WHEN report_date + 30 < {AS_OF} THEN (earliest IS NOT NULL)::INTEGER END AS label,
       CASE WHEN report_date + 30 < {AS_OF} THEN earliest END AS cancelled_on
FROM (
    SELECT DISTINCT customerid, report_date, (
        SELECT min(cancelled_on) FROM cancellations c
        WHERE c.customerid = r.customerid AND recorded_at < {AS_OF}
          AND cancelled_on - report_date BETWEEN 1 AND 30) AS earliest
    FROM crm_reports r
    WHERE customerid IS NOT NULL AND report_date >= {AS_OF} - INTERVAL 12 MONTH
      AND report_date < {AS_OF})
"""

LABEL_VALIDATION = f"""
SELECT customerid, report_date, issue, label
FROM (
    SELECT customerid, report_date, label, unnest([
        if(EXISTS (
            FROM cancellations c
            WHERE c.customerid = o.customerid AND c.cancelled_on <= o.report_date
        ), 'already_cancelled', NULL),
        if((
            SELECT bool_and(recorded_at::DATE > o.report_date + 30) FROM cancellations c
            WHERE c.customerid = o.customerid AND c.cancelled_on - o.report_date BETWEEN 1 AND 30
        ), 'recorded_late', NULL),
        if(label = 1 AND last_seen > cancelled_on, 'still_reported', NULL),
        if(label = 0 AND EXISTS (
            FROM (SELECT DISTINCT report_date FROM crm_reports) r
            WHERE r.report_date > last_seen AND r.report_date - o.report_date BETWEEN 1 AND 30
        ), 'vanished', NULL)]) AS issue
    FROM ({LABEL_OBSERVATIONS}) o
    JOIN (SELECT customerid, max(report_date) AS last_seen FROM crm_reports GROUP BY ALL)
        USING (customerid))
WHERE label IS NOT NULL AND issue IS NOT NULL
"""

OFFER_OUTCOMES = f"""
SELECT coalesce(offer, 'unknown') AS offer, coalesce(contract, 'unknown') AS segment,
       count(*) AS n_contacts, count(DISTINCT customerid) AS n_customers,
       count(*) FILTER (lost) AS n_lost, avg((NOT lost)::INTEGER) AS stay_rate,
       sum(coalesce(cost_cents, 5000)) / 100 AS cost
FROM (
    SELECT k.*, contract, EXISTS (
        FROM cancellations c
        WHERE c.customerid = k.customerid AND c.recorded_at < {AS_OF}
          AND cancelled_on <= contacted_on + 30) AS lost
    FROM (SELECT DISTINCT * FROM campaign_contacts WHERE contacted_on + 30 < {AS_OF}) k
    ASOF LEFT JOIN {LATEST_REPORT_ROWS} r ON r.customerid = k.customerid AND contacted_on >= report_date
    WHERE k.customerid IS NOT NULL)
GROUP BY 1, 2
"""

ATTACH_OUTCOMES = f"""
SELECT DISTINCT prediction_id, customerid, scored_at::DATE AS scored_on, churn, actual
FROM {with_actual("inference_log")}
"""

MONTHLY_RETENTION_KPIS = f"""
SELECT month_start, count(cancelled_on) AS n_cancellations,
       count(DISTINCT customerid) AS n_customers,
       count(*) FILTER (cancelled_on >= opened_on) AS n_lifetimes,
       avg(cancelled_on - opened_on) FILTER (cancelled_on >= opened_on) AS mean_lifetime_days
FROM {_calendar_sql("month")}
LEFT JOIN {_DISTINCT_CANCELLATIONS} ON date_trunc('month', cancelled_on) = month_start
LEFT JOIN crm_accounts USING (customerid)
GROUP BY month_start
"""

QUARTERLY_CANCELLATION_GOAL = f"""
WITH quarters AS (
    SELECT quarter_start, count(cancelled_on) AS n
    FROM {_calendar_sql("quarter")}
    LEFT JOIN {_DISTINCT_CANCELLATIONS} ON date_trunc('quarter', cancelled_on) = quarter_start
    GROUP BY quarter_start
)
SELECT q.quarter_start, q.n AS n_cancellations, b.n AS n_year_before,
       q.n / nullif(b.n, 0) - 1 AS relative_change, 4 * q.n <= 3 * nullif(b.n, 0) AS goal_met
FROM quarters q LEFT JOIN quarters b ON b.quarter_start = q.quarter_start - INTERVAL 12 MONTH
"""

PURGE_CUSTOMER_HISTORY = f"""
WITH dated AS (
    SELECT 'crm_reports' AS table_name, customerid, report_date AS day FROM crm_reports
    UNION ALL SELECT 'inference_log', customerid, scored_at::DATE FROM inference_log
    UNION ALL SELECT 'cancellations', customerid, coalesce(cancelled_on, recorded_at::DATE)
    FROM cancellations
    UNION ALL SELECT 'campaign_contacts', customerid, coalesce(contacted_on, recorded_at::DATE)
    FROM campaign_contacts),
judged AS (
    SELECT *, CASE WHEN day < {AS_OF} - INTERVAL 12 MONTH THEN 'expired'
                   WHEN customerid IS NULL OR customerid IN (SELECT customerid FROM crm_accounts)
                   THEN 'kept' ELSE 'erased' END AS fate
    FROM dated)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS n_before,
       count(*) FILTER (fate = 'expired') AS n_expired,
       count(*) FILTER (fate = 'erased') AS n_erased, count(*) FILTER (fate = 'kept') AS n_kept,
       count(DISTINCT customerid) FILTER (fate = 'kept') AS n_customers
FROM judged
GROUP BY ALL
"""
