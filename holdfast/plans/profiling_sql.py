"""DuckDB SQL implementations of the profiling queries."""

from holdfast.plans.shared_sql import (
    FEATURES,
    IS_ALLOWED,
    LABEL,
    PARSED_CHARGES,
    unpivot_features,
    with_repaired_charges,
)
from holdfast.spec import TELECOM

_COLUMNS = ["customerid", *TELECOM.names(), "churn"]
_TEXT_COLUMNS = ["customerid", *TELECOM.text, "totalcharges", "churn"]
_ANY_NULL = " OR ".join(
    f"{name} IS NULL" for name in TELECOM.names() if name != "totalcharges"
)
_QUARTILES = """
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""

DATA_READINESS_REPORT = f"""
SELECT count(*) AS n_rows,
       {len(_COLUMNS)} AS n_columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM subscribers))
           AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customerid FROM subscribers))
           AS duplicate_ids,
       count(*) FILTER ({PARSED_CHARGES} IS NULL) AS unparseable_charges,
       count(*) FILTER ({PARSED_CHARGES} IS NULL AND tenure = 0) AS unparseable_new,
       count(*) FILTER ({_ANY_NULL}) AS incomplete_rows,
       avg((churn = 'Yes')::INTEGER) AS positive_rate
FROM subscribers
"""

EXTRACT_PREVIEW = "SELECT * FROM subscribers ORDER BY line_no LIMIT 5"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{TELECOM.role_of(name)}' AS role,
           replace(lower(typeof(any_value({name}))), 'varchar', 'string') AS data_type,
           count(*) AS n_rows, count({name}) AS n_non_null, count(*) - count({name}) AS n_null
    FROM subscribers""" for ordinal, name in enumerate(_COLUMNS, 1))

NUMERIC_SUMMARY = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, {_QUARTILES}, max(value) AS maximum
FROM {unpivot_features(with_repaired_charges("subscribers"), TELECOM.numeric)}
GROUP BY feature
"""

CATEGORICAL_SUMMARY = f"""
SELECT feature AS column_name, sum(n)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT feature, value, count(value) AS n
      FROM {unpivot_features("subscribers", _TEXT_COLUMNS)} GROUP BY ALL)
GROUP BY feature
"""

CLASS_DISTRIBUTION = """
SELECT churn, n, n / sum(n) OVER () AS share,
       round_even(10000 * n / sum(n) OVER (), 0) / 100 AS "percent"
FROM (SELECT churn, count(*) AS n FROM subscribers WHERE churn IS NOT NULL GROUP BY churn)
"""

CHURN_BY_CATEGORY = f"""
SELECT feature, value AS category, count(*) FILTER (label = 1) AS n_churned,
       count(*) FILTER (label = 0) AS n_stayed, avg(label) AS churn_rate
FROM {unpivot_features("subscribers", TELECOM.text, f"{LABEL} AS label")}
WHERE value IS NOT NULL
GROUP BY ALL
"""

BOX_STATS_BY_CHURN = f"""
WITH points AS (
    SELECT * FROM {unpivot_features("subscribers", ["tenure", "monthlycharges"], f"{LABEL} AS label")}
    WHERE value IS NOT NULL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM points
    JOIN (SELECT feature, label, {_QUARTILES} FROM points GROUP BY ALL) USING (feature, label)
)
SELECT feature, label, count(*) AS n, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""

UNPARSEABLE_TOTAL_CHARGES = f"""
SELECT line_no, customerid, tenure, monthlycharges, totalcharges, churn
FROM subscribers WHERE {PARSED_CHARGES} IS NULL
"""

REPORT_DUPLICATES = f"""
SELECT report_date, sum(n)::BIGINT AS n_rows, sum(n - versions)::BIGINT AS duplicate_rows,
       sum(n - 1)::BIGINT AS duplicate_ids, count(*) FILTER (versions > 1) AS conflicting_ids,
       max(n) AS largest_group
FROM (SELECT report_date, customerid, count(*) AS n, count(DISTINCT row({FEATURES})) AS versions
      FROM crm_reports GROUP BY ALL)
GROUP BY report_date
"""

WEEKLY_INPUT_QUALITY = " UNION ALL ".join(f"""
    SELECT report_date, '{name}' AS feature, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count({name}) FILTER (({predicate}) IS NOT TRUE) AS n_disallowed,
           (n_null + n_disallowed) / n_rows AS bad_share
    FROM crm_reports GROUP BY report_date""" for name, predicate in IS_ALLOWED.items())

_SERVICE_FEATURES = TELECOM.names()[5:14]

SERVICE_BUNDLE_CHURN = f"""
WITH lowered AS (
    SELECT churn, [lower(x) FOR x IN [{", ".join(_SERVICE_FEATURES)}]] AS said FROM subscribers),
holdings AS (
    SELECT churn, [{_SERVICE_FEATURES}[i] FOR i IN range(1, 10) IF said[i] IN ('yes', 'dsl', 'fiber optic')]
           AS held,
           len([x FOR x IN said IF x IN ('no', 'no phone service', 'no internet service')]) AS n_not
    FROM lowered)
SELECT CASE WHEN len(held) + n_not < 9 THEN 'unrecognized' WHEN n_not = 9 THEN 'none'
            ELSE array_to_string(held, '+') END AS bundle,
       if(len(held) + n_not = 9, len(held), NULL)::INTEGER AS n_services,
       count(*) AS n_rows, count(*) FILTER (churn = 'Yes') AS n_churned, avg({LABEL}) AS churn_rate
FROM holdings
GROUP BY ALL
"""
