"""DuckDB SQL implementations of the report and request scoring queries."""

from holdfast.plans.retention_sql import LABEL_OBSERVATIONS
from holdfast.plans.shared_sql import (
    LATEST_REPORT_ROWS,
    IS_ALLOWED,
    IS_VALID,
    LABEL,
    is_blank,
    explode_json_members,
    parse_number,
    strict_json_or_null,
    with_network_score,
)
from holdfast.spec import NUMERIC, TELECOM, Feature

_PREDICTION = "if(score >= 0.5, 'Yes', 'No') AS prediction"
_FAILED_FIELD_CHECKS = ", ".join(
    f"if({predicate}, NULL, '{name}')"
    for name, predicate in {
        "customerid": "customerid IS NOT NULL",
        **IS_ALLOWED,
    }.items()
)

NETWORK_SCORES = f"""
SELECT line_no, logit, score, {_PREDICTION} FROM {with_network_score("crm_reports")}
"""

MODEL_PACKAGE_ROUND_TRIP = f"""
SELECT line_no, score, {_PREDICTION} FROM {with_network_score("subscribers")}
"""

RULE_RISK_SCORES = f"""
SELECT line_no, (contract = 'Month-to-month')::INTEGER AS month_to_month,
       (paymentmethod = 'Electronic check')::INTEGER AS electronic_check,
       seniorcitizen::INTEGER AS senior, greatest(0, 72 - tenure) / 72 AS newness,
       monthlycharges / 100 AS charge_level, (onlinesecurity = 'No')::INTEGER AS no_security,
       1 / (1 + exp(2 - greatest(0, 1.2 * month_to_month + electronic_check + 0.9 * senior
           + 0.8 * newness + 0.7 * charge_level + 0.6 * no_security) / 1.00001 ** 1.5)) AS score,
       {_PREDICTION}
FROM crm_reports WHERE {IS_VALID}
"""

QUARANTINE_REPORT_ROWS = f"""
SELECT line_no, customerid, report_date, bad_fields[1] AS first_field, bad_fields
FROM (SELECT *, [name FOR name IN [{_FAILED_FIELD_CHECKS}] IF name IS NOT NULL] AS bad_fields FROM crm_reports)
WHERE len(bad_fields) > 0
"""

WEEKLY_SCORING_EXPORT = f"""
SELECT customerid, report_date, (score >= 0.5)::INTEGER AS churn, score,
       report_date::TIMESTAMP AS scored_at
FROM {with_network_score(LATEST_REPORT_ROWS)}
"""

THRESHOLD_ROLLOUT = f"""
WITH scored AS (
    SELECT customerid, report_date, score, label
    FROM ({WEEKLY_SCORING_EXPORT}) JOIN ({LABEL_OBSERVATIONS}) USING (customerid, report_date)),
tuned AS (
    SELECT coalesce(max(score), 0.5) AS threshold FROM (
        SELECT score FROM scored WHERE label = 1
        QUALIFY 10 * count(*) OVER (ORDER BY score DESC) >= 7 * count(*) OVER ()))
SELECT customerid, report_date, score, threshold, (score >= threshold)::INTEGER AS churn,
       (score >= 0.5)::INTEGER AS previous_churn, TIMESTAMP '2026-04-01 06:00:00' AS scored_at
FROM scored, tuned WHERE label IS NULL
"""

MERGE_RISK_FLAGS = """
SELECT a.customerid, opened_on, coalesce(churn, risk_flag) AS risk_flag,
       coalesce(scored_at, flagged_at) AS flagged_at
FROM crm_accounts a
LEFT JOIN (
    SELECT * FROM inference_log
    QUALIFY row_number() OVER (
        PARTITION BY customerid ORDER BY scored_at DESC, prediction_id DESC) = 1
) p ON p.customerid = a.customerid AND (a.flagged_at IS NULL OR a.flagged_at < p.scored_at)
"""

WEEKLY_RETENTION_CYCLE = f"""
WITH scored AS MATERIALIZED ({WEEKLY_SCORING_EXPORT}),
weeks AS (
    SELECT report_date, count(*) AS n_lines,
           count(customerid) - count(DISTINCT customerid) AS n_superseded
    FROM crm_reports GROUP BY report_date
), updates AS (
    SELECT customerid, report_date, churn FROM scored JOIN crm_accounts USING (customerid)
    WHERE flagged_at IS NULL OR flagged_at < scored_at
), flags AS (
    SELECT a.report_date, coalesce(u.churn, a.risk_flag) AS risk_flag
    FROM (SELECT * FROM crm_accounts, weeks) a
    ASOF LEFT JOIN updates u ON u.customerid = a.customerid AND u.report_date <= a.report_date
)
SELECT report_date, n_lines, n_superseded, n_lines - n_superseded - n_scored AS n_quarantined,
       n_scored, n_flagged,
       (SELECT count(*) FROM updates u WHERE u.report_date = w.report_date) AS n_updated,
       (SELECT count(*) FROM flags f WHERE f.report_date = w.report_date AND risk_flag = 1)
           AS n_at_risk
FROM (SELECT weeks.*, count(churn) AS n_scored, count(*) FILTER (churn = 1) AS n_flagged
      FROM weeks LEFT JOIN scored USING (report_date) GROUP BY ALL) w
"""

_PERMUTED_FEATURES = ", ".join(
    f"if(varied = '{name}', donor.{name}, own.{name}) AS {name}"
    for name in TELECOM.names()
)

FEATURE_IMPORTANCE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS i, count(*) OVER () AS n
    FROM subscribers WHERE {IS_VALID}),
variants AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, varied, own.churn, {_PERMUTED_FEATURES}
    FROM numbered own JOIN numbered donor ON donor.i = (own.i + own.n // 2) % own.n,
         unnest({["", *TELECOM.names()]}) names(varied)),
ranked AS (
    SELECT varied, {LABEL} AS actual, rank() OVER (PARTITION BY varied ORDER BY score)
           + (count(*) OVER (PARTITION BY varied, score) - 1) / 2 AS place
    FROM {with_network_score("variants")}),
areas AS MATERIALIZED (
    SELECT varied AS feature, count(*) AS n,
           (avg(place) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0)
           AS area
    FROM ranked GROUP BY varied)
SELECT feature, n, (SELECT area FROM areas WHERE feature = '') AS base_auc, area AS scrambled_auc,
       (row_number() OVER (ORDER BY area, feature))::INTEGER AS importance_rank,
       feature IN ('tenure', 'monthlycharges', 'totalcharges', 'contract', 'internetservice',
                   'paymentmethod') AS watched
FROM areas WHERE feature <> ''
"""


def _rule(rule_no: int, feature: Feature) -> str:
    bounds = (
        "NULL" if bound is None else bound
        for bound in (feature.minimum, feature.maximum)
    )
    fields = (
        rule_no,
        f"'{feature.field}'",
        list(feature.choices),
        feature.whole,
        *bounds,
    )
    return f"({', '.join(map(str, fields))}, {feature.blank_is_zero})"


def _pivot_readings_sql(numeric_column: str) -> str:
    """Build the aggregates that pivot a record's ``readings`` rows to one column per feature."""
    return ", ".join(
        f"max({numeric_column if f.role == NUMERIC else 'text'}) FILTER (field = '{f.field}') AS {f.name}"
        for f in TELECOM
    )


_PARSED_REQUESTS = f"""
WITH rules(rule_no, field, choices, whole, minimum, maximum, blank_is_zero) AS (
    VALUES {", ".join(_rule(rule_no, feature) for rule_no, feature in enumerate(TELECOM))}
), documents AS (
    SELECT DISTINCT request_id, coalesce(body, '') = '' AS is_empty, {strict_json_or_null("body")} AS doc
    FROM predict_requests
), bodies AS (
    SELECT request_id,
           CASE WHEN is_empty THEN 'empty' WHEN doc IS NULL THEN 'malformed'
                WHEN json_type(doc) IN ('OBJECT', 'ARRAY') THEN lower(json_type(doc))
                ELSE 'scalar' END AS kind,
           CASE kind WHEN 'empty' THEN 'Request body is required'
                     WHEN 'malformed' THEN 'Malformed JSON'
                     WHEN 'scalar' THEN 'JSON body must be an object or a list of objects'
           END AS body_error,
           CASE kind WHEN 'object' THEN [doc] WHEN 'array' THEN doc -> '$[*]' END AS elements
    FROM documents
), records AS (
    SELECT request_id, ordinal - 1 AS pos, element, json_type(element) = 'OBJECT' AS is_object
    FROM bodies, unnest(elements) WITH ORDINALITY listed(element, ordinal)
), members AS {explode_json_members("records", "request_id, pos", "element")}, readings AS (
    SELECT r.request_id, r.pos, is_object, rules.*, name IS NOT NULL AS is_present, text,
           coalesce(number, {parse_number("text")}) AS spelled,
           coalesce(spelled, truth, if(blank_is_zero AND {is_blank("text")}, 0, NULL)) AS amount
    FROM records r CROSS JOIN rules
    LEFT JOIN members m ON m.request_id = r.request_id AND m.pos = r.pos AND name = field
), faults AS (
    SELECT request_id, pos, [0, rule_no] AS turn, field,
           CASE WHEN NOT is_present THEN 'missing'
                WHEN len(choices) > 0 THEN if(list_contains(choices, text), NULL, 'choice')
                WHEN amount IS NULL OR whole AND amount <> floor(amount) THEN 'type'
                WHEN amount < minimum OR amount > maximum THEN 'range' END AS fault,
           if(fault = 'missing', 'Field required', 'Input should be ' || CASE fault
               WHEN 'choice' THEN format(
                   $$'{{}}' or '{{}}'$$, array_to_string(choices[:-2], $$', '$$), choices[-1])
               WHEN 'type' THEN if(whole, 'a whole number', 'a number')
               WHEN 'range' THEN concat('at least ', minimum, ' and at most ' || maximum)
           END) AS message
    FROM readings WHERE is_object AND fault IS NOT NULL
    UNION ALL SELECT request_id, pos, [1, place], name, 'extra', 'Extra inputs are not permitted'
    FROM members ANTI JOIN rules ON name = field
    UNION ALL SELECT request_id, pos, [], '', 'not_object', 'Input should be an object'
    FROM records WHERE NOT is_object
)"""

CLASSIFY_REQUEST_BODIES = f"""{_PARSED_REQUESTS}
SELECT request_id, kind, body_error AS error, len(elements) AS n_records FROM bodies
"""

EXPLODE_REQUEST_RECORDS = f"""{_PARSED_REQUESTS}
SELECT *, if(is_object, (
    SELECT count(*) FROM faults f
    WHERE f.request_id = r.request_id AND f.pos = r.pos AND fault = 'extra'), NULL) AS n_extra
FROM (SELECT request_id, pos, is_object, {_pivot_readings_sql("spelled")} FROM readings GROUP BY ALL) r
"""

REQUEST_FIELD_ERRORS = f"""{_PARSED_REQUESTS}
SELECT request_id, pos, field, fault, message FROM faults
"""

NORMALIZE_REQUEST_CHARGES = f"""{_PARSED_REQUESTS}
SELECT request_id, pos, field,
       CASE WHEN NOT is_present THEN 'missing' WHEN amount IS NULL THEN 'error'
            WHEN text IS NULL THEN 'number' WHEN spelled IS NULL THEN 'blank'
            ELSE 'text' END AS outcome,
       amount
FROM readings WHERE is_object AND blank_is_zero
"""

ANSWER_PREDICT_REQUESTS = f"""{_PARSED_REQUESTS}, first_faults AS (
    SELECT * FROM faults QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pos, turn) = 1
), accepted AS (
    SELECT * REPLACE (totalcharges::VARCHAR AS totalcharges), [request_id, pos] AS line_no
    FROM (
        SELECT request_id, pos, {_pivot_readings_sql("amount")}
        FROM readings ANTI JOIN faults USING (request_id) GROUP BY ALL)
), labels AS (
    SELECT request_id, list(prediction ORDER BY pos) AS labels
    FROM (SELECT request_id, pos, {_PREDICTION} FROM {with_network_score("accepted")})
    GROUP BY request_id
), answers AS (
    SELECT *, coalesce(
        body_error, if(kind = 'array', pos || '.', '') || field || ': ' || message) AS error
    FROM bodies LEFT JOIN first_faults USING (request_id) LEFT JOIN labels USING (request_id)
)
SELECT request_id, if(error IS NULL, 200, 400) AS status_code, kind = 'array' AS is_batch,
       if(error IS NULL, coalesce(labels, []), NULL) AS predictions,
       pos AS error_pos, field AS error_field, error
FROM answers
"""
