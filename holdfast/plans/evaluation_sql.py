"""DuckDB SQL for the model evaluation queries."""

from holdfast.plans.shared_sql import CONFUSION_COUNTS, CLASSIFICATION_METRICS

_LABELLED_ROWS = "(SELECT * FROM holdout_scores WHERE actual IS NOT NULL)"
_LABELLED_SCORED_ROWS = (
    "(SELECT * FROM holdout_scores WHERE actual IS NOT NULL AND score IS NOT NULL)"
)


def _auc_sql(by: str) -> str:
    """Build a subquery for ROC-AUC (rank-sum method) and average precision per group."""
    return f"""(
        SELECT {by}, count(*) FILTER (actual = 1) AS n_positive,
               count(*) FILTER (actual = 0) AS n_negative, count(DISTINCT score) AS n_thresholds,
               (sum(mid_rank * actual) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS roc_auc,
               coalesce(avg(precision_here) FILTER (actual = 1), 0) AS pr_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                   avg(actual) OVER (PARTITION BY {by} ORDER BY score DESC) AS precision_here
            FROM {_LABELLED_SCORED_ROWS}
            WINDOW rising AS (PARTITION BY {by} ORDER BY score))
        GROUP BY {by}
    )"""


def _metrics_sql(by: str) -> str:
    return f"""(
        SELECT {by}, n, {CLASSIFICATION_METRICS}, roc_auc, pr_auc
        FROM (SELECT {by}, count(*) AS n, {CONFUSION_COUNTS} FROM {_LABELLED_ROWS} GROUP BY {by})
        LEFT JOIN {_auc_sql(by)} USING ({by})
    )"""


CONFUSION_METRICS = f"""
SELECT *, {CLASSIFICATION_METRICS} FROM (SELECT model_name, fold, {CONFUSION_COUNTS} FROM {_LABELLED_ROWS} GROUP BY ALL)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, entry, {CLASSIFICATION_METRICS}, tp + fn AS support
    FROM (SELECT model_name, entry, {CONFUSION_COUNTS}
          FROM (SELECT model_name, 'Yes' AS entry, actual, predicted FROM {_LABELLED_ROWS}
                UNION ALL SELECT model_name, 'No', 1 - actual, 1 - predicted FROM {_LABELLED_ROWS})
          GROUP BY ALL)
)
SELECT * EXCLUDE (accuracy) FROM classes
UNION ALL
SELECT model_name, 'accuracy', max(accuracy), max(accuracy), max(accuracy), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

ROC_AUC = (
    f"SELECT model_name, n_positive, n_negative, roc_auc FROM {_auc_sql('model_name')}"
)

AVERAGE_PRECISION = f"""
SELECT model_name, n_positive + n_negative AS n, n_thresholds, pr_auc AS average_precision
FROM {_auc_sql("model_name")}
"""

PROBABILITY_LOSSES = f"""
SELECT model_name, count(logit) AS n_logits, avg(loss) AS log_loss,
       CASE WHEN n_logits > 0 THEN coalesce(
           count(logit) FILTER (actual = 0) / nullif(count(logit) FILTER (actual = 1), 0), 1)
       END AS pos_weight,
       avg(loss * (1 - actual)) + pos_weight * avg(loss * actual) AS weighted_log_loss,
       count(score) AS n_scores, avg((score - actual) ** 2) AS mse
FROM (SELECT *, if(actual = 1, -logit, logit) AS z, if(z > 50, z, ln(1 + exp(z))) AS loss
      FROM {_LABELLED_ROWS})
GROUP BY model_name
"""

COMPARE_SCORED_MODELS = f"SELECT * FROM {_metrics_sql('model_name')}"

FOLD_METRIC_SUMMARY = f"""
SELECT model_name, metric, count(value)::INTEGER AS n_folds, avg(value) AS mean,
       round(stddev_pop(value), 9) AS std
FROM {_metrics_sql("model_name, fold")}
UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, f1, roc_auc, pr_auc))
GROUP BY ALL
"""

ERROR_COST = f"""
SELECT model_name, fp, fn, 50 * fp + 500 * fn AS cost, 500 * (tp + fn) AS cost_without_model,
       1 - cost / nullif(cost_without_model, 0) AS saving
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM {_LABELLED_ROWS} GROUP BY ALL)
"""

ACCEPTANCE_GATES = f"""
SELECT model_name, target_set, metric, value, least_value::DOUBLE AS minimum,
       coalesce(value >= minimum, false) AS passed,
       bool_and(passed) OVER (PARTITION BY model_name, target_set) AS set_passed
FROM {_metrics_sql("model_name")}, (VALUES
    ('goal', 'accuracy', accuracy, 0.80), ('goal', 'recall', recall, 0.50),
    ('goal', 'precision', "precision", 0.50), ('goal', 'f1', f1, 0.60),
    ('slo', 'recall', recall, 0.70), ('slo', 'precision', "precision", 0.45),
    ('slo', 'roc_auc', roc_auc, 0.78)
) targets(target_set, metric, value, least_value)
"""

THRESHOLD_SWEEP = f"""
SELECT *, {CLASSIFICATION_METRICS}, 50 * fp + 500 * fn AS cost
FROM (
    SELECT model_name, step::INTEGER AS threshold_pct, {CONFUSION_COUNTS}
    FROM (SELECT model_name, step, actual, (score >= step / 100)::INTEGER AS predicted
          FROM {_LABELLED_SCORED_ROWS}, range(1, 100) steps(step))
    GROUP BY ALL)
"""

RECALL_TARGET_THRESHOLD = f"""
WITH counts AS (
    SELECT DISTINCT model_name, score AS threshold, count(*) OVER falling AS n_flagged,
           sum(actual) OVER falling AS tp, sum(actual) OVER (PARTITION BY model_name) AS positives
    FROM {_LABELLED_SCORED_ROWS}
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
), curve AS (
    SELECT model_name, threshold, n_flagged, tp / n_flagged AS "precision",
           tp / positives AS recall,
           (50 * (n_flagged - tp) + 500 * (positives - tp))::BIGINT AS cost
    FROM counts WHERE positives > 0
)
SELECT model_name, 'recall' AS goal, * EXCLUDE (model_name) FROM curve WHERE recall >= 0.7
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) = 1
UNION ALL
SELECT model_name, 'cost', * EXCLUDE (model_name) FROM curve
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold DESC) = 1
"""

SEGMENT_ERROR_COSTS = f"""
SELECT model_name, segment, n, fp + tp AS n_flagged, fp, fn, 50 * fp + 500 * fn AS cost,
       500 * (tp + fn) AS cost_without_model
FROM (
    SELECT model_name, coalesce(contract, 'unknown') AS segment, count(*) AS n, {CONFUSION_COUNTS}
    FROM {_LABELLED_ROWS}
    LEFT JOIN (SELECT customerid, contract FROM subscribers
               QUALIFY line_no = max(line_no) OVER (PARTITION BY customerid)) USING (customerid)
    GROUP BY ALL)
"""
