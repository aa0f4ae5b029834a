"""DuckDB SQL equivalents of the experiment tracking queries."""

from holdfast.plans.shared_sql import explode_json_members, strict_json_or_null

_SUMMARIES = (
    f"(SELECT *, {strict_json_or_null('summary_json')} AS summary FROM training_runs)"
)

LOG_RUN_METRICS = f"""
SELECT run_id, experiment, name AS metric, 0 AS step, coalesce(number, truth) AS value
FROM {explode_json_members(_SUMMARIES, "run_id, experiment", "summary")}
WHERE value IS NOT NULL
"""

LOSS_CURVES = """
SELECT run_id, epoch,
       sum(loss * n_rows) FILTER (phase = 'train') / sum(n_rows) FILTER (phase = 'train')
           AS train_loss,
       sum(loss * n_rows) FILTER (phase = 'validation') / sum(n_rows) FILTER (phase = 'validation')
           AS val_loss,
       avg(loss) FILTER (phase = 'train') AS train_batch_mean,
       avg(loss) FILTER (phase = 'validation') AS val_batch_mean
FROM (SELECT DISTINCT * FROM batch_losses WHERE loss IS NOT NULL)
GROUP BY run_id, epoch
"""

BEST_RUNS = f"""
SELECT run_id, experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY best_val_loss, run_id) AS run_rank,
       best_epoch, best_val_loss, batch_size, learning_rate, dropout
FROM training_runs JOIN (
    SELECT run_id, epoch AS best_epoch, val_batch_mean AS best_val_loss
    FROM ({LOSS_CURVES}) WHERE NOT isnan(val_batch_mean)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_batch_mean, epoch) = 1
) USING (run_id)
"""
