"""Binary classification metrics and costs, computed for any number of groups in one pass.

Scored DataFrames have ``actual`` and ``predicted`` columns, where 1 means churn, and ``score`` and
``logit`` where needed. Rows with a null ``actual`` are excluded.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import safe_divide, softplus

CONFUSION = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "precision", "recall", "f1")

# Minimum metric values for the project's quality goals and service-level objectives (SLOs).
TARGETS = {
    "goal": {"accuracy": 0.80, "recall": 0.50, "precision": 0.50, "f1": 0.60},
    "slo": {"recall": 0.70, "precision": 0.45, "roc_auc": 0.78},
}


class MisclassificationCosts(NamedTuple):
    """Unit costs of a false positive (wasted campaign) and a false negative (missed churner)."""

    false_positive: int = 50
    false_negative: int = 500


DEFAULT_COSTS = MisclassificationCosts()


def confusion_counts(scored: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    cell_index = col("actual") * 2 + col("predicted")
    counts = [
        count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION)
    ]
    return scored.filter(isnotnull("actual")).groupBy(*by).agg(*counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; 0 for a zero denominator."""
    tn, fp, fn, tp = map(col, CONFUSION)
    accuracy = safe_divide(tp + tn, tn + fp + fn + tp)
    return counts.withColumns({"accuracy": accuracy, **_class_rates(tp, fp, fn)})


def with_costs(
    counts: DataFrame, unit_costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Add the misclassification ``cost``, the no-model baseline and the relative ``saving``."""
    _, fp, fn, tp = map(col, CONFUSION)
    cost = unit_costs.false_positive * fp + unit_costs.false_negative * fn
    baseline_cost = unit_costs.false_negative * (tp + fn)
    return counts.withColumns(
        {
            "cost": cost,
            "cost_without_model": baseline_cost,
            "saving": 1 - try_divide(cost, baseline_cost),
        }
    )


def class_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted avg."""
    tn, fp, fn, tp = map(col, CONFUSION)
    neg_rates = _class_rates(tn, fn, fp)
    pos_rates = _class_rates(tp, fp, fn)
    n_neg, n_pos = tn + fp, tp + fn
    n = n_neg + n_pos
    entries = {
        "No": (neg_rates, n_neg),
        "Yes": (pos_rates, n_pos),
        "accuracy": (dict.fromkeys(pos_rates, safe_divide(tn + tp, n)), n),
        "macro avg": (
            {name: (neg_rates[name] + pos_rates[name]) / 2 for name in pos_rates},
            n,
        ),
        "weighted avg": (
            {
                name: safe_divide(neg_rates[name] * n_neg + pos_rates[name] * n_pos, n)
                for name in pos_rates
            },
            n,
        ),
    }
    report_rows = [
        struct(
            lit(entry).alias("entry"),
            *[rate.alias(name) for name, rate in rates.items()],
            support.alias("support"),
        )
        for entry, (rates, support) in entries.items()
    ]
    return confusion_counts(scored, by).select(*by, inline(array(*report_rows)))


def losses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute unweighted and class-weighted cross-entropy from logits, and MSE from scores.

    ``pos_weight`` balances the classes. As in training, the weighted loss is normalized by the
    row count rather than by the total weight.
    """
    actual, logit = col("actual"), col("logit")
    sums = (
        scored.filter(actual.isNotNull())
        .groupBy(*by)
        .agg(
            count(logit).alias("n_logits"),
            count(when(actual == 1, logit)).alias("n_left"),
            F.sum(when(actual == 1, softplus(-logit))).alias("loss_left"),
            F.sum(when(actual == 0, softplus(logit))).alias("loss_stayed"),
            count("score").alias("n_scores"),
            avg(F.pow(col("score") - actual, 2)).alias("mse"),
        )
        .fillna(0.0, ["loss_left", "loss_stayed"])
    )
    n, n_pos, pos_loss, neg_loss = map(
        col, ("n_logits", "n_left", "loss_left", "loss_stayed")
    )
    pos_weight = when(n_pos > 0, (n - n_pos) / n_pos).when(n > 0, 1.0)
    return sums.select(
        *by,
        "n_logits",
        try_divide(pos_loss + neg_loss, n).alias("log_loss"),
        pos_weight.alias("pos_weight"),
        try_divide(pos_weight * pos_loss + neg_loss, n).alias("weighted_log_loss"),
        "n_scores",
        "mse",
    )


def sweep_thresholds(
    scored: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Confusion counts at every threshold ``step / steps`` strictly between 0 and 1.

    Each row is counted once, under the highest step that it reaches, so the work does not grow
    with the number of thresholds.
    """
    score, step = col("score"), col("step")
    # The product is subject to floating-point error, so verify the nearest step by comparison.
    nearest_step = rint(score * steps)
    bin_index = when(score >= nearest_step / steps, nearest_step).otherwise(
        nearest_step - 1
    )
    clamped_bin = greatest(least(bin_index, lit(steps)), lit(0))
    histograms = (
        scored.dropna(subset=["actual", "score"])
        .groupBy(*by, "actual", clamped_bin.alias("reached"))
        .count()
        .groupBy(*by)
        .agg(collect_list(struct("actual", "reached", "count")).alias("bins"))
    )

    def count_cell(index: int) -> Column:
        def add_bin(acc: Column, item: Column) -> Column:
            in_cell = (
                item["actual"] * 2 + (item["reached"] >= step).cast("int") == index
            )
            return acc + when(in_cell, item["count"]).otherwise(0)

        return aggregate("bins", lit(0).cast("bigint"), add_bin)

    return histograms.withColumn(
        "step", explode(sequence(lit(1), lit(steps - 1)))
    ).select(
        *by,
        "step",
        *[count_cell(index).alias(name) for index, name in enumerate(CONFUSION)],
    )


def check_targets(
    metrics: DataFrame,
    by: Sequence[str] = (),
    targets: Mapping[str, Mapping[str, float]] = TARGETS,
) -> DataFrame:
    """Check each metric column against its minimum in each target set. A null metric fails."""
    checks = []
    for target_set, minimums in targets.items():
        passed = {
            metric: coalesce(col(metric) >= minimum, lit(False))
            for metric, minimum in minimums.items()
        }
        checks += [
            struct(
                lit(target_set).alias("target_set"),
                lit(metric).alias("metric"),
                col(metric).alias("value"),
                lit(minimum).alias("minimum"),
                passed[metric].alias("passed"),
                array_min(array(*passed.values())).alias("set_passed"),
            )
            for metric, minimum in minimums.items()
        ]
    return metrics.select(*by, inline(array(*checks)))


def _class_rates(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
