"""Ranking metrics (ROC AUC, PR AUC) and threshold selection for churn scores.

Rows are first aggregated by score. The curves are then computed from running totals over the
distinct scores, which handles ties exactly and avoids pairwise comparison of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import ceil_fraction_of, safe_divide
from holdfast.operators.classification import (
    CONFUSION,
    DEFAULT_COSTS,
    RATES,
    MisclassificationCosts,
    confusion_counts,
    with_costs,
    with_rates,
)
from holdfast.operators.joins import join_summary
from holdfast.operators.ordering import running_totals
from holdfast.operators.stretches import (
    compute_curve_segments,
    segment_auc_contributions,
)
from holdfast.runtime import checkpoint

AUC_METRICS = ("roc_auc", "pr_auc")
METRICS = (*RATES, *AUC_METRICS)

_BINS_PER_LOGIT = 256
_MAX_LOGIT = 32


def score_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts using each distinct ``score`` as an inclusive threshold."""
    totals = _cumulative_class_counts(_class_counts(scored_df, by, col("score")), by)
    tp = col("pos_through")
    fp = col("neg_through")
    return totals.select(
        *by,
        "score",
        (col("neg_total") - fp).alias("tn"),
        fp.alias("fp"),
        (col("pos_total") - tp).alias("fn"),
        tp.alias("tp"),
    )


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``roc_auc`` and ``pr_auc`` (average precision), with the underlying counts.

    ``roc_auc`` gives ties half credit and is null unless both classes are present. The input is
    scanned twice, so persist scores that are expensive to compute.
    """
    totals = _cumulative_class_counts(
        compute_curve_segments(scored_df, by), by
    ).withColumn("_area", segment_auc_contributions())
    n_thresholds = zeroifnull(F.sum(array_size("pos_steps"))).alias("n_thresholds")
    aucs = _normalize_aucs(col("_area.roc"), col("_area.pr"))
    return totals.groupBy(*by).agg(*_class_sizes(), n_thresholds, *aucs)


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the confusion counts and all six evaluation metrics in a single pass.

    Rows with a null score are included in the rates but excluded from the AUCs.
    """
    tn, fp, fn, tp = map(col, CONFUSION)
    has_score = isnotnull("score").cast("int")
    counts = confusion_counts(scored_df, [*by, "score"]).withColumns(
        {"pos": (tp + fn) * has_score, "neg": (tn + fp) * has_score}
    )
    summary = (
        _cumulative_class_counts(counts, by)
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in CONFUSION], *_auc_aggregates())
    )
    return with_rates(summary).select(
        *by, (tn + fp + fn + tp).alias("n"), *CONFUSION, *METRICS
    )


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each metric's mean and population standard deviation over folds, ignoring nulls."""
    sorted_by_fold = sort_array(collect_list(struct("fold", "value")))
    return (
        fold_metrics.unpivot([*by, "fold"], list(METRICS), "metric", "value")
        .groupBy(*by, "metric")
        .agg(
            count("value").cast("int").alias("n_folds"),
            sorted_by_fold["value"].alias("fold_values"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
        )
    )


def find_best_thresholds(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    min_recall: float = 0.70,
    prices: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Find each group's highest threshold meeting ``min_recall``, and its lowest-cost threshold.

    Groups without churners are omitted.
    """
    curve = with_costs(with_rates(score_curve(scored_df, by)), prices)
    operating_point = struct(
        col("score").alias("threshold"),
        (col("tp") + col("fp")).alias("n_flagged"),
        "precision",
        "recall",
        "cost",
    )
    return (
        curve.filter(col("tp") + col("fn") > 0)
        .groupBy(*by)
        .agg(
            F.max(when(col("recall") >= min_recall, operating_point)).alias("recall"),
            min_by(operating_point, struct("cost", -col("score"))).alias("cost"),
        )
        .unpivot(list(by), ["recall", "cost"], "goal", "point")
        .select(*by, "goal", "point.*")
    )


def estimate_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    max_roc_error: float = 0.005,
    max_pr_error: float = 0.01,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` from a score histogram, within the given absolute errors.

    Each group is reduced to at most 16,385 bins before the shuffle. The bins also give an error
    bound. Groups whose scores are too tightly clustered to meet the tolerances fall back to the
    exact computation.
    """
    score = col("score")
    logit = when(score >= 1, _MAX_LOGIT).when(score > 0, log(score / (1 - score)))
    clamped_logit = least(greatest(logit, lit(-_MAX_LOGIT)), lit(_MAX_LOGIT))
    has_multiple_scores = (F.min(score) < F.max(score)).alias("is_mixed")
    histogram = _class_counts(
        scored_df,
        by,
        floor(clamped_logit * _BINS_PER_LOGIT).alias("bin"),
        has_multiple_scores,
    )

    descending_window = Window.partitionBy(*by).orderBy(desc("bin"))
    totals = histogram.withColumns(
        {
            f"{name}_through": F.sum(name).over(descending_window)
            for name in ("pos", "neg")
        }
    )
    estimates = checkpoint(
        totals.groupBy(*by).agg(
            *_class_sizes(), *_auc_aggregates(), *_auc_error_bounds()
        )
    )
    exceeds_tolerance = (col("roc_error") > max_roc_error) | (
        col("pr_error") > max_pr_error
    )
    output_cols = [*by, "n_positive", "n_negative", *AUC_METRICS]
    fallback_groups = estimates.filter(exceeds_tolerance)
    approx_metrics = estimates.filter(~exceeds_tolerance).select(output_cols)
    if fallback_groups.isEmpty():
        return approx_metrics
    fallback_df = (
        join_summary(scored_df, fallback_groups.select(*by), by) if by else scored_df
    )
    return approx_metrics.unionByName(
        ranking_metrics(fallback_df, by).select(output_cols)
    )


def recall_threshold(churners: DataFrame, min_recall: float) -> float | None:
    """Return the highest ``score`` threshold meeting ``min_recall``, or None for empty input."""
    counts = churners.groupBy("score").agg(count("*").alias("n"))
    totals = running_totals(counts, [], [desc("score")], ["n"])
    candidates = totals.filter(
        col("n_through") >= ceil_fraction_of(col("n_total"), min_recall)
    )
    return candidates.agg(F.max("score")).first()[0]


def _class_counts(
    scored_df: DataFrame,
    by: Sequence[str],
    score_key: Column,
    *extra_aggregates: Column,
) -> DataFrame:
    actual = col("actual")
    return (
        scored_df.filter(actual.isNotNull() & isnotnull("score"))
        .groupBy(*by, score_key)
        .agg(
            count_if(actual == 1).alias("pos"),
            count_if(actual == 0).alias("neg"),
            *extra_aggregates,
        )
    )


def _cumulative_class_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(counts, by, [desc("score")], ["pos", "neg"])


def _class_sizes() -> list[Column]:
    return [F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative")]


def _curve_columns() -> list[Column]:
    """Return the counts at each curve point as doubles, since their products can overflow int64."""
    return [
        col(name).cast("double")
        for name in ("pos", "neg", "pos_through", "neg_through")
    ]


def _auc_aggregates() -> list[Column]:
    pos, neg, tp, fp = _curve_columns()
    return _normalize_aucs(neg * (tp - pos / 2), pos * safe_divide(tp, tp + fp))


def _normalize_aucs(roc_contribution: Column, pr_contribution: Column) -> list[Column]:
    pos, neg, *_ = _curve_columns()
    roc_auc = try_divide(F.sum(roc_contribution), F.sum(pos) * F.sum(neg))
    pr_auc = safe_divide(F.sum(pr_contribution), F.sum(pos))
    return [
        roc_auc.alias("roc_auc"),
        when(F.sum(pos + neg) > 0, pr_auc).alias("pr_auc"),
    ]


def _auc_error_bounds() -> list[Column]:
    """Return the worst-case error of each AUC over all orderings of the rows within their bins."""
    pos, neg, tp, fp = _curve_columns()
    ambiguous_pos = when(col("is_mixed") & (pos > 0), pos)
    best_precision = try_divide(tp, tp + fp - neg)
    worst_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    return [
        safe_divide(F.sum(ambiguous_pos * neg / 2), F.sum(pos) * F.sum(neg)).alias(
            "roc_error"
        ),
        safe_divide(
            F.sum(ambiguous_pos * (best_precision - worst_precision)), F.sum(pos)
        ).alias("pr_error"),
    ]
