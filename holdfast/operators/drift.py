"""Drift detection for input features and prediction scores.

The baseline is read once and is not replicated per period, so the cost scales with the row count
rather than with rows times periods. On very large samples any shift is statistically significant;
use the test statistic to judge the effect size.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from holdfast.functions.labels import CRITICAL, AlertThresholds
from holdfast.functions.numbers import round_off_float_error
from holdfast.functions.periods import day_of, truncate_to_month, week_of
from holdfast.functions.statistics import chi_square_p_value, ks_p_value
from holdfast.operators.joins import join_summary
from holdfast.operators.ordering import running_totals
from holdfast.operators.records import unpivot_features, aggregate_per_feature
from holdfast.runtime import checkpoint

# Features and metrics monitored weekly, and the alert thresholds from the monitoring plan.
NUMERIC_FEATURES = ("tenure", "monthlycharges", "totalcharges")
CATEGORICAL_FEATURES = ("contract", "internetservice", "paymentmethod")
SCORE_METRICS = ("mean_score", "high_share", "uncertain_share")
FEATURE_P_VALUE = AlertThresholds(0.05)
SCORE_P_VALUE = AlertThresholds(0.05, 0.01)
MEAN_SCORE_SHIFT = AlertThresholds(0.05, 0.10)
HIGH_SHARE_RELATIVE_SHIFT = AlertThresholds(0.30, 0.50)
UNCERTAIN_SHARE_RISE = AlertThresholds(0.10, 0.20)
POSITIVE_RATE_SHIFT = AlertThresholds(0.10, 0.20)
HIGH_SCORE = 0.8
UNCERTAIN_SCORES = (0.4, 0.6)

_P_VALUE_DECIMALS = 6


def kolmogorov_smirnov(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period: str,
    thresholds: AlertThresholds = FEATURE_P_VALUE,
) -> DataFrame:
    """Run the exact two-sample KS test against the baseline for each numeric feature and period."""
    counts = _value_counts(baseline, current, features, period)
    return _ks_from_counts(counts, ["feature"], period, thresholds)


def estimate_kolmogorov_smirnov(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period: str,
    max_error: float = 0.01,
) -> DataFrame:
    """Approximate the KS statistic within ``max_error``, shuffling only quantile sketches.

    Each sample is summarized in one pass by evenly spaced quantiles. The grid spacing and the
    sketch's rank error each use a tenth of ``max_error`` per side, which leaves a wide margin.
    """
    grid_size = round(5 / max_error)
    grid = lit(np.linspace(0.5, grid_size - 0.5, grid_size) / grid_size)

    def build_sketches(df: DataFrame, by: list[str], side: str) -> DataFrame:
        def sketch_feature(name: str) -> dict[str, Column]:
            quantiles = percentile_approx(
                col(name).cast("double"), grid, round(10 / max_error)
            )
            return {f"n_{side}": count(name), side: quantiles}

        return aggregate_per_feature(df, features, by, sketch_feature)

    paired_sketches = build_sketches(current, [period], "current").join(
        build_sketches(baseline, [], "baseline"), "feature", "left"
    )
    ks = _max_cumulative_count_gap(col("baseline"), col("current")) / grid_size
    return paired_sketches.fillna(0, ["n_baseline"]).select(
        period, "feature", "n_baseline", "n_current", ks.alias("ks")
    )


def chi_square(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period: str,
    thresholds: AlertThresholds = FEATURE_P_VALUE,
) -> DataFrame:
    """Run Pearson's homogeneity test against the baseline per categorical feature and period."""
    group_cols = [period, "feature"]
    counts = checkpoint(_value_counts(baseline, current, features, period))

    def get_baseline_value(column: str, *keys: str) -> Column:
        # Each window partition holds only one row per period.
        baseline_value = when(isnull(period), col(column)).otherwise(0)
        return F.max(baseline_value).over(Window.partitionBy(*keys))

    sample_sizes = (
        counts.groupBy(*group_cols)
        .agg(F.sum("n").alias("n_current"), count("value").alias("n_categories"))
        .withColumn("n_baseline", get_baseline_value("n_current", "feature"))
        .withColumn("n_known", get_baseline_value("n_categories", "feature"))
        .filter(isnotnull(period))
    )
    paired_counts = counts.withColumns(
        {"a": get_baseline_value("n", "feature", "value"), "b": col("n")}
    )
    cells = join_summary(paired_counts, sample_sizes, group_cols)
    a, b, n, m = (
        col(name).cast("double") for name in ("a", "b", "n_baseline", "n_current")
    )
    # A baseline category missing from a period contributes a * m / n, so its cell needs no row.
    present_term = F.sum(try_divide(F.pow(a * m - b * n, 2), n * m * (a + b)))
    missing_term = try_divide((n - F.sum(a)) * m, n)
    dof = col("n_known") + count_if((a == 0) & (b > 0)) - 1
    test_results = cells.groupBy(*group_cols, "n_baseline", "n_current", "n_known").agg(
        (present_term + missing_term).alias("chi_square"),
        when(n * m > 0, dof).cast("int").alias("dof"),
    )
    p_value = chi_square_p_value(col("chi_square"), col("dof"))
    return _with_test_status(test_results.drop("n_known"), p_value, thresholds)


def find_unseen_categories(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period: str,
    min_share: float = 0.01,
) -> DataFrame:
    """Find categories absent from the baseline in at least ``min_share`` of a period's rows.

    These can indicate a new product. The model encodes them as all zeros, so it needs retraining.
    """
    known_categories = unpivot_features(baseline, features).distinct()
    period_sizes = current.groupBy(period).agg(count("*").alias("n_rows"))
    return (
        unpivot_features(current, features, [period])
        .filter(isnotnull("value"))
        .groupBy(period, "feature", "value")
        .agg(count("*").alias("n"))
        .join(known_categories, ["feature", "value"], "left_anti")
        .join(period_sizes, period)
        .withColumn("share", col("n") / col("n_rows"))
        .filter(col("share") >= min_share)
        .select(period, "feature", col("value").alias("category"), "n", "share")
    )


def prediction_shifts(prediction_log: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute weekly prediction metrics, using each metric's first week as its baseline.

    ``metrics`` is any subset of ``mean_score``, ``high_share``, ``uncertain_share`` and
    ``positive_rate``. The result has ``week_start``, ``metric``, ``n``, ``value``, ``baseline``
    and ``status``.
    """
    score = col("score")
    baseline = col("baseline")
    shift = round_off_float_error(col("value") - baseline)
    relative_shift = round_off_float_error(try_divide(col("value"), baseline) - 1)
    high_share_status = when((baseline == 0) & (col("value") > 0), CRITICAL).otherwise(
        HIGH_SHARE_RELATIVE_SHIFT.above(F.abs(relative_shift))
    )
    rules = {
        "mean_score": ("score", score, MEAN_SCORE_SHIFT.above(F.abs(shift))),
        "high_share": ("score", score > HIGH_SCORE, high_share_status),
        "uncertain_share": (
            "score",
            score.between(*UNCERTAIN_SCORES),
            UNCERTAIN_SHARE_RISE.above(shift),
        ),
        "positive_rate": (
            "churn",
            col("churn"),
            POSITIVE_RATE_SHIFT.above(F.abs(shift)),
        ),
    }
    source_cols = set()
    aggregations = []
    statuses = []
    for metric in metrics:
        source_col, measure, status = rules[metric]
        source_cols.add(source_col)
        mean = avg(measure.cast("double")).alias("value")
        aggregations.append(
            struct(lit(metric).alias("metric"), count(source_col).alias("n"), mean)
        )
        statuses.append(when(col("metric") == metric, status))

    metric_window = Window.partitionBy("metric").orderBy("week_start")
    return (
        prediction_log.select(
            "prediction_id",
            week_of("scored_at").alias("week_start"),
            *sorted(source_cols),
        )
        .distinct()
        .groupBy("week_start")
        .agg(inline(array(*aggregations)))
        .filter(col("n") > 0)
        .withColumn("baseline", F.first("value").over(metric_window))
        .withColumn("status", coalesce(*statuses))
    )


def score_distribution_shift(
    prediction_log: DataFrame, thresholds: AlertThresholds = SCORE_P_VALUE
) -> DataFrame:
    """Run the exact KS test on each month's scores, using the first week as the baseline."""
    scored = prediction_log.filter(isnotnull("score"))
    first_week = scored.agg(F.min(week_of("scored_at"))).scalar()
    month_only = array(truncate_to_month("day"))
    with_baseline = array(truncate_to_month("day"), lit(None))
    periods = when(week_of("day") == first_week, with_baseline).otherwise(month_only)
    counts = (
        scored.select("prediction_id", day_of("scored_at").alias("day"), "score")
        .distinct()
        .withColumn("month_start", explode(periods))
        .groupBy("month_start", col("score").alias("value"))
        .agg(count("*").alias("n"))
    )
    return _ks_from_counts(counts, [], "month_start", thresholds)


def _value_counts(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Count each feature's values per period as ``n``. Baseline rows have a null period.

    Null values get a count of 0, so periods with only nulls still appear in the result.
    """
    samples = unpivot_features(
        current.filter(isnotnull(period)), features, [period]
    ).unionByName(unpivot_features(baseline, features), allowMissingColumns=True)
    return samples.groupBy(period, "feature", "value").agg(count("value").alias("n"))


def _ks_from_counts(
    counts: DataFrame, by: list[str], period: str, thresholds: AlertThresholds
) -> DataFrame:
    """Run the KS test from per-period ``value`` counts ``n``. A null period marks the baseline.

    The maximum distance between the empirical CDFs occurs at or just below one of the period's own
    values, so only those points are evaluated.
    """
    is_baseline, n = isnull(period), col("n")
    counts_by_side = counts.select(
        *by,
        period,
        "value",
        when(is_baseline, n).otherwise(0).alias("old"),
        when(is_baseline, 0).otherwise(n).alias("new"),
    )
    cumulative_counts = running_totals(
        counts_by_side, by, ["value"], ["old", "new"], per={"new": [period]}
    )

    def cdf_distance(suffix: str) -> Column:
        baseline_cdf, current_cdf = (
            try_divide(f"{side}_{suffix}", f"{side}_total") for side in ("old", "new")
        )
        return F.abs(baseline_cdf - current_cdf)

    test_results = (
        cumulative_counts.filter(~is_baseline)
        .groupBy(period, *by)
        .agg(
            F.max("old_total").alias("n_baseline"),
            F.max("new_total").alias("n_current"),
            F.max(greatest(cdf_distance("before"), cdf_distance("through"))).alias(
                "ks"
            ),
        )
    )
    p_value = ks_p_value(col("ks"), col("n_baseline"), col("n_current"))
    return _with_test_status(test_results, p_value, thresholds)


def _with_test_status(
    test_results: DataFrame, p_value: Column, thresholds: AlertThresholds
) -> DataFrame:
    return test_results.withColumn("p_value", p_value).withColumns(
        {
            "p_value": F.round("p_value", _P_VALUE_DECIMALS),
            "status": thresholds.below(col("p_value")),
        }
    )


def _max_cumulative_count_gap(first: Column, second: Column) -> Column:
    """Return the maximum absolute difference in cumulative counts of two equal-length arrays."""

    def tag_with_step(values: Column, step: int) -> Column:
        return transform(
            values, lambda v: struct(v.alias("value"), lit(step).alias("step"))
        )

    def update_state(state: Column, item: Column) -> Column:
        # Evaluate the difference only after all tied values have been processed.
        gap = when(item["value"] > state["value"], F.abs(state["lead"]))
        return struct(
            item["value"].alias("value"),
            (state["lead"] + item["step"]).alias("lead"),
            greatest(state["most"], gap).alias("most"),
        )

    initial_state = struct(
        lit(-math.inf).alias("value"), lit(0).alias("lead"), lit(0).alias("most")
    )
    merged = sort_array(concat(tag_with_step(first, 1), tag_with_step(second, -1)))
    return aggregate(merged, initial_state, update_state)["most"]
