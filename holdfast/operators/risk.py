"""Retention analytics built on churn predictions: call lists, risk trends and CRM flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import ceil_fraction_of, sigmoid
from holdfast.operators.classification import DEFAULT_COSTS, MisclassificationCosts
from holdfast.operators.joins import join_summary
from holdfast.operators.ordering import rank_within
from holdfast.operators.records import get_weekly_predictions
from holdfast.runtime import checkpoint

# Manually chosen feature weights and logit intercept of the rule-based model.
RULE_WEIGHTS = {
    "month_to_month": 1.2,
    "electronic_check": 1.0,
    "senior": 0.9,
    "newness": 0.8,
    "charge_level": 0.7,
    "no_security": 0.6,
}
RULE_INTERCEPT = -2.0
# When the rule is served as a network, its three unit normalizations divide the sum by this factor.
_RULE_SHRINKAGE = 1.00001**1.5
_SCORE_LEVELS = 1000


def with_rule_score(customers: DataFrame) -> DataFrame:
    """Add six interpretable risk features and the rule-based ``score`` to valid customer rows."""
    features = {
        "month_to_month": (col("contract") == "Month-to-month").cast("int"),
        "electronic_check": (col("paymentmethod") == "Electronic check").cast("int"),
        "senior": col("seniorcitizen").cast("int"),
        "newness": greatest(72 - col("tenure"), lit(0)) / 72,
        "charge_level": col("monthlycharges") / 100,
        "no_security": (col("onlinesecurity") == "No").cast("int"),
    }
    weighted_sum = sum(weight * col(name) for name, weight in RULE_WEIGHTS.items())
    logit = greatest(weighted_sum, lit(0.0)) / _RULE_SHRINKAGE + RULE_INTERCEPT
    return customers.withColumns(features).withColumn("score", sigmoid(logit))


def weekly_scores(log: DataFrame) -> DataFrame:
    """Return ``week_start``, ``customerid`` and ``score`` for weekly predictions with a score."""
    weekly = get_weekly_predictions(log, "score").filter(isnotnull("score"))
    return weekly.select("week_start", "customerid", "score")


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Add each customer's weekly ``rank`` by descending score, and the week's ``group_size``."""
    return rank_within(scores, ["week_start"], [desc("score"), "customerid"])


def select_top_risk(scores: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Select exactly the top ``fraction`` of each week's customers by score, rounded up.

    Ties are broken by customer ID. A score histogram provides a cutoff, so only customers at or
    above it need to be ranked.
    """
    scores, score = checkpoint(scores), col("score")
    score_bin = floor(least(greatest(score, lit(0.0)), lit(1.0)) * _SCORE_LEVELS)
    week_window = Window.partitionBy("week_start")
    cutoffs = (
        scores.groupBy("week_start", score_bin.alias("level"))
        .agg(count("*").alias("n"), F.min(score).alias("cutoff"))
        .withColumn("quota", ceil_fraction_of(F.sum("n").over(week_window), fraction))
        .withColumn("reached", F.sum("n").over(week_window.orderBy(desc("level"))))
        .filter(col("quota").between(col("reached") - col("n") + 1, col("reached")))
        .select("week_start", "quota", "cutoff")
    )
    candidates = join_summary(scores, cutoffs, ["week_start"]).filter(
        score >= col("cutoff")
    )
    return (
        rank_by_risk(candidates)
        .filter(col("rank") <= col("quota"))
        .select("week_start", "customerid", col("rank").alias("risk_rank"), "score")
    )


def estimate_cutoffs(
    scores: DataFrame, percents: Sequence[int] = (10, 15), rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the weekly score cutoff for the top ``top_pct`` percent of customers.

    Cutoffs come from a quantile sketch, which avoids a sort. ``n_selected`` is the exact number of
    customers at or above each cutoff.
    """
    scores = checkpoint(scores.select("week_start", "score"))
    quantiles = [1 - percent / 100 for percent in percents]
    cutoffs = scores.groupBy("week_start").agg(
        percentile_approx("score", quantiles, round(1 / rank_error)).alias("cutoffs")
    )
    cutoff_by_percent = map_from_arrays(lit(list(percents)), "cutoffs")
    return (
        join_summary(scores, cutoffs, ["week_start"])
        .select(
            "week_start", "score", explode(cutoff_by_percent).alias("top_pct", "cutoff")
        )
        .groupBy("week_start", "top_pct")
        .agg(
            count("*").alias("n_customers"),
            first("cutoff").alias("cutoff"),
            count_if(col("score") >= col("cutoff")).alias("n_selected"),
        )
    )


def evaluate_campaign_return(
    outcomes: DataFrame,
    percents: Sequence[int] = (10, 15),
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Compute the cost, reach and lift of contacting each week's highest-risk customers.

    ``outcomes`` are weekly predictions with a ``score`` and a known ``actual``. Each contact is
    charged the false positive cost and each reached churner is valued at the false negative cost,
    so ``value_per_cost`` assumes that every reached churner is retained.
    """
    group_size = col("group_size")
    quotas = [
        struct(
            lit(percent).alias("top_pct"),
            ceil_fraction_of(group_size, percent / 100).alias("quota"),
        )
        for percent in percents
    ]
    is_contacted = col("rank") <= col("quota")
    is_churner = col("actual") == 1
    n = count("*")
    n_contacted = count_if(is_contacted)
    n_churners = count_if(is_churner)
    n_reached = count_if(is_contacted & is_churner)
    cost = costs.false_positive * n_contacted
    value = costs.false_negative * n_reached
    return (
        rank_by_risk(
            outcomes.select("week_start", "customerid", "score", "actual").dropna()
        )
        .select("*", inline(array(*quotas)))
        .groupBy("week_start", "top_pct")
        .agg(
            n.alias("n_customers"),
            n_contacted.alias("n_contacted"),
            n_churners.alias("n_churners"),
            n_reached.alias("n_reached"),
            try_divide(try_divide(n_reached, n_contacted), n_churners / n).alias(
                "lift"
            ),
            cost.alias("campaign_cost"),
            value.alias("value_reached"),
            try_divide(value, cost).alias("value_per_cost"),
        )
    )


def lag_one_week(column: str, *by: str) -> Column:
    """Return a column's value from the previous week, or null if that week is missing.

    Expects one row per group and week.
    """
    window = Window.partitionBy(*by).orderBy("week_start")
    is_adjacent = datediff("week_start", lag("week_start").over(window)) == 7
    return when(is_adjacent, lag(column).over(window))


def risk_trend(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the weekly mean score and flagged share, with their week-over-week changes."""
    weekly_stats = (
        get_weekly_predictions(log, "score", "churn", *by)
        .groupBy(*by, "week_start")
        .agg(
            count("*").alias("n_customers"),
            avg("score").alias("mean_score"),
            avg("churn").alias("flagged_share"),
        )
    )
    return weekly_stats.withColumns(
        {
            "score_change": col("mean_score") - lag_one_week("mean_score", *by),
            "flagged_change": col("flagged_share") - lag_one_week("flagged_share", *by),
        }
    )


def detect_flag_changes(log: DataFrame) -> DataFrame:
    """Return the customers whose flag was ``raised`` or ``cleared`` since the previous week."""
    weekly = get_weekly_predictions(log, "score", "churn").withColumns(
        {
            f"previous_{name}": lag_one_week(name, "customerid")
            for name in ("score", "churn")
        }
    )
    direction = when(col("churn") == 1, "raised").otherwise("cleared")
    return weekly.filter(col("churn") != col("previous_churn")).select(
        "customerid",
        "week_start",
        direction.alias("direction"),
        "score",
        "previous_score",
    )


def is_newer_than_flag() -> Column:
    """Check that ``scored_at`` is set and that ``flagged_at`` is either earlier or null."""
    return coalesce(col("flagged_at") < col("scored_at"), isnotnull("scored_at"))


def apply_flags(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Update account flags from newer predictions. Expects one prediction per customer."""
    updates = predictions.select("customerid", "churn", "scored_at")
    is_newer = is_newer_than_flag()
    return (
        accounts.join(updates, "customerid", "left")
        .withColumns(
            {
                "risk_flag": when(is_newer, col("churn")).otherwise(col("risk_flag")),
                "flagged_at": when(is_newer, col("scored_at")).otherwise(
                    col("flagged_at")
                ),
            }
        )
        .select(accounts.columns)
    )
