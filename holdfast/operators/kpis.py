"""Cancellation KPIs. Cancellations are deduplicated by customer and cancellation date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    make_ym_interval,
    sequence,
    try_divide,
    when,
)

from holdfast.functions.numbers import exact_fraction
from holdfast.functions.periods import truncate_to_month, truncate_to_quarter


def monthly_cancellations(cancellations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate cancellations, customers and mean lifetime by month, including empty months."""
    month = truncate_to_month("cancelled_on").alias("month_start")
    lifetime = datediff("cancelled_on", "opened_on")
    valid_lifetime = when(lifetime >= 0, lifetime)
    monthly_totals = (
        _distinct_cancellations(cancellations)
        .join(accounts.select("customerid", "opened_on"), "customerid", "left")
        .groupBy(month)
        .agg(
            count("*").alias("n_cancellations"),
            count_distinct("customerid").alias("n_customers"),
            count(valid_lifetime).alias("n_lifetimes"),
            avg(valid_lifetime).alias("mean_lifetime_days"),
        )
    )
    filled = _fill_missing_periods(monthly_totals, "month_start", months_per_period=1)
    return filled.fillna(0, ["n_cancellations", "n_customers", "n_lifetimes"])


def yearly_reduction(cancellations: DataFrame, goal: float = 0.25) -> DataFrame:
    """Compare quarterly cancellations year over year and flag reductions of at least ``goal``."""
    quarterly_totals = (
        _distinct_cancellations(cancellations)
        .groupBy(truncate_to_quarter("cancelled_on").alias("quarter_start"))
        .agg(count("*").alias("n_cancellations"))
    )
    n = col("n_cancellations")
    n_prior_year = col("n_year_before")
    numerator, denominator = (1 - exact_fraction(goal)).as_integer_ratio()
    return (
        _fill_missing_periods(quarterly_totals, "quarter_start", months_per_period=3)
        .fillna(0)
        .withColumn("n_year_before", lag(n, 4).over(Window.orderBy("quarter_start")))
        .withColumn("relative_change", try_divide(n, n_prior_year) - 1)
        .withColumn(
            "goal_met",
            when(n_prior_year > 0, n * denominator <= n_prior_year * numerator),
        )
    )


def _distinct_cancellations(cancellations: DataFrame) -> DataFrame:
    dated = cancellations.filter(isnotnull("cancelled_on"))
    return dated.select("customerid", "cancelled_on").distinct()


def _fill_missing_periods(
    totals: DataFrame, period: str, months_per_period: int
) -> DataFrame:
    """Add a row of nulls for each missing period.

    The unpartitioned window is safe because the input has only one row per calendar period.
    """
    range_end = coalesce(date_sub(lead(period).over(Window.orderBy(period)), 1), period)
    period_starts = sequence(
        period, "_until", make_ym_interval(months=lit(months_per_period))
    )

    def null_if_generated(name: str) -> Column:
        return when(col("_start") == col(period), col(name)).alias(name)

    return (
        totals.withColumn("_until", range_end)
        .withColumn("_start", explode(period_starts))
        .select(
            col("_start").alias(period),
            *map(null_if_generated, totals.drop(period).columns)
        )
    )
