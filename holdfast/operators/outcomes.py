"""Join observations and predictions to subsequent cancellations.

A customer has churned relative to a given date if a cancellation takes effect after that date and
at most ``horizon_days`` later. The range join is rewritten as an equi-join on customer and week,
so a customer with many rows on both sides never produces a full Cartesian product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from holdfast.functions.periods import day_bucket, day_of, truncate_to_day, week_of
from holdfast.operators.joins import detect_hot_keys, salted_join
from holdfast.operators.records import get_weekly_predictions

HORIZON_DAYS = 30
HISTORY_MONTHS = 12

_WEEK_KEY = ["customerid", "week_start"]
_BLOCK_KEY = ["customerid", "_block"]


def is_in_history_window(day: str, as_of: date, months: int = HISTORY_MONTHS) -> Column:
    """Check whether a date falls in the permitted lookback of ``months`` before ``as_of``."""
    return (col(day) >= add_months(lit(as_of), -months)) & (col(day) < lit(as_of))


def label_churn(
    observations: DataFrame,
    cancellations: DataFrame,
    date_col: str,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add the churn ``label`` and its ``cancelled_on`` date to each observation.

    Expects one row per customer and day. Only cancellations recorded before ``as_of`` are used.
    Both columns are null if the horizon has not ended or ``customerid`` is null.
    """
    observations_with_week = observations.withColumn("week_start", week_of(date_col))
    weekly_cancellations = _cancellations_by_week(cancellations, as_of, horizon_days)
    labelled_df = _assign_labels(
        observations_with_week.join(weekly_cancellations, _WEEK_KEY, "left"),
        date_col,
        as_of,
        horizon_days,
    )
    return labelled_df.select(*observations.columns, "label", "cancelled_on")


def with_churn_known_at(
    observations: DataFrame,
    cancellations: DataFrame,
    date_col: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add ``churn_known_at``: when a cancellation within the horizon was first recorded, or null.

    This gives a row's point-in-time label for any date. Expects only a few rows per customer and
    day.
    """
    grouped = cancellations.filter(isnotnull("cancelled_on")).groupBy(
        "customerid", "cancelled_on"
    )
    exploded_df = explode_horizon_weeks(
        grouped.agg(F.min("recorded_at").alias("recorded_at")), horizon_days
    )
    cancellation_events = collect_list(struct("cancelled_on", "recorded_at")).alias(
        "_news"
    )

    def is_in_horizon(event: Column) -> Column:
        return datediff(event["cancelled_on"], date_col).between(1, horizon_days)

    first_recorded_at = array_min(F.filter("_news", is_in_horizon)["recorded_at"])
    return (
        observations.withColumn("week_start", week_of(date_col))
        .join(
            exploded_df.groupBy(*_WEEK_KEY).agg(cancellation_events), _WEEK_KEY, "left"
        )
        .select(*observations.columns, first_recorded_at.alias("churn_known_at"))
    )


def prediction_outcomes(
    log: DataFrame,
    cancellations: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each logged prediction with its ``actual`` outcome, labelled as in ``label_churn``."""
    predictions = (
        log.select(
            "prediction_id",
            "customerid",
            day_of("scored_at").alias("scored_on"),
            "churn",
        )
        .distinct()
        .withColumn("week_start", week_of("scored_on"))
    )
    weekly_cancellations = _cancellations_by_week(cancellations, as_of, horizon_days)
    hot_keys = detect_hot_keys(log, ["customerid"])
    joined_df = salted_join(
        predictions,
        weekly_cancellations,
        _WEEK_KEY,
        hot_keys,
        spread_by="prediction_id",
    )
    return _assign_labels(joined_df, "scored_on", as_of, horizon_days).select(
        "prediction_id",
        "customerid",
        "scored_on",
        "churn",
        col("label").alias("actual"),
    )


def weekly_outcomes(
    log: DataFrame, cancellations: DataFrame, as_of: date, *columns: str
) -> DataFrame:
    """Return each customer's latest prediction per week, where its outcome is known.

    The result has ``customerid``, ``week_start``, ``scored_on``, ``predicted``, ``actual`` and the
    log's ``columns``. The deduplication and the join share one shuffle.
    """
    weekly_predictions = (
        get_weekly_predictions(log, "churn", *columns)
        .withColumn("scored_on", day_of("scored_at"))
        .filter(is_label_mature("scored_on", as_of, HORIZON_DAYS))
    )
    weekly_cancellations = _cancellations_by_week(cancellations, as_of, HORIZON_DAYS)
    return (
        _assign_labels(
            weekly_predictions.join(weekly_cancellations, _WEEK_KEY, "left"),
            "scored_on",
            as_of,
            HORIZON_DAYS,
        )
        .withColumnsRenamed({"churn": "predicted", "label": "actual"})
        .select(
            "customerid", "week_start", "scored_on", "predicted", "actual", *columns
        )
    )


def aggregate_daily_warnings(predictions: DataFrame) -> DataFrame:
    """Aggregate predictions and churn warnings per customer and ``day``.

    ``n`` counts predictions, ``warned`` counts those that predict churn, and ``first`` is the
    timestamp of the earliest warning. The predictions must already be deduplicated.
    """
    warned_at = when(col("churn") == 1, col("scored_at"))
    grouped = predictions.filter(isnotnull("customerid")).groupBy(
        "customerid", day_of("scored_at").alias("day")
    )
    return grouped.agg(
        count("*").alias("n"),
        count(warned_at).alias("warned"),
        F.min(warned_at).alias("first"),
    )


def merge_daily_warnings(partial_aggregates: DataFrame) -> DataFrame:
    """Merge the ``aggregate_daily_warnings`` results of disjoint sets of predictions."""
    return partial_aggregates.groupBy("customerid", "day").agg(
        F.sum("n").alias("n"),
        F.sum("warned").alias("warned"),
        F.min("first").alias("first"),
    )


def count_warnings_before_churn(
    cancellations: DataFrame,
    daily_warnings: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count the predictions and warnings in the horizon before each dated cancellation.

    ``daily_warnings`` is the output of ``aggregate_daily_warnings``. The join key is the customer
    and a date bucket of ``horizon_days`` days.
    """
    dated_cancellations = cancellations.select(
        "cancel_id", "customerid", "cancelled_on"
    ).dropna()
    bucketed_cancellations = dated_cancellations.distinct().withColumn(
        "_block", day_bucket(col("cancelled_on"), horizon_days)
    )
    bucketed_warnings = (
        daily_warnings.withColumn("_block", _blocks(date_add("day", 1), horizon_days))
        .join(
            bucketed_cancellations.select(_BLOCK_KEY).distinct(),
            _BLOCK_KEY,
            "left_semi",
        )
        .groupBy(*_BLOCK_KEY)
        .agg(collect_list(struct("day", "n", "warned", "first")).alias("days"))
    )
    hot_keys = detect_hot_keys(dated_cancellations, ["customerid"])
    days_in_horizon = F.filter(
        "days", lambda d: datediff("cancelled_on", d["day"]).between(1, horizon_days)
    )

    def sum_field(field: str) -> Column:
        zero = lit(0).cast("bigint")
        return coalesce(
            aggregate(days_in_horizon[field], zero, lambda acc, x: acc + x), zero
        )

    return salted_join(
        bucketed_cancellations,
        bucketed_warnings,
        _BLOCK_KEY,
        hot_keys,
        spread_by="cancel_id",
    ).select(
        "cancel_id",
        "customerid",
        "cancelled_on",
        sum_field("n").alias("n_predictions"),
        sum_field("warned").alias("n_warnings"),
        array_min(days_in_horizon["first"]).alias("first_warning_at"),
    )


def known_cancellations(cancellations: DataFrame, as_of: date) -> DataFrame:
    """Return the dated cancellations that were recorded before ``as_of``."""
    is_known = col("recorded_at") < truncate_to_day(lit(as_of))
    return cancellations.filter(is_known & isnotnull("cancelled_on"))


def explode_horizon_weeks(cancellations: DataFrame, horizon_days: int) -> DataFrame:
    """Explode each cancellation to one row per ``week_start`` overlapping the horizon before it."""
    first_week, last_week = (
        week_of(date_sub("cancelled_on", days)) for days in (horizon_days, 1)
    )
    offsets = explode(sequence(lit(0), datediff(last_week, first_week), lit(7)))
    exploded_df = cancellations.withColumn("week_start", offsets)
    return exploded_df.withColumn("week_start", date_add(first_week, "week_start"))


def is_label_mature(date_col: str, as_of: date, horizon_days: int) -> Column:
    """Check whether a row has a ``customerid`` and its horizon ended before ``as_of``."""
    return isnotnull("customerid") & (date_add(date_col, horizon_days) < lit(as_of))


def _blocks(first_day: Column, n_days: int) -> Column:
    """Explode to the one or two date buckets spanned by ``n_days`` days from ``first_day``."""
    last_day = date_add(first_day, n_days - 1)
    return explode(
        sequence(day_bucket(first_day, n_days), day_bucket(last_day, n_days))
    )


def _cancellations_by_week(
    cancellations: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Collect the distinct cancellation dates within the horizon of each customer and week."""
    exploded_df = explode_horizon_weeks(
        known_cancellations(cancellations, as_of), horizon_days
    )
    return exploded_df.groupBy(*_WEEK_KEY).agg(
        collect_set("cancelled_on").alias("_nearby")
    )


def _assign_labels(
    joined_df: DataFrame, date_col: str, as_of: date, horizon_days: int
) -> DataFrame:
    dates_in_horizon = F.filter(
        "_nearby", lambda d: datediff(d, date_col).between(1, horizon_days)
    )
    is_mature = is_label_mature(date_col, as_of, horizon_days)
    dated_df = joined_df.withColumn(
        "cancelled_on", when(is_mature, array_min(dates_in_horizon))
    )
    return dated_df.withColumn(
        "label", when(is_mature, isnotnull("cancelled_on").cast("int"))
    )
