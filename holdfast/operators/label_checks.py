"""Data quality checks that flag churn labels inconsistent with the CRM's records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    struct,
    when,
)

from holdfast.functions.periods import day_of, week_of
from holdfast.operators.joins import join_summary
from holdfast.operators.outcomes import HORIZON_DAYS, explode_horizon_weeks


def find_suspect_labels(
    labelled_df: DataFrame,
    reports: DataFrame,
    cancellations: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return one row per labelled observation and ``issue``, using all records available to date.

    * ``already_cancelled``: the customer cancelled on or before the observation date.
    * ``recorded_late``: they cancelled within the horizon, but it was recorded after it ended.
    * ``still_reported``: labelled as churned, but present in a report after the cancellation.
    * ``vanished``: labelled as retained, but absent from a report within the horizon and from all
      later reports.

    ``labelled_df`` is the output of ``label_churn``. Reports and cancellations are aggregated per
    customer, or per customer and day, before they are joined.
    """
    dated_cancellations = cancellations.filter(isnotnull("cancelled_on"))
    known_on = F.min(day_of("recorded_at")).alias("known_on")
    daily_cancellations = dated_cancellations.groupBy("customerid", "cancelled_on").agg(
        known_on
    )
    first_cancellations = dated_cancellations.groupBy("customerid").agg(
        F.min("cancelled_on").alias("first_end")
    )
    weekly_cancellations = (
        explode_horizon_weeks(daily_cancellations, horizon_days)
        .groupBy("customerid", "week_start")
        .agg(collect_list(struct("cancelled_on", "known_on")).alias("nearby"))
    )

    observed_on = col("report_date")
    label = col("label")
    horizon_end = date_add(observed_on, horizon_days)
    in_horizon = F.filter(
        "nearby",
        lambda x: datediff(x["cancelled_on"], observed_on).between(1, horizon_days),
    )
    checks = {
        "already_cancelled": col("first_end") <= observed_on,
        "recorded_late": array_min(in_horizon["known_on"]) > horizon_end,
        "still_reported": (label == 1) & (col("last_seen") > col("cancelled_on")),
        "vanished": (label == 0) & (col("first_missed") <= horizon_end),
    }
    issues = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        labelled_df.filter(label.isNotNull())
        .withColumn("week_start", week_of(observed_on))
        .join(weekly_cancellations, ["customerid", "week_start"], "left")
        .join(first_cancellations, "customerid", "left")
        .join(_last_reports(reports), "customerid", "left")
        .select("customerid", "report_date", explode(issues).alias("issue"), "label")
    )


def _last_reports(reports: DataFrame) -> DataFrame:
    """Return the date of the last report listing each customer, and the next report date."""
    # The unpartitioned window is safe because there is only one row per report date.
    next_report_date = lead("last_seen").over(Window.orderBy("last_seen"))
    report_dates = reports.select(col("report_date").alias("last_seen")).distinct()
    last_seen_df = reports.groupBy("customerid").agg(
        F.max("report_date").alias("last_seen")
    )
    return join_summary(
        last_seen_df,
        report_dates.withColumn("first_missed", next_report_date),
        ["last_seen"],
    )
