"""Predictions, classification errors and revenue broken down by customer segment.

Both sides of every join are first reduced to a few rows per customer and week, so pooled accounts
with very high row counts do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from holdfast.operators.classification import CONFUSION, confusion_counts
from holdfast.operators.encoding import BinaryValues, binary_codes
from holdfast.operators.records import (
    REPORT_KEY,
    get_latest_report_lines,
    unpivot_features,
    get_latest_records,
    get_weekly_predictions,
)
from holdfast.operators.validation import is_valid

UNKNOWN = "unknown"


def confusion_by_segment(
    scored: DataFrame, customers: DataFrame, feature: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per ``segment``, the feature value in a customer's latest record."""
    records = customers.filter(isnotnull("customerid")).select(
        "customerid", "line_no", feature
    )
    return (
        confusion_counts(scored, [*by, "customerid"])
        .join(
            get_latest_records(records, ["customerid"], ["line_no"]),
            "customerid",
            "left",
        )
        .groupBy(*by, coalesce(feature, lit(UNKNOWN)).alias("segment"))
        .agg(*[F.sum(name).alias(name) for name in CONFUSION])
    )


def missed_churners_by_segment(
    outcomes: DataFrame,
    reports: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the false negative count and rate for each value of the given report features."""
    churners = outcomes.filter(col("actual") == 1).withColumnRenamed(
        "week_start", "report_date"
    )
    enriched = churners.join(
        get_latest_report_lines(reports, *features), list(REPORT_KEY), "left"
    )
    n_churners = count("*")
    n_missed = count_if(col("predicted") == 0)
    return (
        unpivot_features(enriched, features, [*by, "predicted"])
        .groupBy(*by, "feature", coalesce("value", lit(UNKNOWN)).alias("category"))
        .agg(
            n_churners.alias("n_churners"),
            n_missed.alias("n_missed"),
            (n_missed / n_churners).alias("miss_rate"),
        )
    )


def revenue_at_risk(
    reports: DataFrame, log: DataFrame, segment: str = "contract"
) -> DataFrame:
    """Compute total and flagged customer counts and monthly revenue per report week and segment."""
    valid_col = is_valid(reports).alias("valid")
    latest_lines = get_latest_report_lines(
        reports, segment, "monthlycharges", valid_col
    )
    flags = get_weekly_predictions(log, "churn").withColumnRenamed(
        "week_start", "report_date"
    )
    is_flagged = col("churn") == 1
    flagged_charges = when(is_flagged, col("monthlycharges")).otherwise(0)
    return (
        latest_lines.filter("valid")
        .join(flags, list(REPORT_KEY), "left")
        .groupBy("report_date", segment)
        .agg(
            count("*").alias("n_customers"),
            count("churn").alias("n_scored"),
            count_if(is_flagged).alias("n_flagged"),
            F.sum("monthlycharges").alias("revenue"),
            F.sum(flagged_charges).alias("revenue_at_risk"),
        )
    )


def compare_with_logged(outcomes: DataFrame, rescored: DataFrame) -> DataFrame:
    """Compute confusion counts for each logged model version and another model on the same rows.

    ``rescored`` holds the other model's ``churn`` prediction per customer and report. The output
    column ``source`` is either ``logged`` or ``published``.
    """
    published = rescored.select(
        "customerid",
        col("report_date").alias("week_start"),
        col("churn").alias("published"),
    )
    paired_predictions = (
        outcomes.filter(isnotnull("model_version"))
        .withColumnRenamed("predicted", "logged")
        .join(published, ["customerid", "week_start"])
        .unpivot(
            ["model_version", "actual"], ["logged", "published"], "source", "predicted"
        )
    )
    return confusion_counts(paired_predictions, ["model_version", "source"])


def churn_by_bundle(
    df: DataFrame,
    services: Sequence[str],
    true_values: BinaryValues = None,
    false_values: BinaryValues = None,
) -> DataFrame:
    """Compute the churn rate (``label`` 1) per ``bundle``, a row's active services joined by ``+``.

    ``true_values`` and ``false_values`` mark a service as active or inactive, as in
    ``binary_codes``. Rows with no active service get the bundle ``none``, and rows with a value in
    neither list get ``unrecognized``.
    """
    codes = binary_codes(
        df, services, true_values=true_values, false_values=false_values
    )
    count_exprs = count("*").alias("n_rows"), count_if(col("label") == 1).alias(
        "n_churned"
    )
    n_services = sum(map(col, services))
    active_services = concat_ws("+", *[when(col(name) == 1, name) for name in services])
    bundle = (
        when(n_services > 0, active_services)
        .when(n_services == 0, "none")
        .otherwise("unrecognized")
    )
    return (
        df.withColumns(codes)
        .groupBy(bundle.alias("bundle"), n_services.alias("n_services"))
        .agg(*count_exprs)
        .withColumn("churn_rate", col("n_churned") / col("n_rows"))
    )
