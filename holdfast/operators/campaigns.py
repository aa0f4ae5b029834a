"""Cost and outcome metrics for retention campaign contacts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    last,
    lit,
    when,
)

from holdfast.operators.classification import DEFAULT_COSTS
from holdfast.operators.outcomes import (
    HORIZON_DAYS,
    is_label_mature,
    known_cancellations,
)
from holdfast.operators.records import get_latest_report_lines

UNKNOWN = "unknown"


def summarize_offer_outcomes(
    contacts: DataFrame,
    reports: DataFrame,
    cancellations: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
    default_cost: float = DEFAULT_COSTS.false_positive,
) -> DataFrame:
    """Aggregate contacts, customers, losses, retention rate and cost by offer and contract type.

    Contacts are deduplicated and included only once their horizon has ended. A contact counts as
    lost if the customer cancelled by the end of the horizon, even before the contact. The segment
    is the contract in the customer's latest report as of the contact date. Null costs are filled
    with ``default_cost``.
    """
    cost_cents = coalesce("cost_cents", lit(round(100 * default_cost)))
    daily_contacts = (
        contacts.filter(is_label_mature("contacted_on", as_of, horizon_days))
        .select(
            "contact_id",
            "customerid",
            "contacted_on",
            "offer",
            cost_cents.alias("cents"),
        )
        .distinct()
        .fillna(UNKNOWN, ["offer"])
        .groupBy("customerid", col("contacted_on").alias("day"), "offer")
        .agg(count("*").alias("n"), F.sum("cents").alias("cents"))
    )
    first_cancellations = (
        known_cancellations(cancellations, as_of)
        .groupBy("customerid")
        .agg(F.min("cancelled_on").alias("first_end"))
    )
    is_lost = datediff("first_end", "day") <= horizon_days
    n_contacts = F.sum("n")
    n_lost = F.sum(when(is_lost, col("n")).otherwise(0))
    return (
        _with_segment(daily_contacts, reports)
        .join(first_cancellations, "customerid", "left")
        .groupBy("offer", "segment")
        .agg(
            n_contacts.alias("n_contacts"),
            count_distinct("customerid").alias("n_customers"),
            n_lost.alias("n_lost"),
            ((n_contacts - n_lost) / n_contacts).alias("stay_rate"),
            (F.sum("cents") / 100).alias("cost"),
        )
    )


def _with_segment(daily_contacts: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``segment`` with an as-of join to the customer's latest contract.

    Both sides are pre-aggregated by day, which keeps each customer's window partition small.
    """
    contracts = get_latest_report_lines(reports, "contract").select(
        "customerid",
        col("report_date").alias("day"),
        coalesce("contract", lit(UNKNOWN)).alias("segment"),
    )
    is_contact = isnotnull("n")
    customer_window = Window.partitionBy("customerid").orderBy("day", is_contact)
    segment = coalesce(
        last("segment", ignorenulls=True).over(customer_window), lit(UNKNOWN)
    )
    events = daily_contacts.unionByName(contracts, allowMissingColumns=True)
    return events.withColumn("segment", segment).filter(is_contact)
