"""Retention reporting queries for churn risk, observed churn and campaign outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from holdfast.jobs import purge, weekly
from holdfast.operators import campaigns, kpis, label_checks, outcomes, risk, segments
from holdfast.operators.records import REPORT_KEY
from holdfast.plans import DEFAULT_AS_OF
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_for_sorting, read_table


def weekly_top_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.10,
) -> DataFrame:
    """Write and return the weekly call lists of customers with the highest churn risk."""
    tables = weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly"))
    weekly.write_call_lists(
        read_for_sorting(spark, data_dir, "inference_log"), tables, fraction
    )
    return tables.call_lists.read()


def top_risk_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly score cutoffs for the top 10% and 15% by risk, for campaign sizing."""
    inference_log = read_for_sorting(spark, data_dir, "inference_log")
    return risk.estimate_cutoffs(risk.weekly_scores(inference_log))


def campaign_return(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate the weekly lift and return on contacting the top 10% or 15% of customers by risk."""
    inference_log = read_for_sorting(spark, data_dir, "inference_log")
    cancellations = read_table(spark, data_dir, "cancellations")
    return risk.evaluate_campaign_return(
        outcomes.weekly_outcomes(inference_log, cancellations, as_of, "score")
    )


def weekly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean risk score and flagged share, with week-over-week changes."""
    return risk.risk_trend(read_for_sorting(spark, data_dir, "inference_log"))


def customer_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose risk flag was raised or cleared since the previous week."""
    return risk.detect_flag_changes(read_for_sorting(spark, data_dir, "inference_log"))


def segment_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged customers and monthly revenue at risk by week and contract type."""
    return segments.revenue_at_risk(
        read_for_sorting(spark, data_dir, "crm_reports"),
        read_for_sorting(spark, data_dir, "inference_log"),
    )


def label_observations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Label the past year's weekly customer observations by cancellation within 30 days."""
    observations = (
        read_for_sorting(spark, data_dir, "crm_reports")
        .filter(
            isnotnull("customerid")
            & outcomes.is_in_history_window("report_date", as_of)
        )
        .select(*REPORT_KEY)
        .distinct()
    )
    cancellations = read_table(spark, data_dir, "cancellations")
    return outcomes.label_churn(observations, cancellations, "report_date", as_of)


def label_validation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check churn labels against CRM reports and cancellations, and return the issues found."""
    reports = read_for_sorting(spark, data_dir, "crm_reports")
    cancellations = read_table(spark, data_dir, "cancellations")
    return label_checks.find_suspect_labels(
        label_observations(spark, data_dir, as_of), reports, cancellations
    )


def offer_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize cost and retention rate by offer and contract type."""
    table_names = ("campaign_contacts", "crm_reports", "cancellations")
    tables = [read_for_sorting(spark, data_dir, name) for name in table_names]
    return campaigns.summarize_offer_outcomes(*tables, as_of)


def attach_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every logged prediction with its actual churn outcome, or null if not yet known."""
    inference_log = read_for_sorting(spark, data_dir, "inference_log")
    cancellations = read_table(spark, data_dir, "cancellations")
    return outcomes.prediction_outcomes(inference_log, cancellations, as_of)


def monthly_retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cancellation counts and the mean lifetime of churned customers."""
    return kpis.monthly_cancellations(
        read_table(spark, data_dir, "cancellations"),
        read_table(spark, data_dir, "crm_accounts"),
    )


def quarterly_cancellation_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each quarter's cancellations fell by at least 25% year over year."""
    return kpis.yearly_reduction(read_table(spark, data_dir, "cancellations"))


def purge_customer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = outcomes.HISTORY_MONTHS,
) -> DataFrame:
    """Copy the history tables without expired rows or erased customers, and return audit counts."""
    tables = {
        name: read_table(spark, data_dir, name) for name in purge.RETENTION_DATE_COLUMNS
    }
    accounts = read_table(spark, data_dir, "crm_accounts")
    target_dir = output_dir or new_scratch_path(spark, "purged")
    return purge.purge_history(tables, accounts, as_of, target_dir, months)
