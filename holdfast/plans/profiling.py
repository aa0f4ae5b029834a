"""Data profiling queries for the training extract and the weekly CRM reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from holdfast.jobs.datasets import check_readiness
from holdfast.operators import profiling
from holdfast.operators.cleaning import (
    columns_of_type,
    is_unparseable,
    repair_numbers,
    with_label,
)
from holdfast.operators.drift import NUMERIC_FEATURES
from holdfast.operators.segments import churn_by_bundle
from holdfast.operators.validation import compute_input_quality
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_table
from holdfast.spec import TELECOM

_SERVICES = (
    *(
        "phoneservice",
        "multiplelines",
        "internetservice",
        "onlinesecurity",
        "onlinebackup",
    ),
    *("deviceprotection", "techsupport", "streamingtv", "streamingmovies"),
)


def data_readiness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the extract's row count, duplicates, missing values and churn rate before modelling."""
    extract = read_table(spark, data_dir, "subscribers")
    return check_readiness(extract, output_dir or new_scratch_path(spark, "readiness"))


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the extract."""
    return profiling.preview(read_table(spark, data_dir, "subscribers"), "line_no")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, raw data type and null count of each column in the extract."""
    return profiling.profile_columns(read_table(spark, data_dir, "subscribers"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per numeric feature in the extract."""
    extract = repair_numbers(read_table(spark, data_dir, "subscribers"))
    return profiling.describe_numeric(extract, TELECOM.numeric)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, exact distinct count and mode per string column in the extract."""
    extract = read_table(spark, data_dir, "subscribers")
    return profiling.describe_text(extract, columns_of_type(extract, "string"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each raw churn value, to expose class imbalance and spelling variants."""
    return profiling.value_shares(read_table(spark, data_dir, "subscribers"), "churn")


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate for each value of each string feature."""
    extract = with_label(read_table(spark, data_dir, "subscribers"))
    return profiling.count_labels_by_category(extract, TELECOM.text)


def service_bundle_churn(
    spark: SparkSession,
    data_dir: str,
    true_values: Sequence[str] = ("yes", "dsl", "fiber optic"),
    false_values: Sequence[str] = ("no", "no phone service", "no internet service"),
) -> DataFrame:
    """Return the churn rate for each combination of subscribed services."""
    extract = with_label(read_table(spark, data_dir, "subscribers"))
    return churn_by_bundle(extract, _SERVICES, true_values, false_values)


def box_stats_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for tenure and monthly charges, grouped by churn label."""
    extract = with_label(read_table(spark, data_dir, "subscribers"))
    return profiling.box_plot_stats(extract, ["tenure", "monthlycharges"], ["label"])


def unparseable_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows with unparseable total charges, which training silently coerces to zero."""
    return (
        read_table(spark, data_dir, "subscribers")
        .filter(is_unparseable("totalcharges"))
        .select(
            "line_no", "customerid", "tenure", "monthlycharges", "totalcharges", "churn"
        )
    )


def report_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate or conflicting customer records per weekly report."""
    reports = read_table(spark, data_dir, "crm_reports")
    return profiling.count_duplicates(
        reports, "customerid", TELECOM.names(), ["report_date"]
    )


def weekly_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing and invalid values per weekly report and feature."""
    return compute_input_quality(
        read_table(spark, data_dir, "crm_reports"), ["report_date"]
    )


def weekly_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tenure and charges per weekly report, with single-pass approximate quartiles."""
    reports = repair_numbers(read_table(spark, data_dir, "crm_reports"))
    return profiling.sketch_numeric(reports, NUMERIC_FEATURES, ["report_date"])


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and feature values in the reports, per month and overall."""
    reports = read_table(spark, data_dir, "crm_reports")
    month = substring(col("report_date").cast("string"), 1, len("yyyy-mm"))
    return profiling.sketch_distinct(reports, ["customerid", *TELECOM.names()], month)
