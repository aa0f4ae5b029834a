"""Purge expired rows and erased customers from the customer history tables.

Each table is rewritten to a new directory whose files never contain a purged row. Source tables
are not modified: their owner must switch readers to the purged copies and then delete the
originals. Deletion is irreversible, so this library leaves it as a manual step.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from holdfast.functions.periods import day_of, truncate_to_month
from holdfast.operators.joins import anti_join_keys
from holdfast.operators.outcomes import HISTORY_MONTHS
from holdfast.runtime import checkpoint, run_concurrently
from holdfast.sources.sinks import write_if_absent
from holdfast.sources.tables import table_path

# Date columns that determine retention for each table. The first non-null value is used.
RETENTION_DATE_COLUMNS = {
    "crm_reports": ("report_date",),
    "inference_log": ("scored_at",),
    "cancellations": ("cancelled_on", "recorded_at"),
    "campaign_contacts": ("contacted_on", "recorded_at"),
}


def purge_history(
    tables: Mapping[str, DataFrame],
    accounts: DataFrame,
    as_of: date,
    output_dir: str,
    months: int = HISTORY_MONTHS,
    date_cols_by_table: Mapping[str, Sequence[str]] = RETENTION_DATE_COLUMNS,
) -> DataFrame:
    """Write a purged copy of each table and return reconciled row counts by table and month.

    A row is expired if it is dated more than ``months`` before ``as_of``. Otherwise it is erased if
    its customer ID is non-null and missing from ``accounts``. All other rows, including duplicates,
    are retained unchanged. Each copy is written atomically, and a rerun only writes missing copies.
    """

    def purge(name: str) -> DataFrame:
        path = table_path(output_dir, name)
        report = _purge_table(
            tables[name], date_cols_by_table[name], accounts, as_of, months, path
        )
        return report.select(lit(name).alias("table_name"), "*")

    reports = run_concurrently(
        accounts.sparkSession, *[partial(purge, name) for name in tables]
    )
    return reduce(DataFrame.union, reports)


def _purge_table(
    df: DataFrame,
    date_cols: Sequence[str],
    accounts: DataFrame,
    as_of: date,
    months: int,
    path: str,
) -> DataFrame:
    record_date = coalesce(*map(day_of, date_cols))
    month = truncate_to_month(record_date).alias("month_start")
    is_expired = (record_date < add_months(lit(as_of), -months)).eqNullSafe(True)

    # Aggregate before the join so a pooled account (a hot key) is looked up only once per month.
    customer_counts = df.groupBy(
        month, is_expired.alias("expired"), "customerid"
    ).count()
    known_ids = accounts.select("customerid", lit(True).alias("known")).distinct()
    is_erased = ~col("expired") & isnotnull("customerid") & isnull("known")
    joined_counts = checkpoint(customer_counts.join(known_ids, "customerid", "left"))
    erased_ids = joined_counts.filter(is_erased).select("customerid").distinct()
    write_if_absent(anti_join_keys(df.filter(~is_expired), erased_ids), path)

    row_count = col("count")
    input_counts = joined_counts.select(
        "month_start",
        row_count.alias("n_before"),
        when(col("expired"), row_count).alias("n_expired"),
        when(is_erased, row_count).alias("n_erased"),
    )
    output_groups = (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .groupBy(month, "customerid")
    )
    output_counts = output_groups.agg(count("*").alias("n_kept")).select(
        "month_start",
        "n_kept",
        isnotnull("customerid").cast("int").alias("n_customers"),
    )
    all_counts = input_counts.unionByName(output_counts, allowMissingColumns=True)
    totals = [zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns[1:]]
    report = checkpoint(all_counts.groupBy("month_start").agg(*totals))
    if not report.filter("n_before != n_expired + n_erased + n_kept").isEmpty():
        raise FileExistsError(
            f"{path} holds another purge than this one; choose a new folder"
        )
    return report
