"""Weekly jobs that score CRM reports, export predictions and update the CRM's risk flags."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lag,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from holdfast.functions.labels import DEFAULT_THRESHOLD, flag_at_threshold
from holdfast.functions.periods import truncate_to_day, week_of
from holdfast.ml.model import ChurnModel
from holdfast.operators.joins import join_summary
from holdfast.operators.outcomes import HORIZON_DAYS, label_churn, is_in_history_window
from holdfast.operators.ranking import recall_threshold
from holdfast.operators.records import (
    PREDICTION_ORDER,
    REPORT_KEY,
    REPORT_ORDER,
    get_latest_records,
)
from holdfast.operators.risk import (
    apply_flags,
    is_newer_than_flag,
    select_top_risk,
    weekly_scores,
)
from holdfast.operators.validation import (
    is_valid,
    quarantine,
    with_bad_fields,
    with_parsed_numbers,
)
from holdfast.runtime import checkpoint, run_concurrently, create_small_df
from holdfast.session import with_max_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.result_folder import ResultFolder
from holdfast.sources.sinks import SnapshotStore, append_new_keys
from holdfast.spec import TELECOM

_LEDGER = """
    report_date date, n_lines bigint, n_superseded bigint, n_quarantined bigint, n_scored bigint,
    n_flagged bigint, n_updated bigint, n_at_risk bigint"""


class WeeklyTables:
    """Output tables of the weekly jobs, stored under one directory and mostly partitioned by week.

    Attributes:
        accepted: Report lines that passed validation, with charges parsed as numbers.
        quarantine: Raw report lines that failed validation, with their ``bad_fields``.
        export_quarantine: Raw lines selected for export that could not be scored, with their
            ``bad_fields``.
        exports: CSV or JSON files for the CRM, with ``customerid``, ``churn`` and ``scored_at``.
        audit_log: Every prediction with its score.
        call_lists: Each week's highest-risk customers, as CSV.
        crm: Snapshot store for a copy of the CRM's ``accounts`` with up-to-date risk flags, and
            the ``ledger``, which has one row per completed week.
        unmatched: Path of the Parquet directory for predictions with no matching account.
    """

    def __init__(
        self, spark: SparkSession, folder: str, export_format: str = "csv"
    ) -> None:
        def create_table(
            name: str, fmt: str = "parquet", partition_col: str = "report_date"
        ) -> ResultFolder:
            history_dir = files.join(folder, "history", name)
            return ResultFolder(
                spark, files.join(folder, name), partition_col, fmt, history_dir
            )

        self.accepted = create_table("accepted")
        self.quarantine = create_table("quarantine")
        self.export_quarantine = create_table("export_quarantine")
        self.exports = create_table("exports", export_format)
        self.audit_log = create_table("audit_log")
        self.call_lists = create_table("call_lists", "csv", "week_start")
        self.crm = SnapshotStore(
            spark, files.join(folder, "crm"), ["accounts", "ledger"]
        )
        self.unmatched = files.join(folder, "unmatched")


def validate_reports(reports: DataFrame, tables: WeeklyTables) -> None:
    """Validate each line independently and write it to the accepted or quarantine table."""
    weeks = _collect_report_dates(reports)
    valid_df, invalid_df = quarantine(reports)
    run_concurrently(
        reports.sparkSession,
        partial(tables.accepted.replace, valid_df, weeks),
        partial(tables.quarantine.replace, invalid_df, weeks),
    )


def score_current_lines(
    reports: DataFrame, model: ChurnModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Deduplicate each report to the latest line per customer and score the result.

    Lines with a null customer ID are all retained. ``n_lines`` is the number of input lines per
    output row. Invalid rows (``fit`` is false) have null ``score`` and ``churn`` and keep their
    original features in ``raw``. There is no fallback to an older valid line.
    """
    null_id_key = when(isnull("customerid"), col("line_no"))
    lines = reports.select(
        *REPORT_KEY, *REPORT_ORDER, null_id_key.alias("_alone"), *TELECOM.names()
    )
    latest_df = get_latest_records(
        lines, [*REPORT_KEY, "_alone"], REPORT_ORDER, count("*").alias("n_lines")
    )
    is_scorable = col("fit")
    validated_df = latest_df.withColumn(
        "fit", isnotnull("customerid") & is_valid(latest_df)
    ).withColumn("raw", when(~is_scorable, struct(*TELECOM.names())))
    return model.score(with_parsed_numbers(validated_df), only=is_scorable).select(
        *REPORT_KEY,
        *REPORT_ORDER,
        "n_lines",
        "fit",
        "raw",
        "score",
        flag_at_threshold(col("score"), threshold).alias("churn"),
    )


def export_scores(
    reports: DataFrame,
    model: ChurnModel,
    tables: WeeklyTables,
    threshold: float = DEFAULT_THRESHOLD,
    scored_at: Column | None = None,
) -> None:
    """Score ``reports`` and write the exports, audit log entries and quarantined lines.

    Each ``report_date`` is one run, timestamped with ``scored_at`` (by default, midnight on the
    report date). Rerunning a week overwrites only that week's partitions.
    """
    lines = _score_with_timestamp(reports, model, threshold, scored_at)
    _write_runs(lines, _collect_report_dates(reports), tables)


def roll_out_threshold(
    reports: DataFrame,
    cancellations: DataFrame,
    model: ChurnModel,
    tables: WeeklyTables,
    as_of: date,
    scored_at: Column,
    recall: float,
) -> tuple[float, list[date]]:
    """Tune the threshold on a year of outcomes and re-export weeks with an open outcome window.

    Uses the highest threshold that achieves ``recall`` on the weekly observations that ended in a
    cancellation, or the default if there are none. Returns the threshold and the re-exported weeks.
    Weeks with known outcomes keep their exports, and reruns are idempotent.
    """
    history = reports.filter(is_in_history_window("report_date", as_of))
    lines = _score_with_timestamp(history, model, DEFAULT_THRESHOLD, scored_at)
    scored_df = lines.filter("fit").select(*REPORT_KEY, "score")
    churners = label_churn(scored_df, cancellations, "report_date", as_of).filter(
        col("label") == 1
    )
    tuned_threshold = recall_threshold(churners, recall)
    threshold = DEFAULT_THRESHOLD if tuned_threshold is None else tuned_threshold

    pending_df = lines.filter(date_add("report_date", HORIZON_DAYS) >= lit(as_of))
    weeks = _collect_report_dates(pending_df)
    _write_runs(
        pending_df.withColumn("churn", flag_at_threshold(col("score"), threshold)),
        weeks,
        tables,
    )
    return threshold, weeks


def merge_predictions(
    accounts: DataFrame, predictions: DataFrame, tables: WeeklyTables
) -> None:
    """Update the stored accounts from each customer's latest prediction.

    ``accounts`` is the initial state if no snapshot exists yet. A flag is only overwritten by a
    newer one, so merges are idempotent and may run in any order.
    """
    current_accounts, ledger = _load_crm_state(accounts, tables, predictions)
    order_cols = [name for name in PREDICTION_ORDER if name in predictions.columns]
    keyed_df = predictions.filter(isnotnull("customerid")).select(
        "customerid", "churn", *order_cols
    )

    def write_unmatched() -> None:
        unmatched_ids = (
            predictions.select("customerid")
            .distinct()
            .join(current_accounts, "customerid", "anti")
        )
        unmatched_df = join_summary(
            predictions, checkpoint(unmatched_ids), ["customerid"]
        )
        row_hash = md5(to_json(struct(*predictions.columns)))
        append_new_keys(
            unmatched_df.withColumn("fingerprint", row_hash),
            tables.unmatched,
            ["fingerprint"],
        )

    merged_df = apply_flags(
        current_accounts, get_latest_records(keyed_df, ["customerid"], order_cols)
    )
    write_snapshot = partial(tables.crm.write, accounts=merged_df, ledger=ledger)
    run_concurrently(accounts.sparkSession, write_unmatched, write_snapshot)


def run_cycle(
    reports: DataFrame,
    accounts: DataFrame,
    model: ChurnModel,
    tables: WeeklyTables,
    first_week: date = date.min,
    last_week: date = date.max,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Export and merge every pending week in a date range, and return the full ledger.

    Weeks are processed in a single pass, with the same result as processing them sequentially. A
    week is complete once it has a ledger row. The ledger and accounts are committed in the same
    snapshot, so the job is safe to rerun after a failure at any point. To process late-arriving
    lines for a completed week, use ``export_scores`` or ``ReportScoringStream``.
    """
    current_accounts, ledger = _load_crm_state(accounts, tables, reports)
    in_range = col("report_date").between(str(first_week), str(last_week))
    pending_df = reports.filter(
        in_range & ~col("report_date").isin(_collect_report_dates(ledger))
    )
    if not (weeks := _collect_report_dates(pending_df)):
        return ledger
    lines = _score_with_timestamp(pending_df, model, threshold)
    _write_runs(lines, weeks, tables)
    scored_df = lines.filter("fit").select("customerid", "churn", "scored_at")
    tables.crm.write(
        accounts=apply_flags(
            current_accounts,
            get_latest_records(scored_df, ["customerid"], ["scored_at"]),
        ),
        ledger=ledger.unionByName(_build_ledger(lines, current_accounts)),
    )
    return tables.crm.read("ledger")


def write_call_lists(
    log: DataFrame, tables: WeeklyTables, fraction: float = 0.10
) -> None:
    """Write the highest-risk ``fraction`` of customers for every week in the inference log."""
    week_rows, call_lists = run_concurrently(
        log.sparkSession,
        log.select(week_of("scored_at")).distinct().collect,
        lambda: select_top_risk(weekly_scores(log), fraction),
    )
    tables.call_lists.replace(call_lists, [week for (week,) in week_rows])


def _score_with_timestamp(
    reports: DataFrame,
    model: ChurnModel,
    threshold: float,
    scored_at: Column | None = None,
) -> DataFrame:
    timestamp = (
        truncate_to_day("report_date")
        if scored_at is None
        else scored_at.cast("timestamp_ntz")
    )
    return checkpoint(
        score_current_lines(reports, model, threshold).withColumn(
            "scored_at", timestamp
        )
    )


def _write_runs(lines: DataFrame, weeks: Sequence[date], tables: WeeklyTables) -> None:
    scored_df = lines.filter("fit").select(*REPORT_KEY, "churn", "score", "scored_at")
    invalid_df = lines.filter(~col("fit")).select(
        "line_no", *REPORT_KEY, "extracted_at", "raw.*"
    )
    run_concurrently(
        lines.sparkSession,
        partial(tables.audit_log.replace, scored_df, weeks),
        partial(tables.exports.replace, scored_df.drop("score"), weeks),
        partial(tables.export_quarantine.replace, with_bad_fields(invalid_df), weeks),
    )


def _collect_report_dates(df: DataFrame) -> list[date]:
    return sorted(
        week for (week,) in df.select("report_date").dropna().distinct().collect()
    )


def _load_crm_state(
    accounts: DataFrame, tables: WeeklyTables, news: DataFrame
) -> list[DataFrame]:
    """Load the stored accounts and ledger, defaulting to ``accounts`` and an empty ledger.

    Shuffle partitions are sized for merging in the updates in ``news``, which may be much larger
    than the stored tables.
    """
    empty_ledger = create_small_df(accounts.sparkSession, [], _LEDGER)
    state = tables.crm.read("accounts", accounts), tables.crm.read(
        "ledger", empty_ledger
    )
    return [with_max_shuffle_partitions(df, news, accounts) for df in state]


def _build_ledger(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each week's line counts by outcome and the resulting number of at-risk accounts.

    Run timestamps are increasing, so once one run is eligible to update an account, all later runs
    are too. The at-risk count is therefore the initial count plus a running sum of per-run deltas.
    """
    was_at_risk = col("risk_flag").eqNullSafe(1)
    previous_flag = coalesce(
        lag("churn").over(Window.partitionBy("customerid").orderBy("report_date")),
        was_at_risk.cast("int"),
    )
    updates = (
        lines.filter("fit")
        .join(accounts, "customerid")
        .filter(is_newer_than_flag())
        .withColumn("change", col("churn") - previous_flag)
        .groupBy("report_date")
        .agg(count("*").alias("n_updated"), F.sum("change").alias("change"))
    )
    weekly_counts = lines.groupBy("report_date").agg(
        F.sum("n_lines").alias("n_lines"),
        (F.sum("n_lines") - count("*")).alias("n_superseded"),
        count_if(~col("fit")).alias("n_quarantined"),
        count_if("fit").alias("n_scored"),
        count_if(col("churn") == 1).alias("n_flagged"),
    )
    initial_at_risk = accounts.agg(count_if(was_at_risk)).scalar()
    return (
        weekly_counts.join(updates, "report_date", "left")
        .fillna(0, ["n_updated", "change"])
        .withColumn(
            "n_at_risk",
            initial_at_risk + F.sum("change").over(Window.orderBy("report_date")),
        )
        .drop("change")
    )
