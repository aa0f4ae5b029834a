"""Queries that score requests and CRM reports with the published model."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from holdfast.functions.labels import DEFAULT_THRESHOLD, flag_at_threshold, to_yes_no
from holdfast.jobs import weekly
from holdfast.ml.model import ChurnModel, ModelStore, ModelUnavailableError
from holdfast.operators import drift, requests
from holdfast.operators.cleaning import with_label
from holdfast.operators.importance import permutation_importance
from holdfast.operators.risk import RULE_WEIGHTS, with_rule_score
from holdfast.operators.validation import filter_valid_rows
from holdfast.plans import DEFAULT_AS_OF
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import has_table, read_for_sorting, read_table
from holdfast.spec import TELECOM


def published_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ChurnModel:
    """Load the latest model from ``model_dir`` if given, otherwise from tables in ``data_dir``."""
    if model_dir:
        return ModelStore(spark, model_dir).load()
    table_names = ("model_inputs", "model_tensors")
    for name in table_names:
        if not has_table(spark, data_dir, name):
            raise ModelUnavailableError(
                f"Model is not available: {data_dir} lacks {name}"
            )
    return ChurnModel.from_tables(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def classify_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request body as empty, malformed, a scalar, a single record or a batch."""
    return requests.classify_bodies(_read_requests(spark, data_dir))


def explode_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode requests into one typed row per record, with its position in the body."""
    return requests.explode_records(_read_requests(spark, data_dir))


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing, extra, disallowed, mistyped or out-of-range request field."""
    return requests.find_field_errors(_read_requests(spark, data_dir))


def normalize_request_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request record's monthly and total charges using the service's rules."""
    return requests.parse_charges(_read_requests(spark, data_dir))


def answer_predict_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the response to each request: one prediction per record, or the first error."""
    model = published_model(spark, data_dir, model_dir)
    return requests.score_requests(
        _read_requests(spark, data_dir), model.score, threshold
    )


def network_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the published model's logit, score and prediction for every valid report row."""
    valid_rows = filter_valid_rows(read_table(spark, data_dir, "crm_reports"))
    scored = published_model(spark, data_dir, model_dir).score(valid_rows)
    return scored.select("line_no", "logit", "score", _prediction_column(threshold))


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each feature's permutation importance and whether it is monitored for drift."""
    labeled = with_label(filter_valid_rows(read_table(spark, data_dir, "subscribers")))
    model = published_model(spark, data_dir, model_dir)
    inputs = labeled.select(TELECOM.row_key, *TELECOM.names(), "label")
    swap_scorer = model.score_swaps if model.can_swap else None
    ranked = permutation_importance(
        inputs, model.score, TELECOM.names(), TELECOM.row_key, swap_scorer
    )
    is_monitored = col("feature").isin(
        *drift.NUMERIC_FEATURES, *drift.CATEGORICAL_FEATURES
    )
    return ranked.withColumn("watched", is_monitored)


def rule_risk_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute six interpretable risk features and a fixed-weight score per valid report row."""
    scored = with_rule_score(
        filter_valid_rows(read_table(spark, data_dir, "crm_reports"))
    )
    return scored.select(
        "line_no", *RULE_WEIGHTS, "score", _prediction_column(threshold)
    )


def model_package_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Package and reload the published model, then score the subscriber extract with the copy."""
    store = ModelStore(spark, output_dir or new_scratch_path(spark, "models"))
    reloaded_model = store.load(store.publish(published_model(spark, data_dir)))
    scored = reloaded_model.score(
        filter_valid_rows(read_table(spark, data_dir, "subscribers"))
    )
    return scored.select("line_no", "score", _prediction_column(threshold))


def quarantine_report_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all report rows and return the quarantined rows with their invalid fields."""
    tables = weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly"))
    weekly.validate_reports(read_table(spark, data_dir, "crm_reports"), tables)
    first_field = get("bad_fields", 0).alias("first_field")
    return tables.quarantine.read().select(
        "line_no", "customerid", "report_date", first_field, "bad_fields"
    )


def weekly_scoring_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    scored_at: datetime | str | None = None,
) -> DataFrame:
    """Score and export every weekly report, and return the audit log.

    Each run is timestamped with ``scored_at``, which defaults to midnight on its report date.
    """
    tables = weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly"))
    reports = read_for_sorting(spark, data_dir, "crm_reports")
    model = published_model(spark, data_dir, model_dir)
    weekly.export_scores(
        reports, model, tables, threshold, scored_at and _timestamp_literal(scored_at)
    )
    return tables.audit_log.read()


def threshold_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    recall: float = 0.70,
    as_of: date = DEFAULT_AS_OF,
    scored_at: datetime | str | None = None,
) -> DataFrame:
    """Tune the threshold to a recall target and re-export the weeks with an open label window.

    Returns the re-exported predictions, with the flag at the default threshold for comparison.
    They are timestamped with ``scored_at``, which defaults to 06:00 on ``as_of``.
    """
    tables = weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly"))
    threshold, weeks = weekly.roll_out_threshold(
        read_for_sorting(spark, data_dir, "crm_reports"),
        read_table(spark, data_dir, "cancellations"),
        published_model(spark, data_dir, model_dir),
        tables,
        as_of,
        _timestamp_literal(scored_at or f"{as_of} 06:00:00"),
        recall,
    )
    return tables.audit_log.read(weeks).select(
        *(
            "customerid",
            "report_date",
            "score",
            lit(threshold).alias("threshold"),
            "churn",
        ),
        flag_at_threshold(col("score")).alias("previous_churn"),
        "scored_at",
    )


def merge_risk_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the logged predictions into a stored copy of the accounts table, and return it."""
    tables = weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly"))
    accounts = read_table(spark, data_dir, "crm_accounts")
    weekly.merge_predictions(
        accounts, read_for_sorting(spark, data_dir, "inference_log"), tables
    )
    return tables.crm.read("accounts")


def weekly_retention_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    first_week: date = date.min,
    last_week: date = date.max,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Process every pending week from report to CRM flags, and return row counts per week."""
    return weekly.run_cycle(
        read_for_sorting(spark, data_dir, "crm_reports"),
        read_table(spark, data_dir, "crm_accounts"),
        published_model(spark, data_dir, model_dir),
        weekly.WeeklyTables(spark, output_dir or new_scratch_path(spark, "weekly")),
        first_week,
        last_week,
        threshold,
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests", spread=True)


def _timestamp_literal(timestamp: datetime | str) -> Column:
    return lit(str(timestamp)).cast("timestamp_ntz")


def _prediction_column(threshold: float) -> Column:
    return to_yes_no(flag_at_threshold(col("score"), threshold)).alias("prediction")
