"""Schemas and readers for the retention tables, each stored as ``<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from holdfast.session import TASK_BYTES, with_task_size_limits
from holdfast.sources import files
from holdfast.sources.formats import get_format_options, read_files

# Total charges arrive as strings because the CRM leaves them blank until the first bill.
_FEATURES = """
    gender string, seniorcitizen bigint, partner string, dependents string, tenure bigint,
    phoneservice string, multiplelines string, internetservice string, onlinesecurity string,
    onlinebackup string, deviceprotection string, techsupport string, streamingtv string,
    streamingmovies string, contract string, paperlessbilling string, paymentmethod string,
    monthlycharges double, totalcharges string"""

SCHEMAS = {
    "subscribers": f"line_no bigint, customerid string, {_FEATURES}, churn string",
    "crm_reports": f"""
        line_no bigint, customerid string, report_date date, extracted_at timestamp_ntz,
        {_FEATURES}""",
    "crm_accounts": "customerid string, opened_on date, risk_flag int, flagged_at timestamp_ntz",
    "cancellations": """
        cancel_id bigint, customerid string, cancelled_on date, recorded_at timestamp_ntz,
        reason string""",
    "inference_log": """
        prediction_id bigint, customerid string, scored_at timestamp_ntz, logged_at timestamp_ntz,
        model_version string, score double, churn int""",
    "predict_requests": """
        request_id bigint, received_at timestamp_ntz, client_ip string, body string""",
    "api_log": """
        line_id bigint, logged_at timestamp_ntz, shipped_at timestamp_ntz, log_level string,
        event_name string, http_method string, url_path string, client_ip string, status_code int,
        duration_ms double, error_text string""",
    "holdout_scores": """
        model_name string, fold int, customerid string, actual int, predicted int, score double,
        logit double""",
    "training_runs": """
        run_id bigint, experiment string, started_at timestamp_ntz, batch_size int,
        learning_rate double, dropout double, patience int, min_delta double,
        summary_json string""",
    "batch_losses": "run_id bigint, epoch int, phase string, batch_no int, n_rows int, loss double",
    "campaign_contacts": """
        contact_id bigint, customerid string, contacted_on date, recorded_at timestamp_ntz,
        channel string, offer string, cost_cents bigint""",
    "model_inputs": "input_name string, slot int, feature string, category string, sigma double",
    "model_tensors": "tensor_name string, dims array<int>, vals array<double>",
}

_SPREAD_BELOW_BYTES_PER_CORE = 4 << 20
_TASK_ROWS = 1 << 19


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or directory."""
    return files.join(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema.

    Set ``spread`` before expensive per-row work. A table with a few small files, which would use
    only a few cores, is then repartitioned across all cores. Large tables are not repartitioned.

    A table too large for one task, and any DataFrame derived from it, is bound to a session from
    ``with_task_size_limits``. Use the DataFrame's own ``sparkSession`` for its temporary views.
    """
    path = table_path(data_dir, name)
    n_bytes = files.size(spark, path) if files.exists(spark, path) else 0
    if n_bytes > TASK_BYTES:
        spark = with_task_size_limits(spark, math.ceil(n_bytes / TASK_BYTES))
    df = read_files(spark, path, SCHEMAS[name], "parquet")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = n_bytes < n_cores * _SPREAD_BELOW_BYTES_PER_CORE
    if spread and is_small and len(df.inputFiles()) < n_cores:
        return df.repartition(n_cores)
    return df


def read_for_sorting(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but for sorts or hash tables that hold a whole partition in memory.

    Spark cannot split a Parquet row group, which may contain millions of rows. If any partition is
    too large, the table is hash-partitioned by its first column. The row count used to check this
    reads no column data.
    """
    df = read_table(spark, data_dir, name)
    if files.size(spark, table_path(data_dir, name)) <= TASK_BYTES:
        return df
    counts_df = df.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = counts_df.agg(
        F.sum("count"), zeroifnull(F.max("count"))
    ).first()
    if max_partition_rows <= 2 * _TASK_ROWS:
        return df
    n_tasks = math.ceil(n_rows / _TASK_ROWS)
    df = read_table(with_task_size_limits(spark, n_tasks), data_dir, name)
    return df.repartition(n_tasks, df.columns[0])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files that land in ``<name>.<file_format>`` as a stream, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **get_format_options(file_format)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.format(file_format).load(
        files.join(data_dir, f"{{{name}.{file_format}}}")
    )
