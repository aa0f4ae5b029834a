"""Test data builders and assertion helpers. All customer data is synthetic."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import date, datetime

import duckdb
from pyspark.sql.types import StructType

from holdfast.runtime import create_small_df
from holdfast.sources.tables import SCHEMAS
from holdfast.spec import TELECOM

MONDAY = date(2025, 6, 2)

RISKY_RECORD = {
    "gender": "Male",
    "SeniorCitizen": 1,
    "Partner": "No",
    "Dependents": "No",
    "tenure": 2,
    "PhoneService": "Yes",
    "MultipleLines": "Yes",
    "InternetService": "Fiber optic",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "Yes",
    "StreamingMovies": "No",
    "Contract": "Month-to-month",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
    "MonthlyCharges": 97.5,
    "TotalCharges": 195.0,
}
LOYAL_RECORD = RISKY_RECORD | {
    "SeniorCitizen": 0,
    "tenure": 70,
    "InternetService": "DSL",
    "OnlineSecurity": "Yes",
    "TechSupport": "Yes",
    "Contract": "Two year",
    "PaymentMethod": "Mailed check",
    "MonthlyCharges": 40.0,
    "TotalCharges": 2800.0,
}


def customer(record=RISKY_RECORD, **overrides):
    """Return the feature columns of a valid table row, with optional overrides."""
    columns = {feature.name: record[feature.field] for feature in TELECOM}
    return columns | {"totalcharges": str(record["TotalCharges"])} | overrides


def make_report_row(
    line_no, customerid, report_date=MONDAY, hour=0, record=RISKY_RECORD, **overrides
):
    extracted_at = datetime(report_date.year, report_date.month, report_date.day, hour)
    return {
        "line_no": line_no,
        "customerid": customerid,
        "report_date": report_date,
        "extracted_at": extracted_at,
    } | customer(record, **overrides)


def prediction(prediction_id, customerid, scored_at, churn=0, score=None, **overrides):
    timestamp = datetime.fromisoformat(str(scored_at))
    return {
        "prediction_id": prediction_id,
        "customerid": customerid,
        "scored_at": timestamp,
        "logged_at": timestamp,
        "churn": churn,
        "score": score,
    } | overrides


def make_cancellation(cancel_id, customerid, cancelled_on, recorded_at="2020-01-01"):
    return {
        "cancel_id": cancel_id,
        "customerid": customerid,
        "cancelled_on": cancelled_on and date.fromisoformat(str(cancelled_on)),
        "recorded_at": datetime.fromisoformat(recorded_at),
    }


def make_request(request_id, body, received_at="2026-03-20"):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "received_at": datetime.fromisoformat(received_at),
        "body": text,
    }


def table(spark, name, records):
    """Create a DataFrame from dicts using the named table's schema; missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_small_df(
        spark, [[r.get(column) for column in columns] for r in records], SCHEMAS[name]
    )


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in records(selected_df)), key=_sort_key
    )


def get_parquet_mtimes(directory):
    """Return the modification time of every Parquet file under a directory, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in directory.glob("**/*.parquet")}


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(
        rows(df), [tuple(record.values()) for record in expected.to_pylist()]
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring row order and allowing a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(got, wanted, tolerance), f"{got} is not {wanted}"


def _sort_key(row):
    values = [repr(v) if isinstance(v, list) else v for v in row]
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def _is_close(got, wanted, tolerance):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(
            map(_is_close, got, wanted, [tolerance] * len(got))
        )
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return got == wanted
