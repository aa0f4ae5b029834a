"""Deduplicate records and unpivot feature columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from holdfast.functions.periods import week_of

PREDICTION_ORDER = ("scored_at", "prediction_id")
REPORT_KEY = ("customerid", "report_date")
REPORT_ORDER = ("extracted_at", "line_no")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, plus any group ``aggregates``.

    This is implemented as an aggregation, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_record = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    aggregated_df = df.groupBy(*key_cols).agg(latest_record, *aggregates)
    return aggregated_df.select(
        *key_cols, "_newest.*", *aggregated_df.columns[len(key_cols) + 1 :]
    )


def get_weekly_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """Return each customer's latest prediction per week, so that reruns supersede earlier runs.

    The result has ``customerid``, ``week_start``, ``scored_at``, ``prediction_id`` and ``columns``.
    """
    predictions = log.filter(col("customerid").isNotNull()).select(
        "customerid",
        week_of("scored_at").alias("week_start"),
        *PREDICTION_ORDER,
        *columns
    )
    return get_latest_records(
        predictions, ["customerid", "week_start"], PREDICTION_ORDER
    )


def get_latest_report_lines(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest extracted line per customer and report, so that corrections take effect.

    The result has ``customerid``, ``report_date``, ``extracted_at``, ``line_no``, ``columns`` and
    ``n_lines``, the number of lines for that key before deduplication.
    """
    reports_with_id = reports.filter(col("customerid").isNotNull())
    lines = reports_with_id.select(*REPORT_KEY, *REPORT_ORDER, *columns)
    return get_latest_records(
        lines, REPORT_KEY, REPORT_ORDER, count("*").alias("n_lines")
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into rows of ``by``, ``feature`` and ``value``, keeping nulls."""
    return df.unpivot(list(by), list(features), "feature", "value")


def aggregate_per_feature(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[Column | str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and ``feature``, with the aggregates from ``build_aggregates``.

    All features are aggregated in wide format and only the results are unpivoted, which is far
    cheaper than grouping the output of ``unpivot_features``.
    """
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            *[expr.alias(alias) for alias, expr in build_aggregates(name).items()]
        )
        for name in features
    ]
    return df.groupBy(*by).agg(inline(array(*feature_structs)))
