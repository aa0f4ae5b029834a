"""Backtest monthly retraining against a frozen model.

Training data must be point-in-time correct. Report corrections and cancellations both arrive late,
so the reports are first converted to a history table that records each version's validity interval
and when the customer's churn became known. Each month's training set is then just a filter on that
table, so the rows are encoded and shuffled once for all months.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    when,
)

from holdfast.functions.numbers import softplus
from holdfast.functions.periods import truncate_to_day, truncate_to_month
from holdfast.ml.baselines import LogisticClassifier, TrainingSubset
from holdfast.ml.features import baseline_pipeline, copy_with_params
from holdfast.ml.model import ChurnModel
from holdfast.operators.outcomes import (
    HORIZON_DAYS,
    is_label_mature,
    with_churn_known_at,
    is_in_history_window,
)
from holdfast.operators.ranking import ranking_metrics
from holdfast.operators.records import REPORT_KEY, REPORT_ORDER, get_latest_records
from holdfast.operators.validation import filter_valid_rows
from holdfast.runtime import checkpoint, run_concurrently, materialize, create_small_df
from holdfast.spec import TELECOM

_GROUP_COLUMNS = ["month_start", "strategy", "n_train"]
_RESULT_SCHEMA = """
    month_start date, strategy string, n_train bigint, n_test bigint, n_churners bigint,
    mean_score double, log_loss double, roc_auc double"""
_MAX_CONCURRENT_FITS = 12


def backtest_retraining(
    reports: DataFrame,
    cancellations: DataFrame,
    first_month: date,
    last_month: date,
    as_of: date,
) -> DataFrame:
    """Evaluate a ``retrained`` and a ``frozen`` logistic baseline on each month's reports.

    The retrained model is fitted on the data available at the start of the month; the frozen model
    is the first month's model. Both are evaluated on the data available on ``as_of``. A month is
    skipped if it has no test rows or if its training rows do not contain both classes.
    """
    spark = reports.sparkSession
    history = materialize(
        build_report_history(reports, cancellations, as_of), "history"
    )
    train_counts = _count_training_rows(
        history, _month_starts(first_month, last_month), as_of
    )
    if not train_counts:
        return create_small_df(spark, [], _RESULT_SCHEMA)

    months, models = list(train_counts), {}
    for offset in range(0, len(months), _MAX_CONCURRENT_FITS):
        models |= _fit_monthly_models(
            history, months[offset : offset + _MAX_CONCURRENT_FITS]
        )

    def score_with_monthly_model(month: date) -> DataFrame:
        is_frozen = month == min(train_counts)
        month_start = col("month_start")
        test_df = known_on(history, as_of).withColumn(
            "month_start", truncate_to_month("report_date")
        )
        scored_df = models[month].score(
            test_df.filter(month_start.isin(months if is_frozen else [month]))
        )
        strategies = array(
            when(month_start == month, "retrained"),
            lit("frozen" if is_frozen else None),
        )
        return scored_df.select(
            *("month_start", explode(array_compact(strategies)).alias("strategy")),
            lit(train_counts[month]).cast("bigint").alias("n_train"),
            *(col("label").alias("actual"), "logit", "score"),
        )

    scores_df = checkpoint(
        reduce(DataFrame.union, map(score_with_monthly_model, months))
    )
    summary_df = scores_df.groupBy(_GROUP_COLUMNS).agg(
        count("*").alias("n_test"),
        F.sum("actual").alias("n_churners"),
        avg("score").alias("mean_score"),
        avg(softplus((1 - 2 * col("actual")) * col("logit"))).alias("log_loss"),
    )
    return summary_df.join(
        ranking_metrics(scores_df, _GROUP_COLUMNS).select(*_GROUP_COLUMNS, "roc_auc"),
        _GROUP_COLUMNS,
    )


def build_report_history(
    reports: DataFrame, cancellations: DataFrame, as_of: date
) -> DataFrame:
    """Return the valid report versions that were current at the start of a month or on ``as_of``.

    Adds ``corrected_at``, the time by which the version was superseded, and ``churn_known_at``.
    """
    is_available = isnotnull("customerid") & _is_before("extracted_at", as_of)
    available_df = reports.filter(is_available).select(
        *REPORT_KEY, *REPORT_ORDER, *TELECOM.names()
    )
    # Deduplicate by month first to keep window partitions small, even for a pooled account.
    monthly_df = available_df.withColumn("_month", truncate_to_month("extracted_at"))
    versions_df = get_latest_records(monthly_df, [*REPORT_KEY, "_month"], REPORT_ORDER)
    next_extracted_at = lead("extracted_at").over(
        Window.partitionBy(*REPORT_KEY).orderBy("_month")
    )
    valid_df = filter_valid_rows(
        versions_df.withColumn("corrected_at", next_extracted_at).drop("_month")
    )
    return with_churn_known_at(valid_df, cancellations, "report_date")


def known_on(history: DataFrame, day: date) -> DataFrame:
    """Filter ``build_report_history`` output to the training set as of ``day``; add ``label``."""
    return history.filter(_is_labelled_as_of(day)).withColumn(
        "label", _has_churned(day).cast("int")
    )


def _fit_monthly_models(
    history: DataFrame, months: Sequence[date]
) -> dict[date, ChurnModel]:
    """Fit one logistic baseline per month, using that month's own scaling and labels.

    All months share one category encoding. A category absent from a month's training rows gets a
    coefficient of exactly 0 in that model, which is equivalent to an all-zero one-hot vector.
    """
    scaler, encoder, assembler = baseline_pipeline(sparse=True).getStages()
    train_df = history.filter(reduce(or_, map(_is_labelled_as_of, months)))
    fit_tasks = [partial(scaler.fit, known_on(history, month)) for month in months]
    encoder_model, *scaler_models = run_concurrently(
        history.sparkSession, partial(encoder.fit, train_df), *fit_tasks
    )
    subsets = [
        TrainingSubset(
            _is_labelled_as_of(month),
            _has_churned(month),
            *map(scaler_model.getOrDefault, ("means", "deviations")),
        )
        for month, scaler_model in zip(months, scaler_models, strict=True)
    ]
    unscaled_assembler = copy_with_params(
        assembler, inputCols=[*scaler.getInputCols(), encoder.getOutputCol()]
    )
    encoded_df = unscaled_assembler.transform(encoder_model.transform(train_df))
    classifiers = LogisticClassifier().fit_subsets(encoded_df, subsets)
    return {
        month: ChurnModel(
            PipelineModel([scaler_model, encoder_model, assembler]), classifier
        )
        for month, scaler_model, classifier in zip(
            months, scaler_models, classifiers, strict=True
        )
    }


def _is_before(timestamp_col: str, day: date) -> Column:
    return col(timestamp_col) < truncate_to_day(lit(day))


def _is_labelled_as_of(day: date) -> Column:
    is_current = _is_before("extracted_at", day) & ~_is_before(
        "corrected_at", day
    ).eqNullSafe(True)
    has_label = is_in_history_window("report_date", day) & is_label_mature(
        "report_date", day, HORIZON_DAYS
    )
    return is_current & has_label


def _has_churned(day: date) -> Column:
    return _is_before("churn_known_at", day).eqNullSafe(True)


def _month_starts(first_month: date, last_month: date) -> list[date]:
    month_indices = range(
        12 * first_month.year + first_month.month - 1,
        12 * last_month.year + last_month.month,
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def _count_training_rows(
    history: DataFrame, months: Sequence[date], as_of: date
) -> dict[date, int]:
    """Count training rows in a single pass for each month that has both classes and test rows."""

    def count_if_eligible(month: date) -> Column:
        is_training = _is_labelled_as_of(month)
        n_train = count_if(is_training)
        n_churned = count_if(is_training & _has_churned(month))
        has_test_rows = bool_or(
            _is_labelled_as_of(as_of) & (truncate_to_month("report_date") == month)
        )
        return when(has_test_rows & (n_churned > 0) & (n_churned < n_train), n_train)

    train_counts = (
        history.agg(*map(count_if_eligible, months)).first() if months else ()
    )
    return {
        month: n_train
        for month, n_train in zip(months, train_counts, strict=True)
        if n_train
    }
