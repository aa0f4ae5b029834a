"""Model evaluation queries over the holdout predictions saved by experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.operators import classification, ranking
from holdfast.operators.classification import CONFUSION, RATES, with_costs, with_rates
from holdfast.operators.segments import confusion_by_segment
from holdfast.sources.tables import read_table

_MODEL = ["model_name"]
_FOLD = ["model_name", "fold"]


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model and fold."""
    return with_rates(
        classification.confusion_counts(_read_holdout_scores(spark, data_dir), _FOLD)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, with accuracy and both averages."""
    return classification.class_report(_read_holdout_scores(spark, data_dir), _MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, the probability of ranking a churner above a non-churner."""
    metrics = ranking.ranking_metrics(_read_holdout_scores(spark, data_dir), _MODEL)
    return metrics.select("model_name", "n_positive", "n_negative", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the stepwise precision-recall curve."""
    return ranking.ranking_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL
    ).select(
        "model_name",
        (col("n_positive") + col("n_negative")).alias("n"),
        "n_thresholds",
        col("pr_auc").alias("average_precision"),
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC (within 0.005) and average precision (within 0.01) from score histograms."""
    return ranking.estimate_ranking_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's unweighted and class-weighted cross-entropy, and its squared error."""
    return classification.losses(_read_holdout_scores(spark, data_dir), _MODEL)


def compare_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on the six quality metrics."""
    return ranking.evaluate(_read_holdout_scores(spark, data_dir), _MODEL).drop(
        *CONFUSION
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's six metrics across folds."""
    summary = ranking.summarize_folds(
        ranking.evaluate(_read_holdout_scores(spark, data_dir), _FOLD), _MODEL
    )
    return summary.drop("fold_values").withColumn("std", F.round("std", 9))


def error_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's misclassification cost with the no-model baseline."""
    costs = with_costs(
        classification.confusion_counts(_read_holdout_scores(spark, data_dir), _MODEL)
    )
    return costs.drop("tn", "tp")


def acceptance_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model against the quality goals and service-level targets."""
    return classification.check_targets(
        ranking.evaluate(_read_holdout_scores(spark, data_dir), _MODEL), _MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, metrics and cost at every threshold from 1% to 99%."""
    counts = classification.sweep_thresholds(
        _read_holdout_scores(spark, data_dir), _MODEL, steps=100
    )
    return with_costs(with_rates(counts)).select(
        "model_name", col("step").alias("threshold_pct"), *CONFUSION, *RATES, "cost"
    )


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's exact threshold for 70% recall and its minimum-cost threshold."""
    return ranking.find_best_thresholds(_read_holdout_scores(spark, data_dir), _MODEL)


def segment_error_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged customer counts and misclassification costs per model and contract type."""
    subscribers = read_table(spark, data_dir, "subscribers")
    counts = confusion_by_segment(
        _read_holdout_scores(spark, data_dir), subscribers, "contract", _MODEL
    )
    tn, fp, fn, tp = map(col, CONFUSION)
    return with_costs(counts).select(
        "model_name",
        "segment",
        (tn + fp + fn + tp).alias("n"),
        (fp + tp).alias("n_flagged"),
        fp,
        fn,
        "cost",
        "cost_without_model",
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
