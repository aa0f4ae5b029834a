"""Experiment tracking: log and analyse training run history."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import runs
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_table
from holdfast.sources.tracking import ExperimentStore

_SETTINGS = ("batch_size", "learning_rate", "dropout")
_STOPPING_SETTINGS = ("patience", "min_delta")


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log run hyperparameters and metrics to the experiment store and return the stored metrics."""
    runs_df = read_table(spark, data_dir, "training_runs")
    store = ExperimentStore(spark, output_dir or new_scratch_path(spark, "runs"))
    params_df = runs.run_parameters(runs_df, [*_SETTINGS, *_STOPPING_SETTINGS])
    store.log_tables(runs_df, params_df, runs.summary_metrics(runs_df))
    return store.metrics()


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-weighted and unweighted mean training and validation loss per run and epoch."""
    return runs.epoch_losses(read_table(spark, data_dir, "batch_losses"))


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch and the epoch at which early stopping would have triggered."""
    return runs.replay_early_stopping(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "batch_losses"),
    )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by lowest validation loss, including their hyperparameters."""
    ranked_df = runs.rank_runs(
        read_table(spark, data_dir, "training_runs").select(
            "run_id", "experiment", *_SETTINGS
        ),
        read_table(spark, data_dir, "batch_losses"),
    )
    return ranked_df.select(
        "run_id", "experiment", "run_rank", "best_epoch", "best_val_loss", *_SETTINGS
    )
