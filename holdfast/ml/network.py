"""Data-parallel training and scoring of feed-forward networks.

MLlib's multilayer perceptron has no ReLU, batch normalization, dropout, class weights or
validation, so training is a custom Spark job using federated averaging. In each epoch, every shard
trains on its mini-batches from the same starting state, and the results are averaged, weighted by
row count (McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized
Data", 2017).
"""

import hashlib
import logging
import time
import zlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from holdfast.functions.numbers import sigmoid
from holdfast.ml.descent import NetworkSettings, TrainingState, validate_and_train
from holdfast.ml.features import FEATURES
from holdfast.ml.layers import Tensors, depth, fold_batch_norm, logits
from holdfast.ml.params import Stage, param
from holdfast.ml.progress import EpochLosses, Progress
from holdfast.ml.shards import Shard, Shards
from holdfast.ml.vectors import to_matrix
from holdfast.operators.splitting import TRAIN, VALIDATION
from holdfast.sources import files

logger = logging.getLogger(__name__)

_SHARDS_PER_TASK = 16
_UNREGULARIZED = {
    "batch_norm": False,
    "dropout": 0.0,
    "balance_classes": False,
    "weight_decay": 0.0,
    "max_gradient_norm": None,
}
WEIGHTED_NETWORK = NetworkSettings()
PLAIN_NETWORK = NetworkSettings(hidden=(64, 32), **_UNREGULARIZED)
SMALL_NETWORK = NetworkSettings(
    hidden=(32,), learning_rate=0.01, max_epochs=200, patience=5, **_UNREGULARIZED
)


class NetworkClassifier(Estimator):
    """Trains a network on the train ``split``, with early stopping on the validation split.

    The fitted model has the weights of the best epoch. Other splits are ignored. Sparse features
    yield the same weights as dense ones, and stay sparse during shuffling, caching and scoring.

    Args:
        settings: Architecture and hyperparameters.
        key: Name of a column that uniquely identifies each row.
        progress_dir: Directory for training snapshots. A fit with the same data and settings
            resumes from the latest snapshot and produces the same model as an uninterrupted run.
        snapshot_seconds: Minimum interval between snapshots.
        on_epoch: Callback invoked after each epoch. Epochs restored from a snapshot are replayed
            to it first.
    """

    def __init__(
        self,
        settings: NetworkSettings = WEIGHTED_NETWORK,
        key: str = "line_no",
        progress_dir: str | None = None,
        snapshot_seconds: float = 60.0,
        on_epoch: Callable[[EpochLosses], None] = lambda losses: None,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.key = key
        self.progress_dir = progress_dir
        self.snapshot_seconds = snapshot_seconds
        self.on_epoch = on_epoch

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        with self.lay_out(dataset) as shards:
            return self.fit_shards(shards)

    def lay_out(self, dataset: DataFrame) -> Shards:
        """Shard the train and validation rows. Fits with equal ``n_shards`` can reuse them."""
        split = col("split")
        train_val_df = dataset.where(split.isin(TRAIN, VALIDATION))
        held_out = split == VALIDATION
        n_shards = self.settings.n_shards
        return Shards(
            train_val_df,
            self.key,
            np.float32,
            held_out,
            n_shards,
            per_task=_SHARDS_PER_TASK,
        )

    def fit_shards(self, shards: Shards) -> "NetworkModel":
        """Fit on shards from ``lay_out``. The caller is responsible for keeping them cached."""
        progress = self._run_epochs(shards.spark, shards)
        if progress.best_epoch == 0:
            raise ArithmeticError(
                "Training diverged: no epoch had a finite validation loss"
            )
        best_state = TrainingState(shards.width, self.settings, progress.best_state)
        return NetworkModel.from_tensors(
            best_state.tensors, losses=progress.history, bestEpoch=progress.best_epoch
        )

    def _run_epochs(self, spark: SparkSession, shards: Shards) -> Progress:
        settings = self.settings
        n_train, n_positive, n_validation, checksum = shards.total(
            _compute_shard_stats
        ).tolist()
        if not n_train or not n_validation:
            raise ValueError(
                "Training needs rows in both the train and the validation split"
            )
        is_weighted = settings.balance_classes and 0 < n_positive < n_train
        pos_weight = (n_train - n_positive) / n_positive if is_weighted else 1.0
        task = partial(validate_and_train, settings=settings, pos_weight=pos_weight)

        def run_pass(
            state: np.ndarray, epoch: int | None
        ) -> tuple[float, float, np.ndarray]:
            sums = shards.total_together(partial(task, vector=state, epoch=epoch))
            averaged_state = (sums[2:] / n_train).astype(np.float32)
            return sums[0] / n_validation, sums[1] / n_train, averaged_state

        fingerprint = hashlib.sha256(repr((settings, checksum)).encode()).hexdigest()[
            :16
        ]
        snapshot_dir = self.progress_dir and files.join(self.progress_dir, fingerprint)
        initial_state = TrainingState(shards.width, settings).vector
        progress = (snapshot_dir and Progress.resume(spark, snapshot_dir)) or Progress(
            initial_state, initial_state
        )
        for losses in progress.history:
            self.on_epoch(losses)

        # A single pass over the shards validates this epoch's averaged state and trains the next
        # epoch, unless this validation could end the run.
        train_ahead = False
        last_saved_at = time.monotonic()
        while not progress.is_finished(settings.max_epochs, settings.patience):
            epoch = len(progress.history) + 1
            if not train_ahead:
                _, train_loss, state = run_pass(progress.state, epoch)
            train_ahead = (
                progress.epochs_left(settings.max_epochs, settings.patience) > 1
            )
            val_loss, next_train_loss, next_state = run_pass(
                state, epoch + 1 if train_ahead else None
            )
            progress.record(state, train_loss, val_loss, settings.min_delta)
            logger.info(
                "Epoch %d: training loss %.5f, validation loss %.5f",
                *progress.history[-1],
            )
            self.on_epoch(progress.history[-1])
            train_loss, state = next_train_loss, next_state
            if (
                snapshot_dir
                and time.monotonic() - last_saved_at >= self.snapshot_seconds
            ):
                progress.save(spark, snapshot_dir)
                last_saved_at = time.monotonic()
        return progress


class NetworkModel(Stage, Model):
    """Adds double-precision ``logit`` and ``score`` columns, which are null for null features."""

    tensors = param("tensors", "the dims and row-major values of each named tensor")
    losses = param(
        "losses", "the epoch, training loss and validation loss of each epoch run"
    )
    bestEpoch = param("bestEpoch", "the epoch that the weights come from")
    defaults: ClassVar = {"losses": (), "bestEpoch": 0}

    @classmethod
    def from_tensors(cls, tensors: Tensors, **values: object) -> Self:
        """Build a model from tensors, which must form a complete single-output network."""
        _validate_network(tensors)
        serialized = {
            name: {"dims": list(tensor.shape), "vals": tensor.ravel().tolist()}
            for name, tensor in tensors.items()
        }
        return cls(tensors=serialized, **values)

    @property
    def width(self) -> int:
        """The number of inputs, inferred from the first layer's weights."""
        return self.getOrDefault(self.tensors)["linear1.weight"]["dims"][1]

    @property
    def history(self) -> list[EpochLosses]:
        """The training and validation loss of each epoch."""
        return [EpochLosses(*losses) for losses in self.getOrDefault(self.losses)]

    @property
    def best_epoch(self) -> int:
        """The epoch that produced the weights, or 0 if they were trained externally."""
        return self.getOrDefault(self.bestEpoch)

    @property
    def best_loss(self) -> float:
        """The validation loss of the best epoch. Unavailable for externally trained weights."""
        return self.history[self.best_epoch - 1].val_loss

    def swapped_scores(
        self, original: Column, donor: Column, slot_groups: Sequence[list[int]]
    ) -> Column:
        """Score dense inputs once per slot group, replacing those slots with values from ``donor``.

        Returns an array column, with null elements where the swap changes no input.
        """
        layers, width = self._layers(), self.width

        @arrow_udf("array<double>")
        def swapped_logits(original: pa.Array, donor: pa.Array) -> pa.Array:
            original = to_matrix(original, width)
            donor = to_matrix(donor, width)
            outputs = np.full((len(original), len(slot_groups)), np.nan)
            diff_mask = original != donor
            for i, slots in enumerate(slot_groups):
                changed_rows = np.flatnonzero(diff_mask[:, slots].any(axis=1))
                swapped = original[changed_rows]
                swapped[:, slots] = donor[:, slots][changed_rows]
                outputs[changed_rows, i] = logits(layers, swapped)
            values = pa.array(outputs.ravel(), from_pandas=True)
            return pa.ListArray.from_arrays(
                np.arange(len(original) + 1) * len(slot_groups), values
            )

        logits_col = swapped_logits(original, donor)
        return F.array(*[sigmoid(logits_col[i]) for i in range(len(slot_groups))])

    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        tensors = {
            name: np.reshape(tensor["vals"], tensor["dims"])
            for name, tensor in self.getOrDefault(self.tensors).items()
        }
        return fold_batch_norm(tensors)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers, width = self._layers(), self.width

        @arrow_udf("double")
        def network_logit(features: pa.Array) -> pa.Array:
            not_null = features.is_valid().to_numpy(zero_copy_only=False)
            outputs = np.full(len(features), np.nan)
            if not_null.any():
                outputs[not_null] = logits(
                    layers, to_matrix(features.drop_null(), width)
                )
            return pa.array(outputs, from_pandas=True)

        logit_df = dataset.withColumn("logit", network_logit(FEATURES))
        return logit_df.withColumn("score", sigmoid(col("logit")))


def _compute_shard_stats(shard: Shard) -> np.ndarray:
    """Return a shard's training, positive training and validation row counts, and its checksum."""
    arrays = (
        [shard.features]
        if isinstance(shard.features, np.ndarray)
        else shard.features[1:]
    )
    arrays = [*arrays, shard.labels, shard.held_out]
    checksum = zlib.crc32(b"".join(array.tobytes() for array in arrays))
    train_labels = shard.labels[~shard.held_out]
    return np.array(
        [
            len(train_labels),
            np.count_nonzero(train_labels),
            shard.held_out.sum(),
            checksum,
        ]
    )


def _validate_network(tensors: Tensors) -> None:
    n_layers = max(depth(tensors), 1)
    expected_inputs = None
    for k in range(1, n_layers + 1):
        vector_names = [f"linear{k}.bias"]
        if any(name.startswith(f"norm{k}.") for name in tensors):
            vector_names += [
                f"norm{k}.{suffix}" for suffix in ("weight", "bias", "mean", "var")
            ]
        for name in (f"linear{k}.weight", *vector_names):
            if name not in tensors:
                raise ValueError(f"The network's weights lack {name}")
        n_outputs, n_inputs = tensors[f"linear{k}.weight"].shape
        if n_inputs != (expected_inputs or n_inputs) or any(
            tensors[v].shape != (n_outputs,) for v in vector_names
        ):
            raise ValueError(f"The tensors of layer {k} do not fit together")
        expected_inputs = n_outputs
    if expected_inputs != 1:
        raise ValueError(f"The network's weights lack linear{n_layers + 1}.weight")
