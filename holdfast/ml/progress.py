"""Training progress tracking: loss history, early stopping and snapshots for resuming a run."""

import io
import math
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import SparkSession

from holdfast.sources import files


class EpochLosses(NamedTuple):
    """Mean per-row training and validation loss for one epoch."""

    epoch: int
    train_loss: float
    val_loss: float


@dataclass
class Progress:
    """Tracks the training state of the last validated epoch and of the best epoch so far."""

    state: np.ndarray
    best_state: np.ndarray
    best_epoch: int = 0
    history: list[EpochLosses] = field(default_factory=list)

    @property
    def best_loss(self) -> float:
        """The validation loss of the best epoch."""
        return (
            self.history[self.best_epoch - 1].val_loss if self.best_epoch else math.inf
        )

    def record(
        self, state: np.ndarray, train_loss: float, val_loss: float, min_delta: float
    ) -> None:
        """Record an epoch, marking it best if ``val_loss`` improves by more than ``min_delta``."""
        epoch = len(self.history) + 1
        if val_loss < self.best_loss - min_delta:
            self.best_epoch, self.best_state = epoch, state
        self.state = state
        self.history.append(EpochLosses(epoch, float(train_loss), float(val_loss)))

    def epochs_left(self, max_epochs: int, patience: int) -> int:
        """Return the number of epochs remaining, assuming no further improvement."""
        return min(max_epochs, self.best_epoch + patience) - len(self.history)

    def is_finished(self, max_epochs: int, patience: int) -> bool:
        """Return whether training hit ``max_epochs`` or has not improved in ``patience`` epochs."""
        return self.epochs_left(max_epochs, patience) <= 0

    def save(self, spark: SparkSession, snapshot_dir: str) -> None:
        """Write a snapshot to ``snapshot_dir``."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        path = files.join(snapshot_dir, f"epoch-{len(self.history):06d}.npz")
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def resume(cls, spark: SparkSession, snapshot_dir: str) -> Self | None:
        """Load the latest snapshot from ``snapshot_dir``, or return ``None`` if there is none."""
        filenames = files.list_names(spark, snapshot_dir)
        if not filenames:
            return None
        snapshot = np.load(
            io.BytesIO(files.read_bytes(spark, files.join(snapshot_dir, filenames[-1])))
        )
        history = [
            EpochLosses(int(epoch), *losses)
            for epoch, *losses in snapshot["history"].tolist()
        ]
        return cls(
            snapshot["state"],
            snapshot["best_state"],
            int(snapshot["best_epoch"]),
            history,
        )
