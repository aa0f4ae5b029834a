"""The end-to-end churn model, loaded from either a versioned model store or published tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from holdfast.ml.features import FEATURES, InputTable
from holdfast.ml.network import NetworkModel
from holdfast.ml.saving import has_stages, load_stages, save_stages
from holdfast.sources import files

PREPROCESSING = "preprocessing"
WEIGHTS = "weights"

_MAX_MODEL_ROWS = 10_000


class ModelUnavailableError(LookupError):
    """Raised when no complete model is available for scoring."""


@dataclass(frozen=True)
class ChurnModel:
    """Fitted preprocessing together with the classifier that was trained on its output."""

    preprocessing: Transformer
    classifier: Transformer

    def __post_init__(self) -> None:
        for name, stage in vars(self).items():
            if isinstance(stage, Estimator):
                raise TypeError(f"The {name} must be fitted before it can transform")

    @classmethod
    def from_tables(cls, inputs_df: DataFrame, tensors_df: DataFrame) -> Self:
        """Build a network model from published tables of input rules and named tensors."""
        rules = sorted(
            _collect_model_rows(inputs_df, PREPROCESSING), key=lambda rule: rule["slot"]
        )
        weights = {
            tensor["tensor_name"]: np.reshape(tensor["vals"], tensor["dims"])
            for tensor in _collect_model_rows(tensors_df, WEIGHTS)
        }
        network = NetworkModel.from_tensors(weights)
        if [rule["slot"] for rule in rules] != list(range(network.width)):
            raise ValueError(
                f"The preprocessing must fill each of {network.width} slots once"
            )
        input_table = InputTable(
            inputs=[[r["feature"], r["category"], r["sigma"]] for r in rules]
        )
        return cls(input_table, network)

    def score(self, customers: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``score``, and ``logit`` if the classifier has one. Features are resolved by name.

        Rows that do not satisfy the ``only`` condition are kept with a null score.
        """
        features_df = self.preprocessing.transform(customers)
        if only is not None:
            features_df = features_df.withColumn(FEATURES, when(only, col(FEATURES)))
        scored_df = self.classifier.transform(features_df)
        output_cols = [name for name in ("logit", "score") if name in scored_df.columns]
        return scored_df.select(*customers.drop(*output_cols).columns, *output_cols)

    @property
    def can_swap(self) -> bool:
        """Whether the model has the feature-to-slot mapping that ``score_swaps`` requires."""
        is_network = isinstance(self.classifier, NetworkModel)
        return is_network and isinstance(self.preprocessing, InputTable)

    def score_swaps(
        self, customers: DataFrame, donor_col: str, features: Sequence[str]
    ) -> DataFrame:
        """Add ``scores``: one score per feature, using its value from the ``donor_col`` struct.

        A score is null if the swap changes no input. Each row and its donor are encoded only once.
        """
        encoded_df = self.preprocessing.transform(
            customers.withColumn("_row", struct("*"))
        )
        donor_values = {name: col(donor_col)[name] for name in features}
        paired_df = self.preprocessing.transform(
            encoded_df.withColumns({"_own": col(FEATURES), **donor_values})
        )
        slot_groups = list(map(self.preprocessing.slots_of, features))
        scores = self.classifier.swapped_scores(col("_own"), col(FEATURES), slot_groups)
        return paired_df.select("_row.*", scores.alias("scores"))


class ModelStore:
    """A directory of versioned model packages.

    Each package is written to a hidden staging path and then renamed, so an interrupted job never
    leaves a partial package. Earlier versions are retained; to roll back, load one of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return [
            int(name)
            for name in files.list_names(self._spark, self._path)
            if name.isdigit()
        ]

    def publish(self, model: ChurnModel) -> int:
        """Save preprocessing and weights as a new package and return its version."""
        return self.publish_pieces(
            {PREPROCESSING: model.preprocessing, WEIGHTS: model.classifier}
        )

    def publish_pieces(self, stages: Mapping[str, Transformer]) -> int:
        """Save named stages as a new package and return its version."""
        version = max(self.versions(), default=0) + 1
        staging_path = files.new_staging_path(self._package(version))
        for name, stage in stages.items():
            save_stages(self._spark, stage, files.join(staging_path, name))
        files.publish(self._spark, staging_path, self._package(version))
        return version

    def load(self, version: int | None = None) -> ChurnModel:
        """Load the given model version, defaulting to the latest."""
        version = version or self._newest()
        return ChurnModel(
            *[self.load_piece(name, version) for name in (PREPROCESSING, WEIGHTS)]
        )

    def load_piece(self, name: str, version: int | None = None) -> Transformer:
        """Load one named stage from the given version, defaulting to the latest."""
        package_path = self._package(version or self._newest())
        path = files.join(package_path, name)
        if not has_stages(self._spark, path):
            raise ModelUnavailableError(
                f"Model is not available: {package_path} lacks its {name}"
            )
        return load_stages(self._spark, path)

    def _newest(self) -> int:
        versions = self.versions()
        if not versions:
            raise ModelUnavailableError(
                f"Model is not available: {self._path} holds no package"
            )
        return versions[-1]

    def _package(self, version: int) -> str:
        return files.join(self._path, f"{version:06d}")


def _collect_model_rows(df: DataFrame, component: str) -> list[dict]:
    rows = df.limit(_MAX_MODEL_ROWS + 1).toArrow().to_pylist()
    if not rows:
        raise ModelUnavailableError(
            f"Model is not available: the table of {component} is empty"
        )
    if len(rows) > _MAX_MODEL_ROWS:
        raise ValueError(
            f"The table of {component} has over {_MAX_MODEL_ROWS} rows; it is no model"
        )
    return rows
