"""Wrappers that give MLlib's tree classifiers the same interface as the other classifiers."""

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.ml.features import FEATURES, copy_with_params
from holdfast.ml.params import Stage
from holdfast.ml.vectors import is_sparse
from holdfast.operators.splitting import DEFAULT_SEED

_VECTOR_COLUMN = "_vector"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class TreeClassifier(Estimator):
    """Fits an MLlib classifier on ``features`` and ``label``; the model adds ``score``.

    MLlib samples per partition, so partition the input with ``in_shards`` for a reproducible fit.
    """

    def __init__(self, learner: Estimator) -> None:
        super().__init__()
        self.learner = learner

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        if is_sparse(dataset, FEATURES):
            raise ValueError(
                "Trees would spread out sparse features; encode the text as rates"
            )
        label = col("label").alias("label", metadata=_BINARY_LABEL_METADATA)
        train_df = ToVector().transform(dataset).select(_VECTOR_COLUMN, label)
        model = copy_with_params(self.learner, featuresCol=_VECTOR_COLUMN).fit(train_df)
        return PipelineModel([ToVector(), model, ToScore()])


class ToVector(Stage, Transformer):
    """Adds an MLlib vector column built from the ``features`` array."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(_VECTOR_COLUMN, array_to_vector(col(FEATURES)))


class ToScore(Stage, Transformer):
    """Replaces MLlib's output columns with ``score``, the positive-class probability."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("score", vector_to_array(col("probability"))[1])
        return scored_df.drop(
            _VECTOR_COLUMN, "rawPrediction", "probability", "prediction"
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the tree classifiers.

    Each level of each boosted tree costs a pass over the data, so boosting defaults to a few
    shallow trees with a high learning rate.
    """

    depth: int = 7
    min_leaf_rows: int = 20
    forest_trees: int = 40
    boosted_trees: int = 15
    boosted_depth: int = 3
    boosting_step: float = 0.3
    seed: int = DEFAULT_SEED


def build_tree_classifiers(
    settings: TreeSettings = TreeSettings(),
) -> dict[str, TreeClassifier]:
    """Return decision tree, random forest and gradient boosting classifiers, keyed by name."""
    common_params = {
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
    }
    learners = {
        "decision_tree": DecisionTreeClassifier(
            maxDepth=settings.depth, **common_params
        ),
        "random_forest": RandomForestClassifier(
            numTrees=settings.forest_trees, maxDepth=settings.depth, **common_params
        ),
        "gradient_boosting": GBTClassifier(
            maxIter=settings.boosted_trees,
            maxDepth=settings.boosted_depth,
            stepSize=settings.boosting_step,
            **common_params,
        ),
    }
    return {name: TreeClassifier(learner) for name, learner in learners.items()}
