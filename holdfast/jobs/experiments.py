"""Experiments that compare models on held-out data.

Jobs that take an output directory log to ``runs`` and publish to ``models/<name>`` under it.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from holdfast.functions.labels import DEFAULT_THRESHOLD, flag_at_threshold
from holdfast.jobs.datasets import (
    Prepared,
    encode,
    encode_for_trees,
    in_split,
    labelled_rows,
    production_splits,
)
from holdfast.jobs.processed_table import ProcessedTable, as_integer_vectors
from holdfast.jobs.training import network_run
from holdfast.ml.baselines import LogisticClassifier, MajorityClassifier
from holdfast.ml.descent import NetworkSettings
from holdfast.ml.features import FEATURES, baseline_pipeline
from holdfast.ml.model import ChurnModel, ModelStore
from holdfast.ml.network import (
    PLAIN_NETWORK,
    SMALL_NETWORK,
    WEIGHTED_NETWORK,
    NetworkClassifier,
)
from holdfast.ml.shards import in_shards
from holdfast.ml.trees import TreeSettings, build_tree_classifiers
from holdfast.operators.classification import CONFUSION, with_costs
from holdfast.operators.cleaning import with_label
from holdfast.operators.ranking import METRICS, evaluate, summarize_folds
from holdfast.operators.splitting import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    VALIDATION,
    choose_shard_count,
    stratified_folds,
    stratified_split,
)
from holdfast.runtime import checkpoint, run_concurrently, create_small_df
from holdfast.sources import files
from holdfast.sources.result_folder import ResultFolder
from holdfast.sources.tracking import ExperimentStore, Run
from holdfast.spec import TELECOM

MAJORITY = "majority"
LOGISTIC = "logistic"
PLAIN = "plain_network"
WEIGHTED = "weighted_network"

_KEY = TELECOM.row_key
_ENCODED = (_KEY, "split", "label", FEATURES)


def compare_baselines(
    extract: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and evaluate both baselines on an 80/20 train/test split of the extract."""
    split_df = stratified_split(labelled_rows(extract), _KEY, validation=0, seed=seed)
    models = _fit_baselines(split_df)
    comparison_df, dataset_stats = _compare_and_publish(split_df, models, output_dir)
    logistic = LogisticClassifier()
    hyperparameters = {
        MAJORITY: {},
        LOGISTIC: {"c": logistic.c, "max_iterations": logistic.max_iterations},
    }
    runs = [
        Run(
            "baselines",
            {"model": name, "seed": seed, **hyperparameters[name], **dataset_stats},
            metrics,
        )
        for name, metrics in _results_by_model(comparison_df).items()
    ]
    ExperimentStore(extract.sparkSession, files.join(output_dir, "runs")).log(*runs)
    return comparison_df


def fit_logistic(extract: DataFrame, output_dir: str, c: float = 1.0) -> DataFrame:
    """Fit the logistic baseline on all usable rows, publish it and return in-sample predictions."""
    prepared = encode(labelled_rows(extract), baseline_pipeline(sparse=True), lit(True))
    classifier = LogisticClassifier(c).fit(prepared.rows)
    model = ChurnModel(prepared.preprocessing, classifier)
    _publish_model(extract.sparkSession, output_dir, LOGISTIC, model)
    return classifier.transform(prepared.rows).withColumn(
        "prediction", _predict_churn()
    )


def cross_validate(
    extract: DataFrame,
    estimator: Estimator | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return stratified k-fold cross-validation metrics, by default for the logistic baseline.

    The preprocessing and the model are refitted for each fold, and the folds run concurrently.
    """
    folds_df = stratified_folds(labelled_rows(extract), _KEY, k, seed)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        encoded_df = encode(
            folds_df, baseline_pipeline(sparse=estimator is None), ~is_held_out
        ).rows
        classifier = (estimator or LogisticClassifier()).fit(
            encoded_df.filter(~is_held_out)
        )
        return classifier.transform(encoded_df.filter(is_held_out)).select(
            "fold",
            "score",
            col("label").alias("actual"),
            _predict_churn().alias("predicted"),
        )

    fold_scores = run_concurrently(
        extract.sparkSession, *[partial(score_fold, i) for i in range(k)]
    )
    return summarize_folds(
        evaluate(reduce(DataFrame.unionByName, fold_scores), ["fold"])
    )


def fit_plain_network(
    extract: DataFrame, output_dir: str, settings: NetworkSettings = PLAIN_NETWORK
) -> DataFrame:
    """Train and publish the plain network, and return its learning curve."""
    model = _fit_plain_model(
        _train_val_test_split(labelled_rows(extract), settings), output_dir, settings
    )
    _publish_model(extract.sparkSession, output_dir, PLAIN, model)
    return _learning_curve(extract.sparkSession, model)


def compare_plain_network(
    extract: DataFrame, output_dir: str, settings: NetworkSettings = PLAIN_NETWORK
) -> DataFrame:
    """Evaluate the plain network against both baselines and write its ``loss_curve`` as CSV.

    The baselines do not need a validation set, so they also train on the validation rows.
    """
    spark = extract.sparkSession
    split_df = _train_val_test_split(labelled_rows(extract), settings)
    baselines, plain_model = run_concurrently(
        spark,
        lambda: _fit_baselines(split_df),
        lambda: _fit_plain_model(split_df, output_dir, settings),
    )
    comparison_df, dataset_stats = _compare_and_publish(
        split_df, {**baselines, PLAIN: plain_model}, output_dir
    )
    metrics = _results_by_model(comparison_df)[PLAIN]
    run = network_run(PLAIN, settings, plain_model.classifier, dataset_stats, metrics)
    curve_folder = ResultFolder(
        spark, files.join(output_dir, "loss_curve"), file_format="csv"
    )
    run_concurrently(
        spark,
        lambda: ExperimentStore(spark, files.join(output_dir, "runs")).log(run),
        lambda: curve_folder.replace(_learning_curve(spark, plain_model).coalesce(1)),
    )
    return comparison_df


def evaluate_small_network(
    processed: ProcessedTable, settings: NetworkSettings = SMALL_NETWORK
) -> DataFrame:
    """Train a one-hidden-layer network on a processed table's integer features; report test MSE."""
    labelled_df = with_label(as_integer_vectors(processed))
    # Checkpoint to avoid reparsing the exported CSV on every pass.
    split_df = _train_val_test_split(
        checkpoint(labelled_df.select(_KEY, "label", FEATURES)), settings
    )
    network = NetworkClassifier(settings).fit(split_df)
    test_label = when(in_split(TEST), col("label"))
    test_features = when(in_split(TEST), col(FEATURES))
    return network.transform(split_df.withColumn(FEATURES, test_features)).agg(
        *[
            count_if(in_split(name)).alias(f"n_{name}")
            for name in (TRAIN, VALIDATION, TEST)
        ],
        lit(len(network.history)).alias("epochs_ran"),
        avg(test_label).alias("test_rate"),
        avg(F.pow(col("score") - test_label, 2)).alias("test_mse"),
    )


def score_with_trees(
    extract: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit the three tree models on 80% of the extract and score every row with each model."""
    split_df = stratified_split(
        labelled_rows(extract), _KEY, validation=0, seed=settings.seed
    )
    return _fit_and_score_trees(split_df, lit(True), settings).withColumn(
        "prediction", flag_at_threshold(col("score"))
    )


def compare_model_families(
    extract: DataFrame, settings: NetworkSettings = WEIGHTED_NETWORK
) -> DataFrame:
    """Compare metrics and cost for the production network, logistic regression and tree models."""
    prepared = production_splits(extract, seed=settings.seed, sparse=True)
    # The network and the logistic model shard their own input, so no repartition is needed here.
    encoded_df = checkpoint(prepared.rows.select(*_ENCODED))
    tree_settings = TreeSettings(seed=settings.seed)
    network, logistic, tree_scores_df = run_concurrently(
        extract.sparkSession,
        lambda: NetworkClassifier(settings).fit(encoded_df),
        lambda: LogisticClassifier().fit(encoded_df.filter(in_split(TRAIN))),
        lambda: _fit_and_score_trees(
            prepared.rows.drop(FEATURES), in_split(TEST), tree_settings
        ),
    )
    test_df = encoded_df.filter(in_split(TEST))
    scored_df = _score_with_models(
        {WEIGHTED: network, LOGISTIC: logistic}, test_df
    ).unionByName(tree_scores_df)
    comparison_df = _evaluate_models(
        scored_df.withColumn("predicted", flag_at_threshold(col("score")))
    )
    return with_costs(comparison_df).select(*comparison_df.columns, "cost")


def _predict_churn() -> Column:
    """Apply the baselines' decision rule: predict the more probable class, or 0 on a tie."""
    return (col("score") > DEFAULT_THRESHOLD).cast("int")


def _train_val_test_split(rows: DataFrame, settings: NetworkSettings) -> DataFrame:
    return stratified_split(rows, _KEY, test=0.2, validation=0.2, seed=settings.seed)


def _materialize_encoded(prepared: Prepared) -> DataFrame:
    """Checkpoint the encoded rows with deterministic partitioning for reuse across estimators."""
    encoded_df = prepared.rows.select(*_ENCODED)
    return checkpoint(
        in_shards(encoded_df, _KEY, choose_shard_count(encoded_df.count())).drop(
            "shard"
        )
    )


def _fit_learners(
    estimators: Mapping[str, Estimator], rows: DataFrame
) -> dict[str, Transformer]:
    fit_tasks = [partial(estimator.fit, rows) for estimator in estimators.values()]
    return dict(
        zip(estimators, run_concurrently(rows.sparkSession, *fit_tasks), strict=True)
    )


def _fit_and_score_trees(
    rows: DataFrame, score_filter: Column, settings: TreeSettings
) -> DataFrame:
    """Fit the tree models on the training split and score the rows matching ``score_filter``."""
    prepared = encode_for_trees(rows.filter(in_split(TRAIN)))
    classifiers = _fit_learners(
        build_tree_classifiers(settings), _materialize_encoded(prepared)
    )
    encoded_df = prepared.preprocessing.transform(rows.filter(score_filter))
    return _score_with_models(classifiers, encoded_df.select(*_ENCODED))


def _fit_baselines(rows: DataFrame) -> dict[str, ChurnModel]:
    prepared = encode(rows, baseline_pipeline(sparse=True), ~in_split(TEST))
    estimators = {MAJORITY: MajorityClassifier(), LOGISTIC: LogisticClassifier()}
    classifiers = _fit_learners(estimators, prepared.rows.filter(~in_split(TEST)))
    return {
        name: ChurnModel(prepared.preprocessing, model)
        for name, model in classifiers.items()
    }


def _fit_plain_model(
    rows: DataFrame, output_dir: str, settings: NetworkSettings
) -> ChurnModel:
    prepared = encode(rows, baseline_pipeline(sparse=True), in_split(TRAIN))
    estimator = NetworkClassifier(
        settings, progress_dir=files.join(output_dir, "progress")
    )
    return ChurnModel(prepared.preprocessing, estimator.fit(prepared.rows))


def _score_with_models(
    classifiers: Mapping[str, Transformer], encoded_df: DataFrame
) -> DataFrame:
    """Score with all classifiers in a single pass, giving one row per ``model`` and input row."""
    scored_df = encoded_df
    for name, classifier in classifiers.items():
        scored_df = classifier.transform(scored_df).select(
            *scored_df.columns, col("score").alias(name)
        )
    return scored_df.unpivot(
        encoded_df.drop(FEATURES).columns, list(classifiers), "model", "score"
    )


def _evaluate_models(scored_df: DataFrame) -> DataFrame:
    return evaluate(scored_df.withColumnRenamed("label", "actual"), ["model"]).select(
        "model",
        col("n").alias("n_test"),
        (col("tp") + col("fn")).alias("n_churners"),
        *CONFUSION,
        *METRICS,
    )


def _compare_and_publish(
    rows: DataFrame, models: Mapping[str, ChurnModel], output_dir: str
) -> tuple[DataFrame, dict]:
    """Publish the models and return their test metrics along with dataset statistics."""

    def predict_test_split(name: str) -> DataFrame:
        predicted = (
            flag_at_threshold(col("score")) if name == PLAIN else _predict_churn()
        )
        # The majority baseline produces no ranking, so null its score to skip the AUC metrics.
        score = lit(None).cast("double") if name == MAJORITY else col("score")
        return (
            models[name]
            .score(rows.filter(in_split(TEST)))
            .withColumns({"model": lit(name), "predicted": predicted, "score": score})
            .select("model", "label", "predicted", "score")
        )

    stats_df = rows.agg(
        count("*").alias("n_rows"),
        lit(len(TELECOM.features)).alias("n_features"),
        avg("label").alias("positive_rate"),
    )
    spark = rows.sparkSession
    comparison_df, stats_row, *_ = run_concurrently(
        spark,
        lambda: checkpoint(
            _evaluate_models(
                reduce(DataFrame.unionByName, map(predict_test_split, models))
            )
        ),
        stats_df.first,
        *[
            partial(_publish_model, spark, output_dir, name, model)
            for name, model in models.items()
        ],
    )
    return comparison_df, stats_row.asDict()


def _results_by_model(comparison_df: DataFrame) -> dict[str, dict]:
    return {row["model"]: row.asDict() for row in comparison_df.collect()}


def _publish_model(
    spark: SparkSession, output_dir: str, name: str, model: ChurnModel
) -> None:
    ModelStore(spark, files.join(output_dir, "models", name)).publish(model)


def _learning_curve(spark: SparkSession, model: ChurnModel) -> DataFrame:
    network = model.classifier
    return create_small_df(
        spark,
        [(*losses, losses.epoch == network.best_epoch) for losses in network.history],
        "epoch int, train_loss double, val_loss double, is_best boolean",
    )
