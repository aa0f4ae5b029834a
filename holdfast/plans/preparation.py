"""Data preparation queries that clean, split, encode and scale the raw extract for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.jobs import datasets, processed_table
from holdfast.ml import features
from holdfast.operators import cleaning, encoding, splitting
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_table
from holdfast.spec import BINARY, CATEGORICAL, NUMERIC, TELECOM


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a 0/1 label and cleaned charges, even if too incomplete to train on."""
    extract = cleaning.repair_numbers(_read_labelled_extract(spark, data_dir))
    return cleaning.select_features(extract, keep=["line_no", "label"])


def numeric_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and numeric features, for analyses that need no encoding."""
    extract = cleaning.repair_numbers(_read_labelled_extract(spark, data_dir))
    return cleaning.select_features(extract, NUMERIC, keep=["line_no", "label"])


def train_validation_test_split(
    spark: SparkSession,
    data_dir: str,
    test: float = 0.2,
    validation: float = 0.15,
    seed: int = splitting.DEFAULT_SEED,
) -> DataFrame:
    """Assign rows to train, validation and test splits of exact sizes, stratified by label."""
    labels = _read_labelled_extract(spark, data_dir).select("line_no", "label")
    return splitting.stratified_split(labels, "line_no", test, validation, seed)


def split_balance_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of each assigned split, with training class weights."""
    return splitting.summarize_split_balance(
        train_validation_test_split(spark, data_dir)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five cross-validation folds, stratified by label."""
    labels = _read_labelled_extract(spark, data_dir).select("line_no", "label")
    return splitting.stratified_folds(labels, "line_no")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and mini-batches in file order for validation, then for three shuffled epochs."""
    row_ids = read_table(spark, data_dir, "subscribers").select("line_no")
    batches = splitting.assign_batches(row_ids, "line_no", epochs=range(4))
    return batches.select("epoch", "line_no", "shard", "batch_no")


def encode_binary_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the extract's binary features as 0/1, or report the row's invalid value."""
    extract = read_table(spark, data_dir, "subscribers")
    binary_features = cleaning.select_features(extract, BINARY, keep=["line_no"])
    return encoding.encode_binary(binary_features, TELECOM.names(BINARY), strict)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode report rows using the extract's categories, with and without drop-first."""
    columns = TELECOM.names(CATEGORICAL)
    encoder = features.CategoryEncoder(inputCols=columns, outputCol="all_categories")
    full_model = encoder.fit(read_table(spark, data_dir, "subscribers"))
    drop_first_model = features.copy_with_params(
        full_model, dropFirst=True, outputCol="drop_first"
    )
    encoded = drop_first_model.transform(
        full_model.transform(read_table(spark, data_dir, "crm_reports"))
    )
    return encoded.select(
        "line_no",
        *[col(name).cast("array<int>") for name in ("all_categories", "drop_first")],
    )


def one_hot_strict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Index each report row's tenure in the extract's vocabulary, rejecting 0 and unseen values."""
    extract = read_table(spark, data_dir, "subscribers")
    reports = read_table(spark, data_dir, "crm_reports")
    return encoding.index_categories(extract, reports, "tenure", "line_no", "0", strict)


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric report features using the extract's statistics, with and without centring."""
    extract = cleaning.repair_numbers(read_table(spark, data_dir, "subscribers"))
    reports = cleaning.repair_numbers(read_table(spark, data_dir, "crm_reports"))
    scaled_cols = [f"{name}_scaled" for name in TELECOM.numeric]
    zscore_cols = [f"{name}_z" for name in TELECOM.numeric]
    centred_scaler = features.ColumnScaler(
        inputCols=TELECOM.numeric, outputCols=zscore_cols
    ).fit(extract)
    uncentred_scaler = features.copy_with_params(
        centred_scaler, centre=False, outputCols=scaled_cols
    )
    return centred_scaler.transform(uncentred_scaler.transform(reports)).select(
        "line_no", *scaled_cols, *zscore_cols
    )


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode report rows as neural network features, with preprocessing fitted on the extract."""
    extract = datasets.encodable_rows(read_table(spark, data_dir, "subscribers"))
    reports = datasets.encodable_rows(read_table(spark, data_dir, "crm_reports"))
    encoded = features.production_pipeline().fit(extract).transform(reports)
    return encoded.select("line_no", "features")


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode report rows as baseline model features, with preprocessing fitted on the extract."""
    extract = cleaning.filter_complete_rows(read_table(spark, data_dir, "subscribers"))
    reports = cleaning.filter_complete_rows(read_table(spark, data_dir, "crm_reports"))
    encoded = features.baseline_pipeline().fit(extract).transform(reports)
    return encoded.select("line_no", "features")


def integer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the extract as one-hot indicators and z-scores truncated to integers."""
    extract = cleaning.filter_complete_rows(read_table(spark, data_dir, "subscribers"))
    integer_features = processed_table.as_integers(
        processed_table.process_table(extract)
    )
    return integer_features.select("line_no", *TELECOM.numeric, "indicators")


def export_processed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the encoded, standardized extract as CSV and read it back."""
    path = output_dir or new_scratch_path(spark, "processed")
    processed_table.export_table(
        read_table(spark, data_dir, "subscribers", spread=True), path
    )
    exported = processed_table.with_indicator_names(
        processed_table.read_export(spark, path)
    )
    return exported.select(
        "line_no", "customerid", *TELECOM.numeric, "indicators", "churn"
    )


def prepare_training_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled feature vectors per split, fitting preprocessing on training rows only."""
    extract = read_table(spark, data_dir, "subscribers")
    prepared = datasets.prepare_splits(
        extract, output_dir or new_scratch_path(spark, "splits")
    )
    return prepared.select("line_no", "split", "label", "features")


def _read_labelled_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_label(read_table(spark, data_dir, "subscribers"))
