"""Target encoding of categorical columns, for estimators that cannot keep features sparse.

MLlib's trees store a bin for every feature of every row, so one-hot encoding would make each row as
wide as the vocabulary. In binary classification, however, the optimal split of a set of categories
is a threshold on their churn rate (Breiman et al., "Classification and Regression Trees", 1984).
Each category is therefore replaced by its rate, smoothed toward the overall rate when it is rare.

A rare category's rate would leak the labels of its own rows, so training rows are encoded with
out-of-fold rates.
"""

from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from holdfast.ml.features import CategoryLookup, explode_categories
from holdfast.ml.params import Stage, param
from holdfast.runtime import checkpoint, run_concurrently


class _FoldMixin(Stage):
    key = param("key", "the column by which rows are dealt into folds")
    folds = param("folds", "the number of folds")
    defaults: ClassVar = {"key": "line_no", "folds": 5}

    def fold(self) -> Column:
        """Return each row's fold. Salting the hash keeps it independent of the split and shard."""
        key_hash = xxhash64(lit("rates"), self.getOrDefault(self.key))
        return pmod(key_hash, self.getOrDefault(self.folds)).cast("int")


class RateEncoder(_FoldMixin, Estimator, HasInputCols, HasOutputCol):
    """Learns each category's positive ``label`` rate, both out-of-fold and over all rows.

    All rates come from a single aggregation and stay in a DataFrame, regardless of cardinality.
    """

    smoothing = param(
        "smoothing", "how many rows at the overall rate each category is lent"
    )
    defaults: ClassVar = {**_FoldMixin.defaults, "smoothing": 10.0}

    def _fit(self, dataset: DataFrame) -> "RateModel":
        n_folds, smoothing = map(self.getOrDefault, (self.folds, self.smoothing))
        if n_folds < 2 or smoothing <= 0:
            raise ValueError("Rates need at least two folds and a positive smoothing")
        is_positive = col("label").eqNullSafe(1)
        exploded_df = dataset.select(
            self.fold().alias("fold"), "label", explode_categories(self.getInputCols())
        )
        # The extra last fold is empty, so excluding it yields the counts over all rows.
        fold_filters = [col("fold") != fold for fold in range(n_folds + 1)]
        counts_df = exploded_df.groupBy("column", "category").agg(
            array(*map(count_if, fold_filters)).alias("n"),
            array(*[count_if(cond & is_positive) for cond in fold_filters]).alias(
                "n_positive"
            ),
        )
        checkpointed_df, (overall_rate,) = run_concurrently(
            dataset.sparkSession,
            lambda: checkpoint(counts_df.filter(isnotnull("category"))),
            dataset.agg(avg(is_positive.cast("int"))).first,
        )
        if overall_rate is None:
            raise ValueError("There are no rows to fit the rates on")
        rates = zip_with(
            "n_positive",
            "n",
            lambda n_pos, n: (n_pos + smoothing * overall_rate) / (n + smoothing),
        )
        model = RateModel(
            inputCols=self.getInputCols(),
            outputCol=self.getOutputCol(),
            key=self.getOrDefault(self.key),
            folds=n_folds,
            overall=overall_rate,
        )
        return model.with_table(
            checkpointed_df.select("column", "category", rates.alias("rates"))
        )


class RateModel(_FoldMixin, CategoryLookup):
    """Encodes categorical columns as an array of rates. Nulls and unseen values get ``overall``.

    The lookup table holds a ``rates`` array per ``category``: one out-of-fold rate for each fold,
    followed by the rate over all rows.
    """

    overall = param("overall", "the share of label 1 in all fitted rows")

    def out_of_fold(self, train_df: DataFrame) -> DataFrame:
        """Like ``transform``, but use out-of-fold rates so no row counts toward its own rate."""
        return self._with_rates(train_df, self.fold())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_rates(dataset, lit(self.getOrDefault(self.folds)))

    def _with_rates(self, dataset: DataFrame, excluded_fold: Column) -> DataFrame:
        rate_cols = [f"_rates_{i}" for i in range(len(self.getInputCols()))]
        overall_rate = lit(self.getOrDefault(self.overall))
        rates = array(
            *[coalesce(get(name, excluded_fold), overall_rate) for name in rate_cols]
        )
        joined_df = self.look_up(dataset, rate_cols)
        return joined_df.withColumn(
            self.getOutputCol(), rates.cast("array<double>")
        ).drop(*rate_cols)
