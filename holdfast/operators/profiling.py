"""Descriptive statistics of customer tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    rint,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from holdfast.operators.cleaning import is_complete, is_unparseable
from holdfast.operators.joins import join_summary
from holdfast.operators.ordering import exact_quantiles
from holdfast.operators.records import unpivot_features, aggregate_per_feature
from holdfast.runtime import create_small_df
from holdfast.spec import TELECOM, FeatureSpec

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_FENCE_TOLERANCE = 1e-9
_SKETCH_BITS = 14


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(key).limit(n)


def profile_columns(df: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Return the role, data type and null count of every column except the row key."""
    dtypes = dict(df.drop(spec.row_key).dtypes)
    columns = list(dtypes)

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "ordinal": lit(columns.index(name) + 1),
            "role": lit(spec.role_of(name)).cast("string"),
            "data_type": lit(dtypes[name]),
            "n_rows": count("*"),
            "n_non_null": count(name),
            "n_null": count("*") - count(name),
        }

    return aggregate_per_feature(df, columns, [], build_aggregates).withColumnRenamed(
        "feature", "column_name"
    )


def describe_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    quartiles = exact_quantiles(
        unpivot_features(df, features), ["feature"], "value", QUARTILES
    )
    return (
        aggregate_per_feature(
            df,
            features,
            [],
            lambda name: {**_basic_aggregates(name), "std": stddev_samp(name)},
        )
        .join(quartiles.drop("n"), "feature", "left")
        .select("feature", "n", "mean", "std", "minimum", *QUARTILES, "maximum")
    )


def sketch_numeric(
    df: DataFrame, features: Sequence[str], by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, mean, min and max, and approximate quartiles, per group and feature.

    Runs in one pass and shuffles only the sketches. The rank of a quartile is off by at most
    ``rank_error`` times the count.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        estimates = percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return _basic_aggregates(name) | {
            quartile: estimates[i] for i, quartile in enumerate(QUARTILES)
        }

    return (
        aggregate_per_feature(df, features, by, build_aggregates)
        .filter(col("n") > 0)
        .select(*by, "feature", "n", "mean", "minimum", *QUARTILES, "maximum")
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, exact distinct count and mode (the smallest value on ties)."""
    value_counts = (
        unpivot_features(df, columns).dropna().groupBy("feature", "value").count()
    )
    placeholder_df = create_small_df(
        df.sparkSession,
        [(name, None, None) for name in columns],
        "feature string, value string, count bigint",
    )
    most_frequent = F.min(when(col("count") > 0, struct(-col("count"), "value")))
    return (
        value_counts.unionByName(placeholder_df)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            _total("count").alias("n"),
            count("value").alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def sketch_distinct(df: DataFrame, columns: Sequence[str], period: Column) -> DataFrame:
    """Compute each column's exact count and approximate distinct count, per period and for ``all``.

    The HyperLogLog estimates have a standard error below 1%. The per-period sketches are merged
    for the total, so the table is scanned once.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        # Hash first so that the sketch accepts any data type and also counts empty strings.
        hashed_value = when(isnotnull(name), xxhash64(name))
        return {"n": count(name), "sketch": hll_sketch_agg(hashed_value, _SKETCH_BITS)}

    return (
        aggregate_per_feature(df, columns, [period.alias("period")], build_aggregates)
        .withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period", col("feature").alias("column_name"))
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def count_duplicates(
    df: DataFrame, key: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate rows (equal in ``key`` and ``columns``) and duplicate keys per group.

    Nulls compare as equal. Rows are first grouped by their full content, which spreads a hot key
    across all tasks; only the resulting counts are then shuffled by key.
    """
    version_counts = df.groupBy(*by, key, *columns).agg(count("*").alias("_copies"))
    key_counts = version_counts.groupBy(*by, key).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_versions")
    )
    return key_counts.groupBy(*by).agg(
        _total("_rows").alias("n_rows"),
        (_total("_rows") - _total("_versions")).alias("duplicate_rows"),
        (_total("_rows") - count("*")).alias("duplicate_ids"),
        count_if(col("_versions") > 1).alias("conflicting_ids"),
        F.max("_rows").alias("largest_group"),
    )


def readiness(raw_df: DataFrame) -> DataFrame:
    """Return a one-row data quality summary of a raw telecom extract's readiness for modelling."""
    columns = raw_df.drop(TELECOM.row_key).columns
    non_key_cols = [name for name in columns if name != TELECOM.customer]
    required_cols = [name for name in TELECOM.names() if name != "totalcharges"]
    unparseable = is_unparseable("totalcharges")
    quality_stats = raw_df.agg(
        lit(len(columns)).alias("n_columns"),
        count_if(unparseable).alias("unparseable_charges"),
        count_if((col("tenure") == 0) & unparseable).alias("unparseable_new"),
        count_if(~is_complete(required_cols)).alias("incomplete_rows"),
        avg((col(TELECOM.target) == TELECOM.positive).cast("int")).alias(
            "positive_rate"
        ),
    )
    duplicate_stats = count_duplicates(raw_df, TELECOM.customer, non_key_cols)
    output_cols = [
        "n_rows",
        "n_columns",
        "duplicate_rows",
        "duplicate_ids",
        *quality_stats.columns[1:],
    ]
    combined_stats = duplicate_stats.unionByName(
        quality_stats, allowMissingColumns=True
    )
    return combined_stats.agg(*[F.max(name).alias(name) for name in output_cols])


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Compute the count, share and percentage of each non-null value of a column."""
    n, total = col("n"), col("total")
    return (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("n"))
        .withColumn("total", df.agg(count(column)).scalar())
        .withColumns({"share": n / total, "percent": rint(n * 10_000.0 / total) / 100})
        .drop("total")
    )


def count_labels_by_category(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count churned and retained customers for each non-null value of each feature."""
    return (
        unpivot_features(df, features, ["label"])
        .filter(isnotnull("value"))
        .groupBy("feature", col("value").alias("category"))
        .agg(
            count_if(col("label") == 1).alias("n_churned"),
            count_if(col("label") == 0).alias("n_stayed"),
            avg("label").alias("churn_rate"),
        )
    )


def box_plot_stats(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute exact box plot statistics per feature and group.

    The whiskers end at the most extreme values within ``iqr_multiplier`` interquartile ranges of
    the box.
    """
    group_cols = ["feature", *by]
    values_df = unpivot_features(df, features, by).filter(isnotnull("value"))
    quartiles = exact_quantiles(values_df, group_cols, "value", QUARTILES)
    value = col("value").cast("double")
    margin = iqr_multiplier * (col("q3") - col("q1")) + _FENCE_TOLERANCE
    is_inlier = value.between(col("q1") - margin, col("q3") + margin)
    return (
        join_summary(values_df, quartiles, group_cols)
        .groupBy(*group_cols)
        .agg(
            *[first(name).alias(name) for name in ("n", *QUARTILES)],
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def _basic_aggregates(column: str) -> dict[str, Column]:
    return {
        "n": count(column),
        "mean": avg(column),
        "minimum": F.min(column).cast("double"),
        "maximum": F.max(column).cast("double"),
    }


def _total(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
