"""Running totals, ranks and exact quantiles for groups of any size.

A plain window sorts each group in one task, and ``percentile`` holds a whole group in memory.
These operators instead range-partition the rows by their sort order. Each partition receives the
sum of all preceding partitions as an offset, and then evaluates its own window.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, spark_partition_id, when

from holdfast.runtime import checkpoint

_RANGE_COLUMN = "_range"
_IS_DATA_ROW_COLUMN = "_is_row"


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    per: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute cumulative sums of ``count_cols``, grouped by ``by`` and sorted by ``order_by``.

    For each count column ``c``, adds ``c_before`` (the sum over preceding rows), ``c_through``
    (also including the current row and its ties) and ``c_total``. ``per`` maps a count column to
    additional grouping columns for that count. Tied rows land in the same partition, so aggregate
    them first.
    """
    # Range bounds are sampled. Checkpoint so that both consumers below see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    cols_by_group = defaultdict(list)
    for count_col in count_cols:
        cols_by_group[(*by, *(per or {}).get(count_col, ()))].append(count_col)

    combined_df = partitioned_df.withColumn(_IS_DATA_ROW_COLUMN, lit(True))
    total_exprs = {}
    for group_cols, names in cols_by_group.items():
        combined_df = combined_df.unionByName(
            _range_offset_rows(partitioned_df, group_cols, names),
            allowMissingColumns=True,
        )
        running_window = Window.partitionBy(_RANGE_COLUMN, *group_cols).orderBy(
            _IS_DATA_ROW_COLUMN, *order_by
        )
        ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
        for name in names:
            running_sum = F.sum(name).over(running_window)
            total_exprs[f"{name}_before"] = running_sum - F.sum(name).over(ties_window)
            total_exprs[f"{name}_through"] = running_sum
            total_exprs[f"{name}_total"] = F.max(f"{name}_total").over(running_window)
    # Hash partitioning on so few range IDs would give some tasks several ranges and others none.
    repartitioned_df = combined_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), _RANGE_COLUMN
    )
    return (
        repartitioned_df.withColumns(total_exprs)
        .filter(_IS_DATA_ROW_COLUMN)
        .drop(_RANGE_COLUMN, _IS_DATA_ROW_COLUMN)
    )


def _range_offset_rows(
    partitioned_df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Build one offset row per group and range, holding the sum of all preceding ranges.

    Offset rows sort before data rows, so they seed each range's running total.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(_RANGE_COLUMN)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_sums = partitioned_df.groupBy(*group_cols, _RANGE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return range_sums.select(
        *group_cols,
        _RANGE_COLUMN,
        lit(False).alias(_IS_DATA_ROW_COLUMN),
        *[
            (F.sum(name).over(running_window) - col(name)).alias(name)
            for name in count_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols],
    )


def rank_within(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size``. ``order_by`` must be unique within each group."""
    totals = running_totals(df.withColumn("_one", lit(1)), by, order_by, ["_one"])
    return totals.select(
        *df.columns,
        col("_one_through").alias("rank"),
        col("_one_total").alias("group_size"),
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles of a column's non-null values per group.

    Quantile p lies at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
    Groups with only null values are omitted.
    """
    value = col("_value")
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, col(column).cast("double").alias("_value"))
        .agg(count("*").alias("n"))
    )

    def interpolate_quantile(p: float) -> Column:
        position = p * (col("n_total") - 1)
        lower = F.min(when(col("n_through") > floor(position), value))
        upper = F.min(when(col("n_through") > ceil(position), value))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return (
        running_totals(value_counts, by, ["_value"], ["n"])
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()],
        )
    )
