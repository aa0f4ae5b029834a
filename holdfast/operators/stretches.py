"""ROC and precision-recall curves stored as segments: consecutive steps packed into array columns.

Model scores are nearly all distinct, so a curve has a step for almost every row. Spark sorts the
rows once, and only the segments go through the shuffles and windows that compute running totals.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    desc,
    first,
    isnotnull,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, StructType

_COUNT_COLUMNS = ("pos", "neg")
_STEPS_SCHEMA = "pos bigint, neg bigint, pos_steps array<int>, neg_steps array<int>"


def compute_curve_segments(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each group's curve into segments with non-overlapping score ranges.

    Each segment has its maximum ``score``, its ``pos`` and ``neg`` row counts by ``actual``, and
    the same counts per distinct score, in descending score order, as ``pos_steps`` and
    ``neg_steps``. ``scored`` is scanned twice.
    """
    labeled = scored.filter(isnotnull("actual") & isnotnull("score"))
    schema = StructType(
        [*labeled.select(*by, "score").schema, *StructType.fromDDL(_STEPS_SCHEMA)]
    )
    # Arrow cannot group by nested types, so serialize those keys to JSON.
    nested_keys = [
        name for name in by if not isinstance(labeled.schema[name].dataType, AtomicType)
    ]
    json_keys = {f"_text_{name}": to_json(name) for name in nested_keys}
    keys = [*(name for name in by if name not in nested_keys), *json_keys]
    class_flags = [(col("actual") == 1).alias("pos"), (col("actual") == 0).alias("neg")]
    # Salt with the source partition ID so a very frequent score can spread across several tasks.
    sorted_df = (
        labeled.select(
            *by, "score", *class_flags, spark_partition_id().alias("_origin")
        )
        .repartitionByRange(desc("score"), "_origin")
        .drop("_origin")
        .sortWithinPartitions(desc("score"))
    )
    partial_segments = sorted_df.withColumns(json_keys).mapInArrow(
        partial(_cut, by=by, keys=keys), schema
    )
    merged = partial_segments.groupBy(*by, "score").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        *[first(f"{name}_steps").alias(f"{name}_steps") for name in _COUNT_COLUMNS],
    )
    is_one_step = array_size("pos_steps") == 1
    return merged.withColumns(
        {
            f"{name}_steps": when(is_one_step, array(name)).otherwise(
                col(f"{name}_steps")
            )
            for name in _COUNT_COLUMNS
        }
    )


def segment_auc_contributions() -> Column:
    """Return each segment's unnormalized ``roc`` and ``pr`` areas.

    Requires the running totals ``pos_before`` and ``neg_before``.
    """

    @arrow_udf("roc double, pr double")
    def compute_areas(
        pos_steps: pa.Array,
        neg_steps: pa.Array,
        pos_before: pa.Array,
        neg_before: pa.Array,
    ) -> pa.Array:
        lengths = pos_steps.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths

        def with_running_totals(
            steps: pa.Array, prior_totals: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = steps.flatten().to_numpy().astype(np.float64)
            cumulative = counts.cumsum()
            offsets = prior_totals.to_numpy() - cumulative[starts] + counts[starts]
            return counts, cumulative + offsets.repeat(lengths)

        (pos, tp), (neg, fp) = map(
            with_running_totals, (pos_steps, neg_steps), (pos_before, neg_before)
        )
        terms = neg * (tp - pos / 2), pos * (tp / np.maximum(tp + fp, 1))
        sums = [np.add.reduceat(term, starts) for term in terms]
        return pa.StructArray.from_arrays(sums, ["roc", "pr"])

    return compute_areas("pos_steps", "neg_steps", "pos_before", "neg_before")


def _cut(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split each group in each sorted batch into segments: first step, middle steps and last step.

    Only the first and last steps can share a score with another batch.
    """
    for batch in filter(len, batches):
        row_indices, is_group_start = _group_row_indices(batch, keys)
        scores = batch["score"].to_numpy(zero_copy_only=False)[row_indices]
        # Spark treats NaN as greater than any other value and equal to itself.
        is_new_score = (scores[1:] != scores[:-1]) & (scores[1:] <= np.inf)
        step_starts = np.flatnonzero(is_group_start | np.append(True, is_new_score))
        is_first_step = is_group_start[step_starts]
        segment_starts = np.flatnonzero(
            is_first_step | np.roll(is_first_step, 1) | np.roll(is_first_step, -1)
        )
        class_flags = [
            batch[name].to_numpy(zero_copy_only=False)[row_indices]
            for name in _COUNT_COLUMNS
        ]
        step_counts = [
            np.add.reduceat(flags, step_starts, dtype=np.int32) for flags in class_flags
        ]
        segment_keys = batch.select([*by, "score"]).take(
            row_indices[step_starts[segment_starts]]
        )
        totals = [
            np.add.reduceat(counts, segment_starts, dtype=np.int64)
            for counts in step_counts
        ]
        step_arrays = [
            pa.ListArray.from_arrays(
                np.append(segment_starts, len(step_starts)), counts
            )
            for counts in step_counts
        ]
        names = [*by, "score", *_COUNT_COLUMNS, "pos_steps", "neg_steps"]
        yield pa.record_batch([*segment_keys.columns, *totals, *step_arrays], names)


def _group_row_indices(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by key in stable order, and a mask of each group's first row."""
    indices = np.arange(len(batch))
    if not keys:
        return indices, indices == 0
    indexed_table = pa.table(batch).append_column("_row", [indices])
    groups = indexed_table.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    index_lists = groups["_row_list"].combine_chunks()
    return (
        index_lists.flatten().to_numpy(),
        np.diff(index_lists.value_parent_indices(), prepend=-1) != 0,
    )
