"""Connected components by iterative local contraction.

Edges are hash-partitioned evenly into buckets of bounded size, regardless of node degree. Each
bucket computes its local components, each node is relabelled with its highest-priority leader
across all buckets, and only the edges between leaders carry over. Priorities are rehashed on every
iteration, so even a long chain shrinks by a constant factor each time.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from holdfast.llm.arrays import splitmix64
from holdfast.llm.frames import look_up, num_partitions_for
from holdfast.runtime import checkpoint


def connected_components(
    edges: DataFrame, edges_per_bucket: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to a ``component``, a member's id."""
    edges = checkpoint(edges.select("left", "right"))
    labels = None
    for iteration in itertools.count():
        n_buckets = num_partitions_for(edges.count(), edges_per_bucket)
        leaders = checkpoint(_leaders(edges, n_buckets, iteration))
        labels = (
            leaders
            if labels is None
            else _relabel_nodes(labels, "component", "node", leaders)
        )
        if n_buckets == 1:
            return labels
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "left", "right", leaders), "right", "left", leaders
        )
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = checkpoint(
            relabelled.filter(col("left") != col("right")).select(*endpoints).distinct()
        )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the edges. ``roots`` maps each node to its component's smallest so far."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _leaders(edges: DataFrame, n_buckets: int, iteration: int) -> DataFrame:
    def find_local_leaders(bucket: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [bucket["left"].to_numpy(), bucket["right"].to_numpy()]
        )
        priorities, first_idx, local_ids = np.unique(
            splitmix64(splitmix64(endpoints) + np.uint64(iteration)).view(np.int64),
            True,
            True,
        )
        roots = merge_roots(np.arange(len(first_idx)), *np.split(local_ids, 2))
        nodes = endpoints[first_idx]
        return pa.table(
            {"node": nodes, "leader": nodes[roots], "priority": priorities[roots]}
        )

    bucketed = edges.withColumn("cell", pmod(xxhash64("left", "right"), lit(n_buckets)))
    candidates = bucketed.groupBy("cell").applyInArrow(
        find_local_leaders, "node long, leader long, priority long"
    )
    return candidates.groupBy("node").agg(
        min_by("leader", "priority").alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, other_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = look_up(
        df, leaders.toDF(node_col, "leader"), [node_col], spread_by=other_col
    )
    return checkpoint(
        joined.select(other_col, coalesce("leader", node_col).alias(node_col))
    )
