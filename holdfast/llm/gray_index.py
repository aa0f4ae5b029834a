"""A hierarchical index for Hamming search over 64-bit patterns sorted in Gray code order.

Adjacent patterns in Gray order differ in few of their leading bits. Each node stores the bits that
all its leaves share and that no ancestor already stores. A search accumulates the Hamming distance
as it descends and prunes a subtree as soon as the distance exceeds the radius.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned

_FANOUT = 4
_QUERY_BATCH_SIZE = 256


def gray_rank(bits: Column) -> Column:
    """Return a bit pattern's rank in the reflected Gray code, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(1 << 63)))


class GrayIndex:
    """An index of unsigned ``patterns``. ``masks`` mark the known bits of each (default: all)."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._levels = []
        while not self._levels or len(patterns) > 1:
            padding = (0, -len(patterns) % _FANOUT)
            patterns = np.pad(patterns, padding, "edge").reshape(-1, _FANOUT)
            masks = np.pad(masks, padding, "edge").reshape(-1, _FANOUT)
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            # The root is never tested, so its children keep all their bits.
            child_masks = masks & ~shared_masks[:, None] if len(patterns) > 1 else masks
            self._levels.insert(0, (child_masks, patterns))
            masks, patterns = shared_masks, patterns[:, 0]

    def search(
        self, queries: np.ndarray, radius: int, leaf_limit: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of query-leaf pairs that differ in at most ``radius`` known bits.

        A query only matches leaves with an index below its ``leaf_limit``, which must not exceed
        the number of leaves. This lets a self-join emit each pair once.
        """
        leaf_limit = np.broadcast_to(leaf_limit, queries.shape)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            node_idx = np.zeros_like(query_idx)
            distance = np.zeros(len(query_idx), np.uint8)
            for depth, (masks, patterns) in enumerate(self._levels, 1):
                diff_bits = (queries[query_idx, None] ^ patterns[node_idx]) & masks[
                    node_idx
                ]
                child_distances = (
                    distance[:, None] + np.bitwise_count(diff_bits)
                ).ravel()
                in_radius = np.flatnonzero(child_distances <= radius)
                parent, child = np.divmod(in_radius, _FANOUT)
                query_idx = query_idx[parent]
                node_idx = node_idx[parent] * _FANOUT + child
                in_bounds = (
                    node_idx * _FANOUT ** (len(self._levels) - depth)
                    < leaf_limit[query_idx]
                )
                query_idx = query_idx[in_bounds]
                node_idx = node_idx[in_bounds]
                distance = child_distances[in_radius[in_bounds]]
            yield query_idx, node_idx
