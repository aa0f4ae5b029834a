"""An array-backed frequent-pattern tree (FP-tree), in which rows share nodes for common prefixes."""

from collections.abc import Iterator

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class PatternTree:
    """A prefix tree over rows of integer items, where each row has a multiplicity.

    Row ``i`` consists of the next ``lengths[i]`` entries of ``items``. A row shares a prefix only
    with the previous row, so sorted rows give the smallest tree. A node's id is the index of the
    item that created it, and its weight is the total multiplicity of the rows that pass through it.
    """

    def __init__(
        self, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ):
        row_ids = lengths_to_segment_ids(lengths)
        depths = concat_ranges(0, lengths)
        prev_lengths = np.concatenate([[0], lengths[:-1]])[row_ids]
        is_mismatch = (depths >= prev_lengths) | (
            items != items[np.arange(len(items)) - prev_lengths]
        )
        mismatch_counts = lengths_to_offsets(is_mismatch)
        is_new_node = (
            mismatch_counts[1:] > mismatch_counts[lengths_to_offsets(lengths)[row_ids]]
        )

        # In level order, each item either creates a node or reuses the most recently created one.
        level_order = np.argsort(depths, kind="stable")
        node_starts = np.flatnonzero(is_new_node[level_order])
        self.nodes = level_order[node_starts]
        self.weights = np.add.reduceat(
            multiplicities[row_ids[level_order]], node_starts
        )
        self._depths = depths[self.nodes]

    def ancestry(self, batch_size: int = 1 << 17) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield every (node, ancestor, node weight) triple, in batches of about ``batch_size``."""
        batch_ids = lengths_to_offsets(self._depths)[:-1] // batch_size
        for indices in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            nodes = self.nodes[indices]
            depths = self._depths[indices]
            ancestors = concat_ranges(nodes - depths, depths)
            yield np.repeat(nodes, depths), ancestors, np.repeat(
                self.weights[indices], depths
            )
