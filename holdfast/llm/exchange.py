"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each pass removes a word from its class and reassigns it to the class with the largest likelihood
gain. Updates run in parallel and do not see each other, so a random half of the words is updated in
one pass and the other half in the next, and the best clustering seen is returned. Each word is
reassigned in the task that holds its group. The few hot words follow the same rule after their
counts have been aggregated across groups.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
    splitmix64,
)
from holdfast.llm.neighbours import BOUNDARY, WordGroup, NeighbourTable
from holdfast.runtime import create_small_df

_WORDS_PER_STEP = 1024


class Clustering(NamedTuple):
    """Word-to-class assignments and the matrix of class-to-class transition counts."""

    classes: DataFrame
    transitions: np.ndarray

    def likelihood(self) -> float:
        """Return the corpus log-likelihood, up to a constant independent of the classes."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


class _ExchangeState(NamedTuple):
    """State after a pass: the messages, and the ``hot`` words with neighbour counts per class."""

    clustering: Clustering
    hot: WordGroup

    def fit(self) -> float:
        """Return the log-likelihood per token."""
        return self.clustering.likelihood() / max(self.clustering.transitions.sum(), 1)


def cluster_words(
    table: NeighbourTable,
    n_classes: int,
    n_passes: int,
    tolerance: float,
    seed: int = 42,
) -> Clustering:
    """Assign a ``class`` to every word ``id``. Class 0 is reserved for ``BOUNDARY``.

    Runs up to ``n_passes`` passes, stopping early once a full sweep (two passes) changes the
    log-likelihood per token by less than ``tolerance``. Ties go to the earliest pass.
    """
    if n_classes < 2:
        raise ValueError("Clustering takes at least two classes")
    n_groups, n_hot, _ = table.numbering
    hot_ids = np.arange(n_hot) * n_groups

    def assign_round_robin(ids: np.ndarray) -> np.ndarray:
        positions = np.append(np.arange(n_hot), ids[n_hot:])
        return np.where(
            positions == BOUNDARY, BOUNDARY, 1 + (positions - 1) % (n_classes - 1)
        )

    rng = np.random.default_rng(seed)
    best = current = _count_class_neighbours(
        table, table.assign(assign_round_robin), assign_round_robin(hot_ids), n_classes
    )
    scores = [current.fit()]
    for pass_idx in range(n_passes):
        if pass_idx % 2 == 0:
            if pass_idx and np.ptp(scores[-3:]) < tolerance:
                break
            draw = int(rng.integers(1 << 62))
        current = _exchange(table, current, draw, half=pass_idx % 2)
        best = max(best, current, key=_ExchangeState.fit)
        scores.append(current.fit())

    messages, transitions = best.clustering
    hot_rows = zip(hot_ids.tolist(), best.hot.classes.tolist(), strict=True)
    hot_classes_df = create_small_df(
        messages.sparkSession, hot_rows, "id long, class int"
    )
    return Clustering(table.classes(messages).union(hot_classes_df), transitions)


def best_classes(
    transitions: np.ndarray,
    classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each word, holding the others fixed.

    ``classes`` holds the current assignments and ``loops`` the self-transition counts.
    ``successors`` and ``predecessors`` count each word's other neighbours by class. Ties go to the
    lowest class.
    """
    gains = _row_gains(transitions, classes, successors, predecessors, loops)
    gains += _row_gains(transitions.T, classes, predecessors, successors, loops)
    # Correct the diagonal cell, which grows by the sum of all three counts, not by each separately.
    word, target = np.nonzero(
        (successors > 0) & (predecessors > 0) | (loops > 0)[:, None]
    )
    n_out = successors[word, target]
    n_in = predecessors[word, target]
    n_total = n_out + n_in + loops[word]
    diagonal = transitions[target, target] - n_total * (target == classes[word])
    gains[word, target] += (
        _x_log_x_delta(diagonal, n_total)
        - _x_log_x_delta(diagonal, n_out)
        - _x_log_x_delta(diagonal, n_in)
    )
    class_sizes = transitions.sum(axis=1)
    counts = successors.sum(axis=1) + loops
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    size_deltas = _x_log_x_delta(class_sizes, unique_counts[:, None])[inverse]
    size_deltas[np.arange(len(classes)), classes] = _x_log_x_delta(
        class_sizes[classes] - counts, counts
    )
    return 1 + np.argmax((gains - 2 * size_deltas)[:, 1:], axis=1)


def _row_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding each word's successor counts to each class's row.

    Each word is first removed from its current class in ``classes``.
    """
    n_classes = len(transitions)
    word, column = np.nonzero(successors)
    count = successors[word, column]
    # Most counts are small and repeat across words, so compute each distinct term only once.
    unique_keys, inverse = np.unique(count * n_classes + column, return_inverse=True)
    terms = _x_log_x_delta(
        transitions.T[unique_keys % n_classes], unique_keys[:, None] // n_classes
    )[inverse]
    # Removing a word only affects the row and column of its current class.
    same_class = column == classes[word]
    remaining = transitions.T[column[same_class]] - predecessors[word[same_class]]
    terms[same_class] = _x_log_x_delta(remaining, count[same_class, None])
    remaining = (
        transitions[classes[word], column]
        - count
        - same_class * (predecessors[word, column] + loops[word])
    )
    terms[np.arange(len(word)), classes[word]] = _x_log_x_delta(remaining, count)
    gains = np.zeros(successors.shape)
    starts = np.flatnonzero(is_run_start(word))
    gains[word[starts]] = np.add.reduceat(terms, starts)
    return gains


def _count_class_neighbours(
    table: NeighbourTable, messages: DataFrame, hot_classes: np.ndarray, n_classes: int
) -> _ExchangeState:
    """Count neighbours by class: per word for hot words, and per class for all other words."""
    n_groups, n_hot, _ = table.numbering
    n_cells = (n_hot + n_classes) * 2 * n_classes

    def count_neighbours(group: WordGroup) -> np.ndarray:
        row_ids = np.append(np.arange(n_hot), n_hot + group.classes[n_hot:])
        offsets = (2 * row_ids[:, None] + np.arange(2)).ravel() * n_classes
        sums = np.bincount(
            np.repeat(offsets, group.lengths) + group.around, group.counts, n_cells
        )
        return np.append(sums.astype(np.int64), group.loops[:n_hot])

    sums, loops = np.split(
        table.total(messages, count_neighbours, n_cells + n_hot), [n_cells]
    )
    hot_counts, class_counts = np.split(sums.reshape(-1, 2, n_classes), [n_hot])
    transitions = class_counts[:, 0].astype(float)
    np.add.at(transitions, hot_classes, hot_counts[:, 0])
    hot_group = WordGroup(
        ids=np.arange(n_hot) * n_groups,
        classes=hot_classes,
        loops=loops,
        lengths=np.full(2 * n_hot, n_classes),
        counts=hot_counts.ravel(),
        around=np.tile(np.arange(n_classes), 2 * n_hot),
    )
    return _ExchangeState(Clustering(messages, transitions), hot_group)


def _exchange(
    table: NeighbourTable, current: _ExchangeState, draw: int, half: int
) -> _ExchangeState:
    messages, transitions = current.clustering
    reassign = partial(_reassign_classes, transitions=transitions, draw=draw, half=half)
    hot_classes = reassign(current.hot, np.array([BOUNDARY]))
    new_messages = table.reassign(messages, lambda group: reassign(group, hot_classes))
    return _count_class_neighbours(table, new_messages, hot_classes, len(transitions))


def _reassign_classes(
    group: WordGroup, settled: np.ndarray, transitions: np.ndarray, draw: int, half: int
) -> np.ndarray:
    """Return the updated classes of the words in ``group``.

    The leading words take their classes from ``settled``. The rest are split in two by a hash
    seeded with ``draw``, and only the selected ``half`` is reassigned.
    """
    n_classes = len(transitions)
    old_classes = group.classes
    loops = group.loops
    is_selected = splitmix64(group.ids + draw) % 2 == half
    offsets = lengths_to_offsets(group.lengths)
    new_classes = np.append(settled, old_classes[len(settled) :])
    for start in range(len(settled), len(old_classes), _WORDS_PER_STEP):
        end = min(start + _WORDS_PER_STEP, len(old_classes))
        span = slice(offsets[2 * start], offsets[2 * end])
        cells = (
            lengths_to_segment_ids(group.lengths[2 * start : 2 * end]) * n_classes
            + group.around[span]
        )
        sums = np.bincount(cells, group.counts[span], (end - start) * 2 * n_classes)
        words = start + np.flatnonzero(is_selected[start:end])
        sums = sums.reshape(-1, 2, n_classes)[words - start].astype(np.int64)
        sums[np.arange(len(words)), :, old_classes[words]] -= loops[words, None]
        successors, predecessors = sums[:, 0], sums[:, 1]
        new_classes[words] = best_classes(
            transitions, old_classes[words], successors, predecessors, loops[words]
        )
    return new_classes


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
