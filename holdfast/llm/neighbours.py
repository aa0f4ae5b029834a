"""Word bigram counts of a corpus, partitioned into bounded-size groups that are not reshuffled.

Each table row holds the successor and predecessor counts of all words in one group. Groups
exchange the classes of neighbouring words, each sending a bounded number of packets.

A hot word has too many neighbours for one group, so it is replicated to all groups. Each of its
bigrams is stored in the other word's group, or in one chosen by hash if both words are hot, and
its counts are summed across groups.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    desc,
    least,
    lit,
    pmod,
    row_number,
    sha2,
    split,
    when,
    xxhash64,
)

from holdfast.llm.arrays import pack, is_run_start, splitmix64, unpack
from holdfast.llm.frames import num_partitions_for, get_shuffle_partitions
from holdfast.llm.packets import FEW, PACKETS, RISING, SMALL, STRINGS, PacketShuffle
from holdfast.runtime import materialize

BOUNDARY = 0

_PAIRS_PER_GROUP = 1 << 20
_HOT_SHARE_OF_GROUP = 0.25
_MAX_HOT_WORDS = 1 << 14
_CELLS_PER_MERGE = 1 << 20
_GROUPS = "bucket long, lengths binary, slots binary, counts binary, loops binary, routes binary"


class WordIdLayout(NamedTuple):
    """Word id ``member * n_groups + group`` belongs to ``group``. All ids are below ``n_ids``.

    The first ``n_hot`` members are replicated in every group: ``BOUNDARY``, then the hot words.
    Their canonical ids are those in group 0.
    """

    n_groups: int
    n_hot: int
    n_ids: int

    @property
    def pair_post(self) -> PacketShuffle:
        """The shuffle that routes bigram matrix cells and their counts to the groups."""
        return PacketShuffle(self.n_groups, (RISING, SMALL))

    @property
    def class_post(self) -> PacketShuffle:
        """The shuffle for messages between groups: one record of sender and serialized classes."""
        return PacketShuffle(self.n_groups, (FEW, STRINGS))


class WordGroup(NamedTuple):
    """One group's sparse bigram matrix and class assignments during a pass.

    Matrix row ``2m`` holds member m's successors, and row ``2m + 1`` its predecessors.

    Attributes:
        ids: The word id of each member.
        classes: The class of each member.
        loops: The self-loop count of each member (how often it follows itself).
        lengths: The number of cells in each matrix row.
        counts: The bigram count of each cell.
        around: The class of each cell's neighbour.
    """

    ids: np.ndarray
    classes: np.ndarray
    loops: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    around: np.ndarray


def assign_word_ids(counts: DataFrame) -> tuple[DataFrame, WordIdLayout]:
    """Add a partitioning-independent ``id`` to a materialized table of ``word`` and ``count``.

    A word is hot if its bigrams could fill a large share of a group. If there are too many hot
    words to aggregate at once, the least frequent each stay in a single group, which does not
    affect their counts.
    """
    # A word's distinct successors are bounded by both its frequency and the vocabulary size.
    max_pairs = least("count", lit(counts.count() + 1))
    is_hot = max_pairs > _HOT_SHARE_OF_GROUP * _PAIRS_PER_GROUP
    sort_cols = desc("count"), asc("word")
    n_groups = num_partitions_for(
        counts.agg(F.sum(max_pairs)).first()[0] or 0, _PAIRS_PER_GROUP
    )
    hot_words_df = counts.filter(is_hot).orderBy(*sort_cols).limit(_MAX_HOT_WORDS)
    digests = [digest for (digest,) in hot_words_df.select(sha2("word", 256)).collect()]

    digest_array = split(lit(" ".join(digests)), " ")
    hot_rank = when(is_hot, array_position(digest_array, sha2("word", 256))).otherwise(
        0
    )
    group = pmod(xxhash64("word"), lit(n_groups))
    member = row_number().over(
        Window.partitionBy(group).orderBy(hot_rank > 0, *sort_cols)
    )
    regular_id = (member.cast("long") + len(digests)) * n_groups + group
    word_id = when(hot_rank > 0, hot_rank * n_groups).otherwise(regular_id)
    words_df = materialize(counts.withColumn("id", word_id), "word-ids")
    n_members = (words_df.agg(F.max("id")).first()[0] or BOUNDARY) // n_groups + 1
    return words_df, WordIdLayout(n_groups, 1 + len(digests), n_members * n_groups)


def pack_pairs(path: np.ndarray, layout: WordIdLayout) -> pa.Table:
    """Count the bigrams in a cyclic sequence of word ids, as ``PACKETS`` for both words' groups."""
    n_groups, n_hot, n_ids = layout
    ids, codes = _dense_ranks(path)
    members = ids // n_groups
    groups = (ids % n_groups).astype(np.int32)
    is_hot = members < n_hot

    def pack_direction(direction: int, neighbour_codes: np.ndarray) -> pa.RecordBatch:
        pairs, counts = np.unique(
            codes.astype(np.int64) << 32 | neighbour_codes, return_counts=True
        )
        word = (pairs >> 32).astype(np.uint32)
        neighbour = pairs.astype(np.uint32)
        target_groups = groups[np.where(is_hot[word], neighbour, word)]
        both_hot = np.flatnonzero(is_hot[word] & is_hot[neighbour])
        target_groups[both_hot] = (
            splitmix64(ids[word[both_hot]] + ids[neighbour[both_hot]]) % n_groups
        )
        cells = ((2 * members + direction) * n_ids)[word]
        cells += ids[neighbour]
        cells += target_groups * is_hot[neighbour]
        return layout.pair_post.send(target_groups, cells, counts)

    return pa.Table.from_batches(
        [pack_direction(0, np.roll(codes, -1)), pack_direction(1, np.roll(codes, 1))]
    )


class NeighbourTable:
    """Aggregated ``pack_pairs`` output. Within a ``with`` block, no pass shuffles the table.

    Executors cache the table and recompute lost partitions from a materialized copy. Word classes
    are stored separately in ``messages``: materialized packets that give each group the classes of
    its members and their neighbours. A tighter bound on ``n_classes`` makes the messages smaller.
    """

    def __init__(
        self, packets: DataFrame, layout: WordIdLayout, n_classes: int = 1 << 31
    ) -> None:
        def aggregate_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _pack_group_row(*_aggregate_cells(batches, layout.pair_post), layout)

        grouped = layout.pair_post.deliver(packets).groupBy("bucket")
        groups_df = materialize(
            grouped.applyInArrow(aggregate_group, _GROUPS), "neighbours"
        )
        n_partitions = min(layout.n_groups, get_shuffle_partitions(groups_df))
        self._rows = groups_df.repartition(n_partitions, "bucket")
        self._class_type = np.min_scalar_type(n_classes)
        self.numbering = layout

    def __enter__(self) -> Self:
        # Spark only uses a cached table's partitioning once the cache is populated.
        self._rows.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def assign(self, class_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Assign classes to each group's members by word id and return the resulting messages."""
        layout = self.numbering
        class_dtype = self._class_type

        def assign_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                ids = _member_ids(row["bucket"], len(unpack(row["loops"])), layout)
                yield _build_messages(row, class_fn(ids).astype(class_dtype), layout)

        groups_df = self._rows.select("bucket", "loops", "routes")
        return self._deliver(groups_df.mapInArrow(assign_classes, PACKETS))

    def reassign(
        self, messages: DataFrame, class_fn: Callable[[WordGroup], np.ndarray]
    ) -> DataFrame:
        """Recompute the classes of each group's members and return the updated messages."""
        layout = self.numbering
        class_dtype = self._class_type

        def update_classes(rows: pa.Table, inbox: pa.Table) -> pa.Table:
            (row,) = rows.to_pylist()
            classes = class_fn(_unpack_group(row, inbox, layout, class_dtype))
            return pa.table(_build_messages(row, classes.astype(class_dtype), layout))

        cogrouped = self._rows.groupBy("bucket").cogroup(messages.groupBy("bucket"))
        return self._deliver(cogrouped.applyInArrow(update_classes, PACKETS))

    def total(
        self,
        messages: DataFrame,
        count_fn: Callable[[WordGroup], np.ndarray],
        size: int,
    ) -> np.ndarray:
        """Sum the count vectors of length ``size`` that ``count_fn`` returns for each group."""
        layout = self.numbering
        class_dtype = self._class_type

        def count_group(rows: pa.Table, inbox: pa.Table) -> pa.Table:
            counts = count_fn(
                _unpack_group(*rows.to_pylist(), inbox, layout, class_dtype)
            )
            return pa.table(
                {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
            )

        cogrouped = (
            self._rows.drop("routes")
            .groupBy("bucket")
            .cogroup(messages.groupBy("bucket"))
        )
        sums_df = (
            cogrouped.applyInArrow(count_group, "place long, count long")
            .groupBy("place")
            .sum("count")
        )
        indices, counts = (column.to_numpy() for column in sums_df.toArrow().columns)
        totals = np.zeros(size, np.int64)
        totals[indices] = counts
        return totals

    def classes(self, messages: DataFrame) -> DataFrame:
        """Return the ``id`` and ``class`` of every word that is not hot."""
        layout = self.numbering
        class_dtype = self._class_type

        def extract_classes(inbox: pa.Table) -> pa.Table:
            group, (senders, classes) = inbox["bucket"][
                0
            ].as_py(), layout.class_post.open(inbox)
            member_classes = _concat_buffers(
                classes[senders == group], class_dtype
            ).astype(np.int32)
            ids = _member_ids(group, len(member_classes), layout)
            return pa.table({"id": ids, "class": member_classes}).slice(layout.n_hot)

        return messages.groupBy("bucket").applyInArrow(
            extract_classes, "id long, class int"
        )

    def _deliver(self, packets: DataFrame) -> DataFrame:
        return materialize(
            self.numbering.class_post.deliver(packets), "neighbour-classes"
        )


def _aggregate_cells(
    batches: Iterator[pa.RecordBatch], shuffle: PacketShuffle
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the packets' destination group, its sorted distinct cells and their total counts."""

    def merge(parts: list) -> list[np.ndarray]:
        cells, counts = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(cells, kind="stable")
        starts = np.flatnonzero(is_run_start(cells[order]))
        return [cells[order[starts]], np.add.reduceat(counts[order], starts)]

    parts, n_buffered = [], 0
    for packet in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        parts.append(shuffle.open(packet))
        n_buffered += len(parts[-1][0])
        if n_buffered > max(_CELLS_PER_MERGE, len(parts[0][0])):
            parts, n_buffered = [merge(parts)], 0
    return packet["bucket"][0].as_py(), *merge(parts)


def _pack_group_row(
    group: int, cells: np.ndarray, counts: np.ndarray, layout: WordIdLayout
) -> pa.RecordBatch:
    """Pack the arrays of a ``WordGroup``, plus two routing arrays, into one table row.

    ``slots`` holds, for each cell, the index of its neighbour's class in the group's incoming
    messages, ordered by sender. ``routes`` lists which members' classes to send to each group. A
    group sends itself the classes of all its members.
    """
    n_groups, n_hot, n_ids = layout
    max_members = n_ids // n_groups
    matrix_rows, neighbours = _divmod(cells, n_ids)
    members, directions = _divmod(matrix_rows, 2)
    n_members = max(members[-1] + 1, n_hot)
    is_loop = (neighbours == members * n_groups + group) & (directions == 0)
    # A bigram is stored under both its words, so sender and receiver independently derive the same
    # member list.
    neighbour_members, neighbour_groups = _divmod(neighbours, n_groups)
    all_members = np.arange(n_members)
    routes = np.sort(
        np.append(
            neighbour_groups * n_members + members, group * n_members + all_members
        )
    )
    incoming_keys = np.append(
        neighbour_groups * max_members + neighbour_members,
        group * max_members + all_members,
    )
    arrays = {
        "lengths": np.bincount(matrix_rows, minlength=2 * n_members),
        "slots": _dense_ranks(incoming_keys)[1][: len(cells)],
        "counts": counts,
        "loops": np.bincount(members[is_loop], counts[is_loop], n_members).astype(
            np.int64
        ),
        "routes": np.diff(routes[is_run_start(routes)], prepend=0),
    }
    return pa.record_batch(
        {"bucket": [group]} | {name: [pack(arrays[name])] for name in arrays}
    )


def _dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.astype(np.uint32)[encoded.indices.to_numpy()]


def _divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    # NumPy has a fast path for floor division by a scalar, which its ``divmod`` and ``%`` lack.
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _member_ids(group: int, n_members: int, layout: WordIdLayout) -> np.ndarray:
    return np.arange(n_members) * layout.n_groups + group


def _build_messages(
    row: dict, classes: np.ndarray, layout: WordIdLayout
) -> pa.RecordBatch:
    """Build packets that send each group the classes of its neighbours in this group."""
    receivers, members = _divmod(np.cumsum(unpack(row["routes"])), len(classes))
    starts = np.flatnonzero(is_run_start(receivers))
    outgoing = classes[members]
    payloads = [
        outgoing[a:b].tobytes() for a, b in pairwise([*starts.tolist(), len(outgoing)])
    ]
    senders = np.full(len(payloads), row["bucket"], np.int64)
    return layout.class_post.send(
        receivers[starts], senders, np.array(payloads, object)
    )


def _unpack_group(
    row: dict, inbox: pa.Table, layout: WordIdLayout, kind: np.dtype
) -> WordGroup:
    senders, classes = layout.class_post.open(inbox)
    member_classes = _concat_buffers(classes[senders == row["bucket"]], kind).astype(
        np.int64
    )
    neighbour_classes = _concat_buffers(classes[np.argsort(senders)], kind)[
        unpack(row["slots"])
    ]
    arrays = (unpack(row[name]) for name in ("loops", "lengths", "counts"))
    return WordGroup(
        _member_ids(row["bucket"], len(member_classes), layout),
        member_classes,
        *arrays,
        neighbour_classes,
    )


def _concat_buffers(buffers: np.ndarray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), kind)
