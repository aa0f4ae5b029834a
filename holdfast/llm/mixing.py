"""Mixes sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in id order and split into numbered blocks. Every output
shard samples its slot count per source from a multinomial. A source's n-th slot in the mix is
mapped to a block through a per-epoch pseudorandom permutation, so blocks are sampled without
replacement within an epoch. Slots are then joined to blocks on the source and block number.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from holdfast.llm.arrays import lengths_to_segment_ids, concat_ranges, splitmix64
from holdfast.llm.frames import document_key, map_texts, temp_column_name
from holdfast.llm.words import SPACE_PATTERN, WORD_PATTERN, Words
from holdfast.operators.joins import join_summary
from holdfast.operators.ordering import running_totals
from holdfast.runtime import checkpoint, create_small_df

Weights = Mapping[str | None, float]

_FEISTEL_ROUNDS = 4


class MixturePlan(NamedTuple):
    """The sampling plan for a mix. Holds metadata only, no text.

    ``documents`` has each row's ``key``, ``source_no``, ``size`` and ``start`` (its word offset in
    its source). ``pieces`` maps word ranges (``first_word``, ``n_words``) of those documents to a
    ``shard``, ``slot`` and ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its words ``taken``."""
        join_keys = ["key", "start"]
        taken_df = self.pieces.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        usage_df = self.documents.join(taken_df, join_keys, "left").fillna(0, ["taken"])
        return usage_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source`` and ``words``."""
        texts_df = docs.select(
            _row_key().alias("key"), "source", "text"
        ).dropDuplicates(["key"])
        piece_struct = struct("shard", "slot", "start", "first_word", "n_words")
        pieces_by_key = self.pieces.groupBy("key").agg(
            collect_list(piece_struct).alias("pieces")
        )
        pieces_df = (
            texts_df.join(pieces_by_key, "key")
            .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
            .select("source", "words", inline("pieces"))
            .withColumn("words", F.slice("words", col("first_word") + 1, "n_words"))
        )
        ordered_words = sort_array(collect_list(struct("start", "words")))["words"]
        return pieces_df.groupBy("shard", "slot", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, one per contiguous span sampled in an epoch.

        Fully sampled texts are unchanged, and excerpts preserve their original whitespace. The
        result has one partition per shard, sorted by the slot in which each row begins.
        """
        key_col, spans_col, span_col, words_col = (temp_column_name() for _ in range(4))
        spans_by_key = (
            self._stretches()
            .groupBy("key")
            .agg(collect_list("span"))
            .toDF(key_col, spans_col)
        )
        df = (
            docs.withColumn(key_col, _row_key())
            .dropDuplicates([key_col])
            .join(spans_by_key, key_col)
        )
        spaced_words = regexp_extract_all(
            "text", lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
        )
        has_partial_span = exists(spans_col, lambda span: ~span["whole"])
        df = df.withColumn(words_col, when(has_partial_span, spaced_words))
        excerpt = F.slice(
            words_col, col(span_col)["first_word"] + 1, col(span_col)["n_words"]
        )
        text = when(col(span_col)["whole"], col("text")).otherwise(
            array_join(excerpt, "")
        )
        df = df.withColumn(span_col, explode(spans_col)).withColumn("text", text)
        position = col(span_col)["place"]
        sharded_df = df.drop(key_col, spans_col, words_col).repartitionById(
            self.n_shards, position["shard"]
        )
        return sharded_df.sortWithinPartitions(
            position["slot"], position["start"]
        ).drop(span_col)

    def _stretches(self) -> DataFrame:
        group_cols = ["key", "start", "size", "epoch"]
        window = Window.partitionBy(*group_cols).orderBy("first_word")
        # Gaps and islands: the running count of skipped words is constant within a contiguous span.
        skipped = col("first_word") + col("n_words") - F.sum("n_words").over(window)
        position = struct(col("shard").cast("int").alias("shard"), "slot", "start")
        span = struct(
            F.min("first_word").alias("first_word"),
            F.sum("n_words").cast("int").alias("n_words"),
            (F.sum("n_words") == col("size")).alias("whole"),
            min_by(position, "first_word").alias("place"),
        )
        pieces_df = self.pieces.repartition("key").withColumn("skipped", skipped)
        return pieces_df.groupBy(*group_cols, "skipped").agg(span.alias("span"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> MixturePlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` may be a callable that receives the source names sorted by code point. Null is a
    separate source and sorts last. Sources without a weight are excluded. Each source is capped at
    ``max_epochs`` epochs, and any excess is redistributed to the others. A source's last slot is
    truncated to meet its target exactly. Texts without words have size 0 and are never sampled.
    Duplicate rows and rows with a null id are treated like any other. The result is deterministic
    for the same rows and seed. Texts may be of any length, and empty input gives an empty mix.
    """
    word_count = map_texts(lambda texts: pa.array(Words.of(texts).lengths), "long")
    sized_df = docs.select(_row_key().alias("key"), "source", word_count.alias("size"))
    distinct_df = sized_df.groupBy("key", "source", "size").agg(
        count("*").alias("copies")
    )
    distinct_df = checkpoint(
        distinct_df.withColumn("words", col("size") * col("copies"))
    )

    words_by_source = dict(distinct_df.groupBy("source").agg(F.sum("words")).collect())
    source_names = sorted(words_by_source, key=lambda name: (name is None, name))
    weights = weights(source_names) if callable(weights) else weights
    sizes = np.array([words_by_source[name] for name in source_names], np.int64)
    source_weights = np.array([weights.get(name, 0) for name in source_names], float)
    targets = allocate_budget(budget * sizes.sum(), source_weights, max_epochs * sizes)
    sources_df = create_small_df(
        docs.sparkSession,
        zip(
            source_names,
            range(len(source_names)),
            sizes.tolist(),
            targets.tolist(),
            strict=True,
        ),
        "source string, source_no long, source_size long, target double",
    )

    joined_df = join_summary(distinct_df, sources_df, ["source"])
    offsets_df = running_totals(joined_df, ["source_no"], ["key"], ["words"])
    copies_df = offsets_df.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    start = col("words_before") + col("copy") * col("size")
    documents = checkpoint(
        copies_df.select("key", "size", *sources_df.columns, start.alias("start"))
    )
    schedule = _BlockSchedule(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    slots = docs.sparkSession.range(schedule.n_shards).mapInArrow(
        lambda batches: schedule.slots(batches),
        "shard long, slot long, source_no long, epoch long, block long, filled long",
    )
    return MixturePlan(
        documents, _pieces(documents, slots, block_words), max(schedule.n_shards, 1)
    )


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess until all ``limits`` are met."""
    if (weights < 0).any():
        raise ValueError("Weights must not be negative")
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_limit = targets > limits
        if not exceeds_limit.any():
            break
        targets[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return targets


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through the pseudorandom permutation of ``range(size)`` for its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = values[pending] >> half_bits[pending]
        right = values[pending] & mask[pending]
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                right + splitmix64(keys[pending] + np.uint64(round_index))
            )
            left, right = right, left ^ (round_hash & mask[pending])
        values[pending] = left << half_bits[pending] | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class _BlockSchedule:
    """Assigns blocks to slots. Each shard computes its slots independently from the seed."""

    def __init__(
        self,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = sizes
        self._targets = targets
        self._seed = seed
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._n_blocks = -(-sizes // block_words)
        full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self._quotas = full_epochs * self._n_blocks - (-remainder // block_words)
        self.n_shards = int(-(-self._quotas.sum() // shard_blocks))

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard number in the ``id`` column."""
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, counts = self._counts(shard)
            source = lengths_to_segment_ids(counts)
            size = self._sizes[source]
            epoch, position = np.divmod(
                concat_ranges(offsets, counts), self._n_blocks[source]
            )
            # A source's trailing partial block is not permuted, so it comes last in every epoch.
            block = position.copy()
            n_full = size // self._block_words
            is_full = position < n_full
            keys = splitmix64(splitmix64(source << 32 | epoch) + np.uint64(self._seed))
            block[is_full] = permute(position[is_full], n_full[is_full], keys[is_full])
            remaining = (
                np.minimum(self._targets[source] - epoch * size, size)
                - position * self._block_words
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([self._seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": block,
                    "filled": np.minimum(remaining, self._block_words),
                }
            )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count before ``shard`` and within it.

        Bisects the shard range down to one shard. At each step, the lower half samples from a
        multinomial over the range's slots. Draws beyond a source's capacity are resampled, so the
        quotas are met exactly.
        """
        low, high = 0, self.n_shards
        offsets = np.zeros_like(self._quotas)
        counts = self._quotas
        while high - low > 1:
            middle = (low + high) // 2
            sampled = np.zeros_like(counts)
            rng = np.random.default_rng([self._seed, low, high])
            while n_missing := (middle - low) * self._shard_blocks - sampled.sum():
                capacity = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(n_missing, capacity / capacity.sum()), capacity
                )
            if shard < middle:
                high, counts = middle, sampled
            else:
                low = middle
                offsets = offsets + sampled
                counts = counts - sampled
        return offsets, counts


def _row_key() -> Column:
    return document_key("source", "text")


def _pieces(documents: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    block_ids = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    blocks_df = documents.filter(col("size") > 0).withColumn(
        "block", explode(block_ids)
    )
    piece_start = greatest(start, col("block") * block_words)
    piece_end = least(end, col("block") * block_words + col("filled"))
    # Force a sort-merge join: the optimizer estimates the size of the slots from the small range
    # of shard numbers that generates them, and would otherwise broadcast them.
    return (
        blocks_df.join(slots.hint("merge"), ["source_no", "block"])
        .filter(piece_start < piece_end)
        .select(
            *("shard", "slot", "epoch", "key", "start", "size"),
            (piece_start - start).cast("int").alias("first_word"),
            (piece_end - piece_start).cast("int").alias("n_words"),
        )
    )
