"""Exact counts of all frequent phrases, using dynamic itemset counting.

The corpus is hash-partitioned into shards, which are scanned cyclically. Words are counted from the
first step. Counting of a longer phrase starts at the step after both of its subphrases reach the
threshold, at any point in the cycle, and ends once every shard has been scanned. A single scan
therefore counts phrases of several lengths (Brin et al., "Dynamic Itemset Counting and Implication
Rules for Market Basket Data", 1997).

Candidates are never enumerated. Scans look up subphrases in a bounded-size hash table that records
the step at which each became frequent. A collision can only start counting a phrase early or
unnecessarily, so a high load factor adds work but never changes a count. Running counts stay in
Spark, keyed by phrase. They are shuffled as one list per hash bucket, because most phrases occur
only once.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    split,
)

from holdfast.llm.arrays import is_run_start, splitmix64
from holdfast.llm.terms import TokenizedTexts
from holdfast.llm.words import Words, rebatch_by_text_size
from holdfast.operators.joins import join_summary
from holdfast.runtime import checkpoint, materialize, new_scratch_path

PHRASE_BREAKS = b".,;:!?\n\x0b\x0c\r"

_NEVER = 255
_TEXT_BYTES_PER_SLOT = 8
_BITMAP_BITS = 1 << 15
_ENTRIES_AT_ONCE = 1 << 18
_INTEGERS = pa.list_(pa.int64())
_GROUP = ["lang", "last_step", "bucket"]
_LISTS = "lang string, last_step long, bucket long, phrases string, counts array<long>"
_TOTALS = f"{_LISTS}, frequent boolean, slots array<long>"


def count_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_shards: int = 2,
    max_slots: int = 1 << 24,
    bucket_bytes: int = 6 << 20,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times within a language.

    Returns ``lang``, ``phrase`` and ``count``. A phrase has up to ``max_words`` words, with A-Z
    lowercased, and never crosses any of the ``PHRASE_BREAKS``. Overlapping occurrences and
    duplicate rows are all counted. The empty phrase holds the total word count. A null ``text`` has
    no words, a null ``lang`` becomes ``und``, and empty input returns no rows.

    Results do not depend on ``n_shards``, ``max_slots`` (the maximum broadcast size in bytes) or
    ``bucket_bytes`` (the amount of text whose phrases are aggregated together).
    """
    if min(min_count, max_words, n_shards) < 1 or max_words * n_shards >= _NEVER:
        raise ValueError(
            f"Settings must be positive, and words times shards below {_NEVER}"
        )
    shards, n_bytes = _shard_texts(docs, n_shards, bucket_bytes)
    n_slots = min(n_bytes // _TEXT_BYTES_PER_SLOT + 1, max_slots)
    cycle = _Cycle(min_count, max_words, n_shards, n_slots)
    frequent_since = np.full(n_slots, _NEVER, np.uint8)

    running, finished, last_start = [], [], 0
    for step in range(max_words * n_shards):
        if step == last_start + n_shards:
            break
        frequent_since_bc = docs.sparkSession.sparkContext.broadcast(frequent_since)
        shard = shards.filter(col("shard") == step % n_shards)
        shard_counts = shard.mapInArrow(
            partial(cycle.scan, step=step, frequent_since=frequent_since_bc), _LISTS
        )
        totals = _totals(reduce(DataFrame.union, running, shard_counts), cycle, step)
        frequent_since_bc.destroy()
        running = [totals.filter(col("last_step") > step).select(shard_counts.columns)]
        finished.append(totals.filter(col("last_step") == step))
        if step < (max_words - 1) * n_shards and _mark_frequent_slots(
            totals, frequent_since, step + 1
        ):
            last_start = step + 1

    entries = arrays_zip(
        split("phrases", "\n").alias("phrase"), col("counts").alias("count")
    )
    counts = reduce(DataFrame.union, finished).select("lang", inline(entries))
    return materialize(counts, "phrases")


def _shard_texts(
    docs: DataFrame, n_shards: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Write the texts partitioned by ``shard``, with the ``n_buckets`` of their language.

    Returns the stored DataFrame and the total text size in bytes.
    """
    texts = docs.filter(isnotnull("text")).select(
        coalesce(col("lang").cast("string"), lit("und")).alias("lang"),
        col("text").cast("string"),
    )
    sizes = checkpoint(
        texts.groupBy("lang").agg(F.sum(octet_length("text")).alias("size"))
    )
    buckets = sizes.select(
        "lang", (floor(col("size") / bucket_bytes) + 1).alias("n_buckets")
    )
    shard = pmod(F.hash("text"), lit(n_shards))
    sharded = join_summary(texts, buckets, ["lang"]).withColumn("shard", shard)
    path = new_scratch_path(docs.sparkSession, "shards")
    writer = sharded.sortWithinPartitions("shard", "lang").write
    writer.parquet(path, partitionBy="shard", compression="zstd")
    stored = docs.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored, sizes.agg(F.sum("size")).first()[0] or 0


def _totals(lists: DataFrame, cycle: "_Cycle", step: int) -> DataFrame:
    """Aggregate the counts after a step, dropping phrases that end their cycle infrequent."""

    def aggregate_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return cycle.add_up(tuple(value.as_py() for value in group_key), batches)

    totals = lists.groupBy(_GROUP).applyInArrow(aggregate_group, _TOTALS)
    return materialize(
        totals.filter(col("frequent") | (col("last_step") > step)), "phrases"
    )


def _mark_frequent_slots(
    totals: DataFrame, frequent_since: np.ndarray, step: int
) -> bool:
    """Record ``step`` in newly frequent slots, in place, and return whether there were any.

    The slots are collected to the driver as bitmaps.
    """
    slot, has_new_slots = col("slot"), False
    bitmaps = (
        totals.select(explode("slots").alias("slot"))
        .groupBy(slot - slot % _BITMAP_BITS)
        .agg(bitmap_construct_agg(slot % _BITMAP_BITS))
    )
    for offset, bitmap in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        slots = offset + np.flatnonzero(bits)
        new_slots = slots[frequent_since[slots] == _NEVER]
        frequent_since[new_slots] = step
        has_new_slots |= len(new_slots) > 0
    return has_new_slots


class _Cycle(NamedTuple):
    """Settings and executor-side logic for the scan and aggregation at each step."""

    min_count: int
    max_words: int
    n_shards: int
    n_slots: int

    def scan(
        self, batches: Iterator[pa.RecordBatch], step: int, frequent_since: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Count the phrases whose counting cycle is active at this step."""
        for batch in rebatch_by_text_size(
            itertools.chain.from_iterable(map(_split_by_lang, batches))
        ):
            lang = batch["lang"][0].as_py()
            n_buckets = batch["n_buckets"][0].as_py()
            tokenized = TokenizedTexts.of(batch["text"], PHRASE_BREAKS + b" \t")
            words = tokenized.words
            continues_phrase = tokenized.follows(PHRASE_BREAKS)
            if step < self.n_shards:
                word_total = pa.array([""]), np.array([len(continues_phrase)])
                yield _to_group_batch((lang, self.n_shards - 1, 0), *word_total)

            hashes = words.vocabulary_hashes()[words.codes]
            starts = np.arange(len(continues_phrase))
            first_step = np.zeros(len(continues_phrase), np.uint8)
            keys = _initial_keys(lang, len(starts))
            for n_words in range(1, self.max_words + 1):
                keys = splitmix64(keys ^ hashes[starts + n_words - 1])
                last_step = first_step + (self.n_shards - 1)
                if len(active := np.flatnonzero(last_step >= step)):
                    bucket = (keys[active] % n_buckets).astype(np.int64)
                    yield _count_phrases_by_group(
                        lang,
                        last_step[active],
                        bucket,
                        _build_phrases(words, starts[active], n_words),
                    )
                if n_words < self.max_words:
                    frequent_step = frequent_since.value[self._slots(keys)].max(axis=0)
                    frequent_step = np.maximum(frequent_step, first_step)
                    pair_step = np.maximum(frequent_step[:-1], frequent_step[1:])
                    extendable = np.flatnonzero(
                        (pair_step <= step)
                        & (np.diff(starts) == 1)
                        & continues_phrase[starts[1:]]
                    )
                    starts = starts[extendable]
                    keys = keys[extendable]
                    first_step = pair_step[extendable]

    def add_up(
        self, group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a group's partial counts into a row of frequent phrases, then a row of the rest."""
        phrases, counts = [], []
        for batch in batches:
            phrases.append(pc.split_pattern(batch["phrases"], "\n").flatten())
            counts.append(batch["counts"].flatten().to_numpy())
            if sum(map(len, counts[1:])) > max(len(counts[0]), _ENTRIES_AT_ONCE):
                phrases, counts = (
                    [merged] for merged in _sum_phrase_counts(phrases, counts)
                )
        phrases, counts = _sum_phrase_counts(phrases, counts)
        for is_frequent in True, False:
            mask = (counts >= self.min_count) == is_frequent
            if mask.any():
                selected = phrases.filter(mask)
                slots = (
                    self._subphrase_slots(group_key[0], selected) if is_frequent else []
                )
                row = _to_group_batch(group_key, selected, counts[mask]).append_column(
                    "frequent", [is_frequent]
                )
                yield row.append_column("slots", pa.array([slots], _INTEGERS))

    def _subphrase_slots(self, lang: str, phrases: pa.Array) -> np.ndarray:
        """Return the hash slots of the phrases short enough to be part of a longer phrase."""
        words = Words.of(phrases)
        hashes = words.vocabulary_hashes()[words.codes]
        keys = _initial_keys(lang, len(phrases))
        for position in range(self.max_words - 1):
            has_word = words.lengths > position
            keys[has_word] = splitmix64(
                keys[has_word] ^ hashes[words.offsets[:-1][has_word] + position]
            )
        return (
            self._slots(keys[words.lengths < self.max_words]).ravel().astype(np.int64)
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return two hash slots per key, from its high and low 32 bits."""
        return np.stack([keys >> 32, keys]).astype(np.uint32) % np.uint32(self.n_slots)


def _split_by_lang(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    codes = batch["lang"].dictionary_encode().indices.to_numpy()
    offsets = [*np.flatnonzero(is_run_start(codes)).tolist(), len(batch)]
    return (batch[start:end] for start, end in itertools.pairwise(offsets))


def _initial_keys(lang: str, n: int) -> np.ndarray:
    """Seed ``n`` phrase keys with the language hash. Word hashes are then mixed in one by one."""
    return np.full(n, xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)


def _build_phrases(
    words: Words, starts: np.ndarray, n_words: int
) -> pa.DictionaryArray:
    if n_words == 1:
        return pa.DictionaryArray.from_arrays(words.codes[starts], words.vocabulary)
    parts = [
        words.vocabulary.take(words.codes[starts + position])
        for position in range(n_words)
    ]
    return pc.binary_join_element_wise(*parts, " ").dictionary_encode()


def _count_phrases_by_group(
    lang: str,
    last_step: np.ndarray,
    bucket: np.ndarray,
    occurrences: pa.DictionaryArray,
) -> pa.RecordBatch:
    """Count the occurrences of each distinct phrase, returning one row per group."""
    codes = occurrences.indices.to_numpy()
    group_keys = np.empty(len(occurrences.dictionary), np.int64)
    group_keys[codes] = bucket << 8 | last_step
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(is_run_start(group_keys[order]))
    offsets = np.append(group_starts, len(order))
    group_keys = group_keys[order[group_starts]]
    phrases = pa.ListArray.from_arrays(offsets, occurrences.dictionary.take(order))
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(group_keys)),
            "last_step": group_keys & 0xFF,
            "bucket": group_keys >> 8,
            "phrases": pc.binary_join(phrases, "\n"),
            "counts": pa.ListArray.from_arrays(offsets, np.bincount(codes)[order]),
        }
    )


def _to_group_batch(
    group_key: tuple, phrases: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = [0, len(phrases)]
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n")
    columns = [
        *([value] for value in group_key),
        joined,
        pa.ListArray.from_arrays(offsets, counts),
    ]
    return pa.record_batch(columns, [*_GROUP, "phrases", "counts"])


def _sum_phrase_counts(
    phrases: list[pa.Array], counts: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays(phrases).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals
