"""Candidate generation for substring deduplication: pair each chunk with earlier chunks to compare.

Chunk ``c`` of a document contains the windows that start at words ``128 c`` to ``128 c + 127``.
Two hashing passes prune the search without false negatives. The first keeps only each window's
minimizer (its shorter n-gram with the smallest hash). Equal windows share a minimizer, so this
rules out most chunks cheaply. The second pass hashes every window of the remaining chunks.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    inline,
    shiftright,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import (
    duplicate_indices,
    is_run_start,
    splitmix64,
    window_hashes,
)
from holdfast.llm.frames import num_partitions_for
from holdfast.llm.packets import PACKETS, PacketShuffle, delta_codec
from holdfast.llm.words import Words, rebatch_by_text_size, split_words

CHUNK_WINDOWS = 128

_TEXT_BYTES_PER_BUCKET = 8 << 20
_FOLLOWERS_PER_SOURCE = 256

# Parallel arrays holding each occurrence's hash, document id and position in the document.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_candidate_chunk_pairs(
    corpus: DataFrame, window: int, n_bytes: int
) -> DataFrame:
    """Pair chunks (``doc_id``, ``chunk``) with candidate sources (``source_id``, ``source_chunk``).

    Every repeated window has an earlier occurrence in one of its chunk's sources. ``corpus`` must
    be partitioned by id, and ``n_bytes`` is the total size of its text.
    """
    max_offset = window * 2 // 5

    def compute_minimizers(batch: pa.RecordBatch) -> Occurrences:
        words = Words.of(batch["text"])
        ngram_hashes = window_hashes(
            words.vocabulary_hashes()[words.codes], window - max_offset
        )
        starts = words.window_starts(window)
        min_hashes = np.zeros(len(ngram_hashes) + max_offset, np.uint64)
        min_hashes[starts + max_offset] = _sliding_reduce(
            np.minimum, ngram_hashes, max_offset + 1
        )[starts]
        minimizer_idx = np.flatnonzero(
            _sliding_reduce(np.maximum, min_hashes, max_offset + 1) == ngram_hashes
        )
        row_idx = words.owners()[minimizer_idx]
        word_pos = minimizer_idx - words.offsets[row_idx]
        # The windows containing an n-gram fall in one chunk or two adjacent ones, so the sum of
        # the first and last chunk indices encodes both.
        positions = (
            np.maximum(word_pos - max_offset, 0) // CHUNK_WINDOWS
            + word_pos // CHUNK_WINDOWS
        )
        return (
            splitmix64(ngram_hashes[minimizer_idx]),
            batch["doc_id"].to_numpy()[row_idx],
            positions,
        )

    def hash_windows(batch: pa.RecordBatch) -> Occurrences:
        words = Words.of(batch["text"])
        starts = words.window_starts(window)
        hashes = window_hashes(words.vocabulary_hashes()[words.codes], window)[starts]
        row_idx = words.owners()[starts]
        return (
            hashes,
            batch["doc_id"].to_numpy()[row_idx],
            batch["chunk"].to_numpy()[row_idx],
        )

    n_buckets = num_partitions_for(n_bytes, _TEXT_BYTES_PER_BUCKET)
    # Duplicate hashes are salted per batch, so sort to keep batches deterministic on task retry.
    sorted_texts = corpus.sortWithinPartitions("doc_id", "text")
    # A collision here only adds work to the second pass, so 32-bit hashes are sufficient.
    minimizer_links = _link_equal_hashes(
        sorted_texts, compute_minimizers, np.uint32, n_buckets
    )
    endpoints = [
        struct(
            col(id_col).alias("doc_id"),
            shiftright(col(pos_col) + round_up, 1).alias("chunk"),
        )
        for id_col, pos_col in [("doc_id", "place"), ("source_id", "source_place")]
        for round_up in (0, 1)
    ]
    candidates = extract_chunks(
        corpus, minimizer_links.select(inline(array(*endpoints))), window
    )
    sorted_texts = candidates.sortWithinPartitions("doc_id", "chunk", "version")
    links = _link_equal_hashes(sorted_texts, hash_windows, np.uint64, n_buckets)
    return links.toDF("doc_id", "chunk", "source_id", "source_chunk")


def extract_chunks(corpus: DataFrame, chunk_refs: DataFrame, window: int) -> DataFrame:
    """Return distinct ``chunk_refs`` with the chunk ``text`` and a full-text hash (``version``)."""
    ref_struct = struct(*(name for name in chunk_refs.columns if name != "doc_id"))
    refs_by_doc = chunk_refs.groupBy("doc_id").agg(
        collect_set(ref_struct).alias("wanted")
    )
    tokenized = corpus.join(refs_by_doc, "doc_id").withColumns(
        {"words": split_words("text"), "version": xxhash64("text")}
    )
    words = F.slice(
        "words", col("chunk") * CHUNK_WINDOWS + 1, CHUNK_WINDOWS + window - 1
    )
    chunks = tokenized.select("doc_id", "version", "words", inline("wanted"))
    return chunks.select(
        *chunk_refs.columns, "version", array_join(words, " ").alias("text")
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(values) - width + 1, 0)
    return reduce(ufunc, (values[shift : shift + n_windows] for shift in range(width)))


def _link_equal_hashes(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    hash_type: type,
    n_buckets: int,
) -> DataFrame:
    """Link each repeated occurrence of a hash to an earlier one and return the distinct links.

    Occurrences are bucketed by hash, and links by document id. There are nearly as many of them
    as there are words, so they are shuffled as compressed arrays rather than as rows.
    """
    location_codecs = delta_codec(np.int64), delta_codec(np.int32)
    hash_shuffle = PacketShuffle(n_buckets, (delta_codec(hash_type), *location_codecs))
    doc_shuffle = PacketShuffle(n_buckets, location_codecs * 2)

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_buckets >> 32).astype(np.int64)

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, ids, positions = _salt_repeats(*extract_occurrences(batch))
            columns = hashes.astype(hash_type), ids, positions.astype(np.int32)
            yield hash_shuffle.send(assign_buckets(hashes), *columns)

    def link_duplicates(bucket: pa.Table) -> pa.Table:
        hashes, ids, positions = hash_shuffle.open(bucket)
        order = duplicate_indices(hashes)
        order = order[np.lexsort((positions[order], ids[order], hashes[order]))]
        indices = np.arange(len(order))
        rank = indices - np.maximum.accumulate(indices * is_run_start(hashes[order]))
        repeats = np.flatnonzero(rank)
        # Any earlier occurrence is valid, so spread a hot hash over many sources to limit skew.
        repeats, sources = (
            order[repeats],
            order[repeats - 1 - (rank[repeats] - 1) % _FOLLOWERS_PER_SOURCE],
        )
        links = _distinct_rows(
            ids[repeats], positions[repeats], ids[sources], positions[sources]
        )
        return pa.table(doc_shuffle.send(assign_buckets(splitmix64(links[0])), *links))

    def deduplicate_links(bucket: pa.Table) -> pa.Table:
        links = _distinct_rows(*doc_shuffle.open(bucket))
        return pa.table(links, ["doc_id", "place", "source_id", "source_place"])

    hash_buckets = hash_shuffle.deliver(
        texts.mapInArrow(partition_by_hash, PACKETS)
    ).groupBy("bucket")
    links = doc_shuffle.deliver(
        hash_buckets.applyInArrow(link_duplicates, PACKETS)
    ).groupBy("bucket")
    return links.applyInArrow(
        deduplicate_links, "doc_id long, place int, source_id long, source_place int"
    )


def _salt_repeats(
    hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> Occurrences:
    """Salt duplicate hashes so that only the first occurrence in a batch matches across batches.

    The duplicates, plus a copy of the first occurrence, get a batch-specific hash. This limits
    skew: however frequent a passage is, its bucket receives only one occurrence per batch.
    """
    dup_idx = duplicate_indices(hashes)
    dup_idx = dup_idx[np.lexsort((positions[dup_idx], ids[dup_idx], hashes[dup_idx]))]
    is_first = is_run_start(hashes[dup_idx])
    first_idx = dup_idx[is_first][np.cumsum(is_first) - 1]
    output_idx = np.concatenate([np.arange(len(hashes)), np.sort(dup_idx[is_first])])
    salted = hashes[output_idx]
    salted[dup_idx] ^= splitmix64(
        splitmix64(ids[first_idx]) + positions[first_idx].astype(np.uint64)
    )
    return salted, ids[output_idx], positions[output_idx]


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    order = order[is_run_start(*(column[order] for column in columns))]
    return [column[order] for column in columns]
