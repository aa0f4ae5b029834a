"""Detect benchmark items in training documents with BM25 retrieval and n-gram overlap verification.

Each document is split into passages with 50% overlap, and each passage queries an inverted index
of the items. Items are indexed as segments of at most half a passage, so any occurrence of a
segment fits entirely within some passage. Matching ignores case and surrounding punctuation. The
index is broadcast in shards of bounded size, which all score with global collection statistics.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.arrays import (
    isin_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from holdfast.llm.frames import (
    broadcast,
    map_texts,
    num_partitions_for,
    temp_column_name,
)
from holdfast.llm.wand import Bm25Index, CollectionStats
from holdfast.llm.words import Words
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import checkpoint

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_ITEM_OVERHEAD_BYTES = 64
_SCORE_DECIMALS = 9
# Terms never contain spaces, so these keys cannot collide with one.
_TOTAL_KEYS = ["all pieces", "all words"]
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


class LeakRule(NamedTuple):
    """Thresholds for flagging a benchmark item as leaked.

    A passage of ``passage_words`` words must reach ``min_score``, a fraction of the maximum
    possible BM25 score. In the surrounding context, matching n-grams of at least ``run_words``
    words must then cover ``min_overlap`` of the question or the answer, and ``min_words`` words of
    the item in total (or the whole item if it is shorter).
    """

    passage_words: int = 128
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``leaks`` (the ``items`` found in each text, sorted by id) and a ``contaminated`` flag.

    Items have an integer ``item_id``, a ``question`` and an ``answer``, all nullable. The overlap
    of an empty field is null. Items are deduplicated, and those shorter than ``rule.run_words``
    words are too short to be evidence and never match.

    Each document is checked independently on its full text, regardless of length. Null and empty
    texts are clean. If an item matches a text more than once, the match covering the most words is
    kept, with ties broken by question overlap and then by score. With no items every row is clean,
    and empty input returns no rows.

    Items exceeding ``shard_bytes`` are sharded. Each extra shard costs one more pass over the
    documents but does not change the result.
    """
    shards = _BenchmarkShards(items, rule, shard_bytes)
    shard_results = []
    key_col = temp_column_name()
    extra_col = temp_column_name()
    text_hash = unhex(sha1("text"))
    for shard_id in range(1, shards.count):
        index_bc = broadcast(docs.sparkSession, shards.index(shard_id))
        matches = docs.select(
            text_hash.alias(key_col), _search_index(index_bc).alias(extra_col)
        )
        shard_results.append(checkpoint(matches.where(size(extra_col) > 0).distinct()))
        index_bc.destroy()

    result = docs.withColumn(
        "leaks", _search_index(broadcast(docs.sparkSession, shards.index(0)))
    )
    if shard_results:
        grouped = reduce(DataFrame.union, shard_results).groupBy(key_col)
        leaks = grouped.agg(flatten(collect_list(extra_col)).alias(extra_col))
        keyed = result.withColumn(key_col, text_hash)
        result = keyed.join(broadcast_if_small(leaks) or leaks, key_col, "left")
        result = result.withColumn(
            "leaks", coalesce(concat("leaks", extra_col), "leaks")
        )
    output_cols = {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    return result.withColumns(output_cols).drop(key_col, extra_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving the input schema."""
    flagged = find_leaks(docs.select("text", struct("*").alias("row")), items, rule)
    return flagged.where(~col("contaminated")).select("row.*")


def _search_index(index_bc: Broadcast) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))
    return map_texts(
        lambda texts: pa.array(index_bc.value.leaks(texts), arrow_type), _LEAKS_SCHEMA
    )


class _BenchmarkShards:
    """Deduplicated items, hash-partitioned into shards, with global segment statistics."""

    def __init__(self, items: DataFrame, rule: LeakRule, shard_bytes: int):
        distinct = items.select(
            col("item_id").cast("long"), "question", "answer"
        ).distinct()
        item_bytes = (
            octet_length(concat_ws("", "question", "answer")) + _ITEM_OVERHEAD_BYTES
        )
        self.count = num_partitions_for(
            distinct.agg(F.sum(item_bytes)).first()[0] or 0, shard_bytes
        )
        sharded = distinct.withColumn("shard", pmod(F.hash("*"), lit(self.count)))
        self._items = checkpoint(sharded.repartitionById(self.count, "shard"))
        self._rule = rule

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _ItemSegments(batch, rule).counts()
                yield counts.append_column(
                    "shard", pa.repeat(batch["shard"][0], len(counts))
                )

        counts = self._items.mapInArrow(count_terms, "term string, n long, shard int")
        global_count = F.sum(F.sum("n")).over(Window.partitionBy("term")).alias("n")
        self._counts = checkpoint(counts.groupBy("shard", "term").agg(global_count))

    def index(self, shard_id: int) -> "_ItemIndex":
        """Collect one shard and the global counts of its terms, and build its index."""
        items, counts = (
            df.where(col("shard") == shard_id).toArrow()
            for df in (self._items, self._counts)
        )
        return _ItemIndex(_ItemSegments(items, self._rule), counts)


def _terms(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    return words._replace(vocabulary=normalized).without_empty()


class _ItemSegments:
    """A batch of tokenized items and the segments they are split into for indexing."""

    def __init__(self, items: pa.Table | pa.RecordBatch, rule: LeakRule):
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        qa_pairs = zip(
            items["question"].to_pylist(), items["answer"].to_pylist(), strict=True
        )
        words = _terms(
            pa.array([field for pair in qa_pairs for field in pair], pa.string())
        )
        terms = words.vocabulary.dictionary_encode()
        self.vocabulary = terms.dictionary
        self.codes = terms.indices.to_numpy()[words.codes]
        self.offsets = words.offsets

        segments = [
            (*segment, item_idx)
            for item_idx in range(len(items))
            for segment in self._cut(item_idx)
        ]
        # Segments of similar length have similar impact scores, so sorting keeps block maxima tight.
        lengths, starts, self.owners = (
            np.array(sorted(segments), np.int64).reshape(-1, 3).T
        )
        self._extents = starts, lengths

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment id and term id of every indexed token."""
        return (
            lengths_to_segment_ids(self._extents[1]),
            self.codes[concat_ranges(*self._extents)],
        )

    def counts(self) -> pa.RecordBatch:
        """Count the segments per ``term``, with segment and word totals under ``_TOTAL_KEYS``."""
        segment_ids, term_ids = self.occurrences()
        posting_terms = np.unique(segment_ids << 32 | term_ids) & 0xFFFFFFFF
        doc_freqs = np.bincount(posting_terms, minlength=len(self.vocabulary))
        totals = len(self.owners), len(term_ids)
        return pa.record_batch(
            {"term": self.counted(), "n": np.append(doc_freqs, totals)}
        )

    def counted(self) -> pa.Array:
        """Return the keys of ``counts``: the vocabulary followed by ``_TOTAL_KEYS``."""
        return pa.concat_arrays([self.vocabulary, pa.array(_TOTAL_KEYS)])

    def _cut(self, item_idx: int) -> Iterator[tuple[int, int]]:
        """Yield each segment's (length, start). A short question is merged with its answer."""
        rule = self.rule
        start, answer_start, end = self.offsets[
            2 * item_idx : 2 * item_idx + 3
        ].tolist()
        spans = [
            (start, answer_start if answer_start - start >= rule.min_words else end)
        ]
        if start < answer_start and end - answer_start >= rule.min_words:
            spans.append((answer_start, end))
        for span_start, span_end in spans:
            if span_end - span_start >= rule.run_words:
                n_segments = num_partitions_for(
                    span_end - span_start, rule.passage_words // 2
                )
                bounds = (
                    span_start
                    + np.arange(n_segments + 1) * (span_end - span_start) // n_segments
                )
                yield from zip(
                    np.diff(bounds).tolist(), bounds[:-1].tolist(), strict=True
                )


class _ItemIndex:
    """One shard of items and the inverted index of their segments."""

    def __init__(self, segments: _ItemSegments, counts: pa.Table):
        self._pieces = segments
        self._rule = segments.rule
        self._index = None
        if len(segments.owners):
            indices = pc.index_in(segments.counted(), counts["term"].combine_chunks())
            doc_freqs, (n_segments, n_words) = np.split(
                counts["n"].take(indices).to_numpy(), [-2]
            )
            stats = CollectionStats(n_segments, n_words / n_segments, doc_freqs)
            self._index = Bm25Index(
                *segments.occurrences(), stats, self._rule.min_score
            )
            hashes = _ngram_hashes(segments.codes, self._rule.run_words)
            item_indices = lengths_to_segment_ids(np.diff(segments.offsets[::2]))[
                : len(hashes)
            ].astype(np.uint64)
            self._runs = np.sort(hashes)
            self._signed_runs = np.sort(hashes + item_indices)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the best verified match of every item it contains."""
        if self._index is None:
            return [[]] * len(texts)
        words, segments = _terms(texts), self._pieces
        term_ids = pc.index_in(words.vocabulary, segments.vocabulary)
        codes = pc.fill_null(term_ids, -1).to_numpy()[words.codes]

        stride = self._rule.passage_words // 2
        n_passages = np.maximum(-(-words.lengths // stride) - 1, 1)
        text_idx = lengths_to_segment_ids(n_passages)
        text_starts = words.offsets[text_idx]
        text_ends = words.offsets[text_idx + 1]
        starts = text_starts + stride * concat_ranges(0, n_passages)
        ends = np.minimum(starts + 2 * stride, text_ends)
        terms = codes[concat_ranges(starts, ends - starts)]
        queries = lengths_to_segment_ids(ends - starts)[terms >= 0], terms[terms >= 0]

        best_matches = [{} for _ in range(len(texts))]
        hashes = _ngram_hashes(codes, self._rule.run_words)
        match_positions = np.flatnonzero(isin_sorted(hashes, self._runs))
        for passage_idx, segment_idx, score in self._index.retrieve(*queries):
            item_idx = segments.owners[segment_idx]
            item_lengths = (
                segments.offsets[2 * item_idx + 2] - segments.offsets[2 * item_idx]
            )
            context_starts = np.maximum(
                starts[passage_idx] - item_lengths, text_starts[passage_idx]
            )
            context_ends = np.minimum(
                ends[passage_idx] + item_lengths, text_ends[passage_idx]
            )
            # Prefilter by n-gram hash: most hits share words with their item but no n-gram.
            low, high = np.searchsorted(match_positions, [context_starts, context_ends])
            hit_idx = lengths_to_segment_ids(high - low)
            keyed_hashes = hashes[
                match_positions[concat_ranges(low, high - low)]
            ] + item_idx[hit_idx].astype(np.uint64)
            for i in np.unique(hit_idx[isin_sorted(keyed_hashes, self._signed_runs)]):
                matches, rounded_score = best_matches[text_idx[passage_idx[i]]], round(
                    float(score[i]), _SCORE_DECIMALS
                )
                current_best = matches.get(item_idx[i], (0,))
                if (
                    current_best[0] == item_lengths[i]
                    and current_best[-1] >= rounded_score
                ):
                    continue
                if overlap := self._verify(
                    item_idx[i], codes[context_starts[i] : context_ends[i]]
                ):
                    matches[item_idx[i]] = max(current_best, (*overlap, rounded_score))
        return [
            [
                (segments.ids[item_idx], score, *ratios)
                for item_idx, (_, ratios, score) in matches.items()
            ]
            for matches in best_matches
        ]

    def _verify(
        self, item_idx: int, context: np.ndarray
    ) -> tuple[int, list[float | None]] | None:
        """Return the covered word count and per-field overlap ratios, or None if not a leak."""
        rule = self._rule
        start, answer_start, end = self._pieces.offsets[2 * item_idx : 2 * item_idx + 3]
        context_ngrams = set(_runs(context, rule.run_words))
        covered = np.zeros(end - start, bool)
        for pos, ngram in enumerate(
            _runs(self._pieces.codes[start:end], rule.run_words)
        ):
            if ngram in context_ngrams:
                covered[pos : pos + rule.run_words] = True
        n_covered = np.count_nonzero(covered)
        if n_covered < min(rule.min_words, len(covered)):
            return None
        field_masks = np.split(covered, [answer_start - start])
        ratios = [mask.mean() if len(mask) else None for mask in field_masks]
        return (
            (n_covered, ratios)
            if max(filter(None, ratios)) >= rule.min_overlap
            else None
        )


def _runs(codes: np.ndarray, width: int) -> Iterator[tuple[int, ...]]:
    values = codes.tolist()
    return zip(*(values[shift:] for shift in range(width)), strict=False)


def _ngram_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(splitmix64(codes), width)
