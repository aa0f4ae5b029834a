"""A BM25 inverted index with batched query evaluation using block-max WAND.

Each indexed entry is a BM25 document. Scores are normalized by the document's self-score, so one
threshold applies to documents of any length. Posting lists are split into aligned blocks of eight
document IDs, and each block stores its maximum impact. WAND advances a query's cursors from pivot
to pivot within a block, and skips the rest of the block once the sum of their block maxima falls
below the threshold.

Most blocks are never read. A document's most frequent terms (its *trailing* terms) cannot reach the
threshold on their own, so candidates are generated only from the postings of its other (*leading*)
terms. This skips nearly all of the long posting lists. If a document's score upper bound reaches
the threshold, the query's remaining cursors seek directly to its block. The pruning is safe: no
match above the threshold is missed.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    isin_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
)

_K1 = 1.2
_B = 0.75
_BLOCK_SIZE = 8
_TRAILING_SHARE = 0.75
_POSTINGS_AT_ONCE = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """BM25 statistics for the whole collection, of which an index may hold only a subset.

    Attributes:
        n_entries: The number of documents.
        mean_length: The average document length.
        holders: The document frequency of each term.
    """

    n_entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """An inverted index built from one zero-based ``(doc_id, term)`` pair per term occurrence.

    Retrieves the documents that score at least ``threshold``, which must be positive.
    """

    def __init__(
        self,
        doc_id: np.ndarray,
        term: np.ndarray,
        stats: CollectionStats,
        threshold: float,
    ):
        doc_lengths = np.bincount(doc_id)
        n_terms = len(stats.holders)
        postings, term_freq = np.unique(
            term.astype(np.int64) << 32 | doc_id, return_counts=True
        )
        term = postings >> 32
        doc_id = postings & 0xFFFFFFFF
        doc_freq = stats.holders[term]
        idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * doc_lengths[doc_id] / stats.mean_length)
        weights = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
        self._impacts = weights / np.bincount(doc_id, weights)[doc_id]
        self._threshold = threshold - _ROUNDING_TOLERANCE

        is_block_start = is_run_start(term, doc_id // _BLOCK_SIZE)
        self._starts = np.flatnonzero(is_block_start)
        self._terms = term[is_block_start]
        self._maxima = np.maximum.reduceat(self._impacts, self._starts)
        self._members = np.add.reduceat(1 << doc_id % _BLOCK_SIZE, self._starts).astype(
            np.uint8
        )

        freq_order = np.lexsort((-doc_freq, doc_id))
        self._entry_blocks = (np.cumsum(is_block_start) - 1)[freq_order]
        self._entry_lists = lengths_to_offsets(np.bincount(doc_id))
        # Each document's impacts sum to 1, so subtracting its ID gives a per-document running sum.
        cumulative_impact = np.cumsum(self._impacts[freq_order]) - doc_id[freq_order]
        leading = np.sort(freq_order[cumulative_impact > _TRAILING_SHARE * threshold])
        self._leaders, self._leading_impacts = doc_id[leading], self._impacts[leading]
        self._leading_lists = lengths_to_offsets(
            np.bincount(term[leading], minlength=n_terms)
        )
        self._trailing = 1 - np.bincount(self._leaders, self._leading_impacts)

    def retrieve(
        self, query_id: np.ndarray, term: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query IDs, document IDs and scores for all matches.

        Queries use the same format as documents: one ``(query_id, term)`` pair per occurrence.
        """
        keys = np.sort(query_id << 32 | term)
        keys = keys[is_run_start(keys)]
        query_id, term = keys >> 32, keys & 0xFFFFFFFF
        offsets = lengths_to_offsets(np.bincount(query_id))
        for batch in _batch_slices(np.bincount(query_id, self.n_leading(term))):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            queries, docs = self._candidates(query_id[rows], term[rows])
            for chunk in _batch_slices(
                self._entry_lists[docs + 1] - self._entry_lists[docs]
            ):
                yield from self._search_blocks(queries[chunk], docs[chunk], keys[rows])

    def n_leading(self, term: np.ndarray) -> np.ndarray:
        """Return the number of leading postings that a query reads for each term."""
        return self._leading_lists[term + 1] - self._leading_lists[term]

    def _candidates(
        self, query_id: np.ndarray, term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query-document pairs that would reach the threshold if all trailing terms matched."""
        n_postings = self.n_leading(term)
        postings = concat_ranges(self._leading_lists[term], n_postings)
        pairs = query_id.repeat(n_postings) << 32 | self._leaders[postings]
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        query_id, doc_id = pairs >> 32, pairs & 0xFFFFFFFF
        upper_bounds = (
            np.bincount(pair_idx, self._leading_impacts[postings])
            + self._trailing[doc_id]
        )
        is_candidate = upper_bounds >= self._threshold - _ROUNDING_TOLERANCE
        return query_id[is_candidate], doc_id[is_candidate]

    def _search_blocks(
        self, query_id: np.ndarray, doc_id: np.ndarray, query_term_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search each candidate's block, with one cursor per term it shares with the query."""
        n_terms = self._entry_lists[doc_id + 1] - self._entry_lists[doc_id]
        block = self._entry_blocks[concat_ranges(self._entry_lists[doc_id], n_terms)]
        search_idx = lengths_to_segment_ids(n_terms)
        in_query = isin_sorted(
            query_id[search_idx] << 32 | self._terms[block], query_term_keys
        )
        for hit, block_offset, score in self._pivot(
            search_idx[in_query], block[in_query]
        ):
            # Any other match in the block is a candidate too, and is returned by its own search.
            is_target = block_offset == doc_id[hit] % _BLOCK_SIZE
            yield query_id[hit[is_target]], doc_id[hit[is_target]], score[is_target]

    def _pivot(
        self, search_idx: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run vectorized WAND over many searches, each covering one query and one document block.

        There is one cursor per search and term. ``remaining`` is a bitmask of the postings that the
        cursor has not passed yet; its lowest set bit is the cursor's current position.
        """
        search_ids = np.arange(search_idx.max(initial=-1) + 1)
        remaining = self._members[block]
        threshold = self._threshold
        while len(search_idx):
            is_active = (
                np.bincount(search_idx, self._maxima[block], len(search_ids))
                >= threshold
            )
            active_cursors = np.flatnonzero(is_active[search_idx])
            search_ids = search_ids[is_active]
            search_idx = (np.cumsum(is_active) - 1)[search_idx[active_cursors]]
            block = block[active_cursors]
            remaining = remaining[active_cursors]

            cursor = np.bitwise_count(~remaining & (remaining - 1))
            slots = search_idx * _BLOCK_SIZE + cursor
            slot_bounds = np.bincount(
                slots, self._maxima[block], len(search_ids) * _BLOCK_SIZE
            )
            upper_bounds = slot_bounds.reshape(-1, _BLOCK_SIZE).cumsum(axis=1)
            pivot = np.argmax(upper_bounds >= threshold, axis=1)
            is_aligned = pivot == np.argmax(upper_bounds > 0, axis=1)

            at_pivot = np.flatnonzero(
                is_aligned[search_idx] & (cursor == pivot[search_idx])
            )
            n_consumed = np.bitwise_count(
                self._members[block[at_pivot]] ^ remaining[at_pivot]
            )
            impacts = self._impacts[self._starts[block[at_pivot]] + n_consumed]
            scores = np.bincount(search_idx[at_pivot], impacts, len(search_ids))
            hits = np.flatnonzero(scores >= threshold)
            yield search_ids[hits], pivot[hits], scores[hits]

            remaining = (
                remaining & (0xFF << (pivot + is_aligned)).astype(np.uint8)[search_idx]
            )
            active_cursors = np.flatnonzero(remaining)
            search_idx = search_idx[active_cursors]
            block = block[active_cursors]
            remaining = remaining[active_cursors]


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices that group consecutive items into batches of bounded total size."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // _POSTINGS_AT_ONCE)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))
