"""Word tokenization, as Spark column expressions and as dictionary-encoded arrays within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]"

# For operations that allocate many per-word arrays and gain little from larger batches.
SMALL_SLICE_BYTES = 1 << 20

_SLICE_BYTES = 3 << 20


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null input gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    whitespace_pattern = rf"{SPACE_PATTERN}(?:{SPACE_PATTERN}++|(?<!\x20))"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


class Words(NamedTuple):
    """A batch of tokenized, dictionary-encoded texts.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Values that depend only
    on the word itself can be computed once per distinct word rather than once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        texts = pc.fill_null(texts, "")
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_empty()

    def without_empty(self) -> "Words":
        """Filter out empty-string tokens."""
        is_empty = pc.binary_length(self.vocabulary).to_numpy() == 0
        if not is_empty.any():
            return self
        keep_mask = ~is_empty[self.codes]
        codes = (np.cumsum(~is_empty, dtype=np.int32) - 1)[self.codes[keep_mask]]
        return Words(
            self.vocabulary.filter(~is_empty),
            codes,
            lengths_to_offsets(keep_mask)[self.offsets],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return lengths_to_segment_ids(self.lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        totals = np.zeros(len(self.lengths), np.result_type(values, np.int64))
        has_words = self.lengths > 0
        totals[has_words] = np.add.reduceat(
            values, self.offsets[:-1][has_words], dtype=totals.dtype
        )
        return totals


def slice_bounds(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` each to bound task memory. Texts are never split."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``slice_bytes`` of ``text``."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], slice_bytes):
            yield batch[bounds]


def count_words(df: DataFrame) -> DataFrame:
    """Return each distinct ASCII-lowercased ``word`` in the ``text`` column with its ``count``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"], lower=True)
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )

    partial_counts = df.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
