"""Remove duplicate spans by matching text against the suffix automata of reference shards.

The reference is the corpus itself, which does not fit on one machine. It is reduced to the chunks
that later text may duplicate, and these are partitioned into shards of bounded size. Matching every
document against every shard would take quadratic time, so ``repeat_routes`` first finds candidate
chunk pairs, and each chunk is shuffled only to the shards it needs. Matching compares words, not
hashes.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from holdfast.llm.arrays import lengths_to_segment_ids, concat_ranges
from holdfast.llm.frames import num_partitions_for, total_text_bytes
from holdfast.llm.repeat_routes import (
    CHUNK_WINDOWS,
    extract_chunks,
    find_candidate_chunk_pairs,
)
from holdfast.llm.suffix_automaton import SuffixAutomaton
from holdfast.llm.words import Words, normalize_whitespace

# Co-locate adjacent chunks so that a duplicate of them is sent to only a few shards.
_CHUNKS_PER_GROUP = 32
_REFERENCE_END, _STREAM_END = -1, -2


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An occurrence is earlier if, in the original input, it starts in a document with a smaller id or
    at a lower position in the same document. Each output row has ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` (``start`` and exclusive ``end`` word offsets) and
    the remaining words as ``text``, joined by single spaces. One reference shard is built per
    ``shard_bytes`` of input.

    Null text is treated as empty. Rows with a null id are excluded from matching, and rows that
    share an id are not deduplicated against each other. Texts may be of any length, and empty input
    produces empty output.
    """
    # All passes over the texts reuse one shuffle. Even a redundant cast would prevent that reuse.
    texts = docs.to(StructType.fromDDL("doc_id long, text string"))
    corpus = texts.filter(col("doc_id").isNotNull()).repartition("doc_id")
    spans = _merge_spans(
        _find_matching_spans(corpus, min_words, total_text_bytes(texts), shard_bytes)
    )
    rows = corpus.join(spans, "doc_id", "left").unionByName(
        texts.filter(col("doc_id").isNull()), allowMissingColumns=True
    )

    row_spans = transform(
        F.filter("spans", lambda span: span["version"] == col("version")),
        lambda span: span.dropFields("version"),
    )
    rows = rows.withColumn("version", xxhash64("text")).select(
        "doc_id",
        normalize_whitespace("text").alias("text"),
        coalesce(row_spans, array()).alias("spans"),
    )
    # Most texts have no duplicate spans, so only split the ones that do.
    rows = rows.withColumn("words", when(size("spans") > 0, split("text", " ")))
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rows.select(
        "doc_id",
        (n_spaces + (col("text") != "").cast("long")).alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        "spans",
        coalesce(array_join(_mask_spans("words", "spans"), " "), "text").alias("text"),
    )


def _mask_spans(words_col: str, spans_col: str) -> Column:
    """Replace the words inside spans with null. Slicing would copy the array once per span."""

    def build_span_mask(span: Column, index: Column) -> Column:
        gap_length = span["start"] - zeroifnull(get(spans_col, index - 1)["end"])
        in_span = array_repeat(lit(True), span["end"] - span["start"])
        return concat(array_repeat(lit(False), gap_length), in_span)

    mask = flatten(transform(spans_col, build_span_mask))
    return zip_with(
        words_col, mask, lambda word, masked: when(~masked.eqNullSafe(True), word)
    )


def _find_matching_spans(
    corpus: DataFrame, min_words: int, n_bytes: int, shard_bytes: int
) -> DataFrame:
    group_hash = xxhash64("source_id", floor(col("source_chunk") / _CHUNKS_PER_GROUP))
    shard = pmod(group_hash, lit(num_partitions_for(n_bytes, shard_bytes)))
    unpivoted_pair = stack(
        lit(2), "doc_id", "chunk", lit(True), "source_id", "source_chunk", lit(False)
    )
    shard_assignments = find_candidate_chunk_pairs(corpus, min_words, n_bytes).select(
        shard.alias("shard"), unpivoted_pair.alias("doc_id", "chunk", "streamed")
    )
    shards = extract_chunks(corpus, shard_assignments, min_words).groupBy("shard")
    return shards.applyInArrow(
        lambda chunks: _match_shard(chunks, min_words),
        "doc_id long, version long, start int, end int",
    )


def _match_shard(chunks: pa.Table, min_words: int) -> pa.Table:
    """Return the spans of streamed chunks whose windows all have an earlier reference match."""
    # Sort in corpus order so that the first occurrence in the reference is also the earliest.
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("streamed", "doc_id", "chunk")]
    )
    words = Words.of(chunks["text"].combine_chunks())
    is_streamed = chunks["streamed"].to_numpy()
    separators = np.where(is_streamed, _STREAM_END, _REFERENCE_END)
    symbols = np.insert(words.codes, words.offsets[1:], separators)
    row_idx = lengths_to_segment_ids(words.lengths + 1)
    doc_id = chunks["doc_id"].to_numpy()[row_idx]
    pos = concat_ranges(
        chunks["chunk"].to_numpy() * CHUNK_WINDOWS, words.lengths + 1
    ).astype(np.int32)

    n_reference = np.count_nonzero(~is_streamed[row_idx])
    automaton = SuffixAutomaton(symbols[:n_reference].tolist())
    statistics = automaton.matching_statistics(symbols[n_reference:].data, min_words)
    flat_statistics = np.fromiter(itertools.chain.from_iterable(statistics), np.int32)
    match_length, source = flat_statistics.reshape(-1, 2).T

    query = slice(n_reference, None)
    same_document = doc_id[source] == doc_id[query]
    is_earlier = np.where(
        same_document, pos[source] < pos[query], doc_id[source] < doc_id[query]
    )
    edges = np.flatnonzero(
        np.diff((match_length == min_words) & is_earlier, prepend=False)
    )
    run_starts, run_ends = (n_reference + edges).reshape(-1, 2).T
    return pa.table(
        {
            "doc_id": doc_id[run_starts],
            "version": chunks["version"].to_numpy()[row_idx[run_starts]],
            "start": pos[run_starts] + 1 - min_words,
            "end": pos[run_ends],
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.repartition("doc_id")
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(window))
        .groupBy("doc_id", "version", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    sorted_spans = sort_array(collect_list(struct("version", "start", "end")))
    return merged.groupBy("doc_id").agg(sorted_spans.alias("spans"))
