"""Measure term distribution divergence between each language's sources, and the terms driving it.

The divergence of two sources is the triangular discrimination of their smoothed term probabilities,
summed over the whole vocabulary in exact integer arithmetic. Most terms are absent from most
sources, and all terms absent from a source have the same probability. Each pair is therefore first
scored as if its vocabularies were disjoint, which needs only a histogram of each source's
probabilities, and then corrected for the terms the two sources share.

Each term is a sparse row of its non-zero counts in source order. The rows are inserted into a
frequent-pattern tree (FP-tree), so a correction is computed once per node and ancestor, regardless
of how many terms share that path. Rows are partitioned by their first two nodes, so each task
builds only a few branches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    col,
    collect_list,
    count_distinct,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.arrays import lengths_to_segment_ids
from holdfast.llm.frames import exact_quotient
from holdfast.llm.pattern_tree import PatternTree
from holdfast.llm.terms import TokenizedTexts
from holdfast.llm.words import rebatch_by_text_size
from holdfast.operators.joins import join_summary
from holdfast.runtime import checkpoint, materialize

PROBABILITY_SCALE = 1_000_000_000

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_GROUP_COLUMNS = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Return the pairwise divergences and most overrepresented terms of each source, per language.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where
    ``part`` is ``pair``, the item is another source and the value is their divergence. Where it is
    ``term``, the items are the ``top_terms`` most overrepresented in the source relative to its
    language. Items are ranked by descending value, with ties broken by byte order.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased. Each language keeps
    the terms that occur in at least ``min_documents`` of its rows and adds ``smoothing`` to each
    count.

    Only ``text``, ``lang`` and ``source`` are read, with nulls treated as empty strings. Duplicate
    rows are all counted, and texts may be of any length. A source with no terms is still compared,
    a language with no retained terms has divergences of 0, and empty input returns no rows.
    """
    texts = docs.select(
        [col(name).cast("string") for name in (*_GROUP_COLUMNS, "text")]
    ).fillna("")
    term_counts = materialize(_frequent_term_counts(texts, min_documents), "terms")
    source_totals = checkpoint(_source_totals(texts, term_counts, smoothing))
    probs = join_summary(term_counts, source_totals, _GROUP_COLUMNS).withColumns(
        {
            "p": _scaled_probability(col("count") + smoothing, "mass"),
            "q": _scaled_probability(col("lang_count") + smoothing, "lang_mass"),
        }
    )

    pairs = _sum_and_symmetrize(
        _disjoint_divergence(probs, source_totals).unionByName(
            _overlap_corrections(probs)
        )
    )
    overrepresented = probs.filter(col("p") > col("q")).select(
        *_GROUP_COLUMNS,
        col("term").alias("item"),
        _divergence_term(col("p"), col("q")).alias("value"),
    )
    terms = _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
    return _rank_items(pairs, "pair").union(terms)


def _frequent_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each retained ``term``'s non-zero ``count`` per source, and its ``lang_count``."""
    schema = "lang string, source string, term string, count long, documents long"
    # A local sort makes each source's rows adjacent, improving pre-aggregation without a shuffle.
    partial = texts.sortWithinPartitions(_GROUP_COLUMNS).mapInArrow(
        _count_terms, schema
    )
    counts = partial.groupBy(*_GROUP_COLUMNS, "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(window),
        "documents": F.sum("documents").over(window),
    }
    return (
        counts.withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.of(batch["text"], _NON_LETTERS).words
        group_ids = _group_ids(batch["lang"], batch["source"])
        doc_terms, counts = np.unique(
            words.owners() << 32 | words.codes, return_counts=True
        )
        group_terms, inverse = np.unique(
            group_ids[doc_terms >> 32] << 32 | doc_terms & 0xFFFFFFFF,
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(group_terms >> 32) for name in _GROUP_COLUMNS
                },
                "term": words.vocabulary.take(group_terms & 0xFFFFFFFF),
                "count": np.bincount(inverse, counts).astype(np.int64),
                "documents": np.bincount(inverse),
            }
        )


def _source_totals(
    texts: DataFrame, term_counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each source's smoothed ``mass`` and ``lang_mass``, and ``absent`` term probability."""
    source_sizes = term_counts.groupBy(_GROUP_COLUMNS).agg(
        F.sum("count").alias("size"), F.count("*").alias("n_used")
    )
    lang_totals = term_counts.groupBy("lang").agg(
        count_distinct("term").alias("n_terms"), F.sum("count").alias("lang_size")
    )
    sources = (
        texts.select(_GROUP_COLUMNS)
        .distinct()
        .join(source_sizes, _GROUP_COLUMNS, "left")
    )
    pseudocounts = smoothing * col("n_terms")
    return (
        sources.join(lang_totals, "lang", "left")
        .fillna(0)
        .withColumns(
            {
                "mass": col("size") + pseudocounts,
                "lang_mass": col("lang_size") + pseudocounts,
            }
        )
        .withColumn("absent", _scaled_probability(lit(smoothing), "mass"))
    )


def _disjoint_divergence(probs: DataFrame, source_totals: DataFrame) -> DataFrame:
    """Compute each source's contribution to its pairwise divergences, assuming no shared terms.

    A source's probabilities sum to about ``PROBABILITY_SCALE``, so its histogram has fewer than
    45,000 distinct values.
    """
    bins = probs.groupBy(*_GROUP_COLUMNS, "p").agg(F.count("*").alias("n"))
    histograms = bins.groupBy(_GROUP_COLUMNS).agg(
        collect_list(struct("p", "n")).alias("bars")
    )
    peer = struct(col("source").alias("other"), col("absent").alias("other_absent"))
    peers = source_totals.groupBy("lang").agg(collect_list(peer).alias("peers"))
    p_absent = col("absent")
    other_p_absent = col("other_absent")

    def add_bin(acc: Column, hist_bin: Column) -> Column:
        return acc + hist_bin["n"] * _divergence_term(hist_bin["p"], other_p_absent)

    present_sum = zeroifnull(aggregate("bars", lit(0).cast("long"), add_bin))
    # Terms absent from both sources are the vocabulary minus each source's own terms. Only the
    # first source of the pair adds the vocabulary size, so it is counted once.
    vocab_size = when(col("source") < col("other"), col("n_terms")).otherwise(0)
    absent_sum = (vocab_size - col("n_used")) * _divergence_term(
        p_absent, other_p_absent
    )
    return (
        join_summary(
            source_totals.join(histograms, _GROUP_COLUMNS, "left"), peers, ["lang"]
        )
        .select("*", inline("peers"))
        .filter(col("source") != col("other"))
        .select(*_GROUP_COLUMNS, "other", (present_sum + absent_sum).alias("value"))
    )


def _overlap_corrections(probs: DataFrame) -> DataFrame:
    """Compute the corrections to each pair's divergence for the terms both sources contain."""
    # The largest sources have the smallest absent probability and sort first, so most paths share
    # a prefix.
    path = sort_array(collect_list(struct("absent", "source", "p"))).alias("path")
    shared_terms = (
        probs.groupBy("lang", "term").agg(path).filter(array_size("path") > 1)
    )
    branch_key = xxhash64("lang", F.slice("path", 1, 2))
    path_counts = (
        shared_terms.groupBy("lang", "path").count().withColumn("branch", branch_key)
    )
    # Corrections are additive under any partitioning, so Spark can safely split a skewed branch.
    sorted_paths = path_counts.hint("rebalance", "branch").sortWithinPartitions(
        "lang", "path"
    )
    return sorted_paths.mapInArrow(
        _compute_correction_batches,
        "lang string, source string, other string, value long",
    )


def _compute_correction_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        lengths, entries = (
            batch["path"].value_lengths().to_numpy(),
            batch["path"].flatten(),
        )
        absent, p = (entries.field(name).to_numpy() for name in ("absent", "p"))
        lang = batch["lang"].take(lengths_to_segment_ids(lengths))
        source = entries.field("source")
        group_ids = _group_ids(lang, source)
        tree = PatternTree(group_ids << 32 | p, lengths, batch["count"].to_numpy())
        for node, ancestor, weight in tree.ancestry():
            shared = divergence(p[node], p[ancestor]) + divergence(
                absent[node], absent[ancestor]
            )
            disjoint = divergence(p[node], absent[ancestor]) + divergence(
                absent[node], p[ancestor]
            )
            pairs = pa.array(
                group_ids[node] << 32 | group_ids[ancestor]
            ).dictionary_encode()
            sums = np.zeros(len(pairs.dictionary), np.int64)
            np.add.at(sums, pairs.indices.to_numpy(), weight * (shared - disjoint))
            source_idx, other_idx = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            columns = [
                lang.take(source_idx),
                source.take(source_idx),
                source.take(other_idx),
                sums,
            ]
            yield pa.record_batch(columns, [*_GROUP_COLUMNS, "other", "value"])


def _sum_and_symmetrize(contributions: DataFrame) -> DataFrame:
    """Sum ``value`` per unordered pair of sources, then emit one row for each direction."""
    pair_key = least("source", "other").alias("first"), greatest(
        "source", "other"
    ).alias("last")
    totals = contributions.groupBy("lang", *pair_key).agg(F.sum("value").alias("value"))
    directions = stack(lit(2), "first", "last", "last", "first").alias("source", "item")
    return totals.select("lang", directions, "value")


def _group_ids(lang: pa.Array, source: pa.Array) -> np.ndarray:
    """Return each row's group id: the index of the first row with the same lang and source."""
    lang_codes, source_codes = (
        column.dictionary_encode().indices.to_numpy() for column in (lang, source)
    )
    _, first_idx, inverse = np.unique(
        lang_codes.astype(np.int64) << 32 | source_codes, True, True
    )
    return first_idx[inverse]


def _scaled_probability(count: Column, total_col: str) -> Column:
    return 1 + exact_quotient(
        [lit(PROBABILITY_SCALE), count], [greatest(total_col, lit(1))]
    )


def _divergence_term(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
