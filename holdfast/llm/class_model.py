"""Perplexity scoring with a Brown class-based bigram language model.

``P(word | previous) = P(class | previous class) * P(word | class)``. Every training word is
clustered by its bigram context. An out-of-vocabulary (OOV) word gets the class that best fits
training words with the same suffix. Frequent words are resolved through a fixed-size broadcast
lookup, and long-tail words through a join. A-Z is lower-cased, and an end token is appended to
every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    zeroifnull,
)

from holdfast.llm.arrays import (
    string_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    splitmix64,
    unpack,
)
from holdfast.llm.exchange import Clustering, cluster_words
from holdfast.llm.frames import broadcast, look_up
from holdfast.llm.neighbours import (
    BOUNDARY,
    NeighbourTable,
    WordIdLayout,
    assign_word_ids,
    pack_pairs,
)
from holdfast.llm.packets import PACKETS
from holdfast.llm.words import Words, count_words, rebatch_by_text_size
from holdfast.runtime import materialize

SMOOTHING = 0.1

_N_SUFFIX_BUCKETS = 512
_TAIL_CLASS = -1
_MAX_FREQUENT_BYTES = 64
_TAIL_BYTES_PER_PACKET = 16 << 20
_TOKENS_PER_PACKET = 4 << 20
_PARTIAL_SCORES_SCHEMA = """
    doc_id long, n_tokens long, n_known long, log_counts double, log_classes double,
    tail array<string>, contexts array<int>"""


class Lexicon(NamedTuple):
    """The most frequent words by descending count, with their ids or classes as ``labels``."""

    words: pa.Array
    counts: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, label_col: str, max_size: int) -> "Lexicon":
        """Collect the top ``max_size`` short words from a DataFrame with ``word`` and ``count``."""
        short_words = vocabulary.filter(octet_length("word") <= _MAX_FREQUENT_BYTES)
        top = short_words.orderBy(desc("count"), "word").limit(max_size).toArrow()
        return cls(
            top["word"].combine_chunks(),
            top["count"].to_numpy(),
            top[label_col].to_numpy(),
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return the rank of each word, or -1 for tail words. ``words`` must be distinct."""
        # Arrow rehashes the second argument on every call, so pass the smaller array (the batch).
        indices = pc.fill_null(pc.index_in(self.words, words), -1).to_numpy()
        ranks = np.full(len(words), -1)
        ranks[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        return ranks


class ClassModel(NamedTuple):
    """A trained model. ``clustering`` holds each training ``word``, its ``count`` and ``class``.

    ``class_words`` is the number of distinct words per class, and ``ending_words`` breaks those
    counts down by suffix bucket.
    """

    lexicon: Lexicon
    clustering: Clustering
    class_words: np.ndarray
    ending_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.clustering.transitions.sum())

    def log_class_factors(self) -> np.ndarray:
        """Return log10(word probability / smoothed word count) for each class transition."""
        transitions = self.clustering.transitions + SMOOTHING
        # Every word class reserves probability mass for one OOV word.
        n_outcomes = np.append(1, self.class_words[1:] + 1)
        emission_totals = (
            self.clustering.transitions.sum(axis=0) + SMOOTHING * n_outcomes
        )
        return np.log10(
            transitions / transitions.sum(axis=1, keepdims=True) / emission_totals
        )

    def ending_classes(self) -> np.ndarray:
        """Return, per suffix bucket, the class that scores best in its words' typical contexts."""
        counts = self.clustering.transitions
        factors = self.log_class_factors()
        # Mean score of the transitions into and out of a word of one class, if assigned to another.
        scores = (counts.T @ factors + counts @ factors.T) / np.maximum(
            counts.sum(axis=1), 1
        )[:, None]
        # Smooth with the class prior, so an unseen suffix counts as one average word.
        weights = self.ending_words + self.class_words / max(self.class_words.sum(), 1)
        return 1 + np.argmax((weights @ scores)[:, 1:], axis=1)


def suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to an index into ``ClassModel.ending_classes``."""
    data, offsets = string_buffers(words)
    suffixes = data[offsets[1:] - 1] + 256 * data[
        np.maximum(offsets[1:] - 2, offsets[:-1])
    ].astype(int)
    return (splitmix64(suffixes) % _N_SUFFIX_BUCKETS).astype(np.int32)


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    *,
    n_passes: int = 6,
    tolerance: float = 1e-5,
    n_broadcast: int = 1 << 18,
) -> ClassModel:
    """Train a class-based bigram model on the full ``text`` of every row, including duplicates.

    Null and empty texts count as a single end token. Each word can be reassigned once every two
    passes, with ties going to the lowest class id. Training stops early once the log-likelihood
    per token changes by less than ``tolerance``. Empty input yields a model with an empty
    vocabulary. ``n_broadcast`` affects only performance.
    """
    vocabulary, id_layout = assign_word_ids(
        materialize(count_words(docs), "word-counts")
    )
    frequent = Lexicon.of(vocabulary, "id", n_broadcast)
    pairs = _count_pairs(docs, vocabulary, frequent, id_layout)
    with NeighbourTable(pairs, id_layout, n_classes) as table:
        classes_by_id, transitions = cluster_words(
            table, n_classes, n_passes, tolerance
        )
    words = materialize(vocabulary.join(classes_by_id, "id").drop("id"), "word-classes")

    def hash_suffixes(word_batch: pa.Array) -> pa.Array:
        return pa.array(suffix_buckets(word_batch))

    counts = (
        words.groupBy(arrow_udf(hash_suffixes, "int")("word"), "class")
        .count()
        .toArrow()
    )
    buckets, classes, n_words = (column.to_numpy() for column in counts.columns)
    suffix_counts = np.zeros((_N_SUFFIX_BUCKETS, n_classes), np.int64)
    suffix_counts[buckets, classes] = n_words
    class_words = suffix_counts.sum(axis=0)
    class_words[BOUNDARY] = int(transitions.any())
    min_count = int(frequent.counts[-1]) if len(frequent.counts) else 0
    lexicon = Lexicon.of(words.filter(col("count") >= min_count), "class", n_broadcast)
    return ClassModel(
        lexicon, Clustering(words, transitions), class_words, suffix_counts
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the ``doc_id``, log10 probability (``score``) and ``perplexity`` of each row.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    ``unigram_score`` is the score under a smoothed unigram model. A null or empty text is scored as
    a single end token. Rows are scored independently, so ids may be null or duplicated, and
    identical texts get identical scores. Texts may be of any length. Empty input returns no rows.
    """
    n_classes = len(model.class_words)
    # Materialize so that the row ids no longer depend on which executor computes them.
    with_row_ids = _partial_scores(docs, model).withColumn(
        "row", monotonically_increasing_id()
    )
    partial = materialize(with_row_ids, "partial-scores")
    # The first pass scored tail words as OOV. A word that was rare in training can be a hot key here.
    tail = partial.select("row", posexplode("tail").alias("place", "word"))
    corrections = (
        look_up(tail, model.clustering.classes, ["word"], "row", "inner")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("tail_gain"),
            collect_list(col("place").cast("long") * n_classes + col("class")).alias(
                "found"
            ),
        )
    )
    joined = partial.drop("tail").join(corrections, "row", "left")
    joined = joined.withColumn("tail_steps", _tail_transition_scores(model))
    log_counts = col("log_counts") + zeroifnull("tail_gain")
    smoothed_total = model.n_tokens + SMOOTHING * (model.class_words.sum() + 1)
    score = log_counts + col("log_classes") + col("tail_steps")
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("tail_known")).alias("n_known"),
        (log_counts - col("n_tokens") * float(np.log10(smoothed_total))).alias(
            "unigram_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_pairs(
    docs: DataFrame, vocabulary: DataFrame, frequent: Lexicon, id_layout: WordIdLayout
) -> DataFrame:
    """Return all bigrams in the texts, in the packet format of ``pack_pairs``.

    Only tail words need a join to get their ids, and they are deduplicated within each chunk of
    several million tokens first.
    """
    lexicon_bc = broadcast(docs.sparkSession, frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_arrays, tail_arrays in _encode_batches(batches, lexicon_bc.value):
            token_ids = np.concatenate(id_arrays)
            tail = pa.concat_arrays(tail_arrays).dictionary_encode()
            # Until the join resolves them, tail words get placeholder ids after the last real id.
            token_ids[token_ids == _TAIL_CLASS] = (
                id_layout.n_ids + tail.indices.to_numpy().astype(np.int64)
            )
            tail_words = pa.ListArray.from_arrays(
                [0, len(tail.dictionary)], tail.dictionary
            )
            yield pa.record_batch({"path": [pack(token_ids)], "tail": tail_words})

    def build_pairs(chunk: pa.Table, resolved: pa.Table) -> pa.Table:
        token_ids = unpack(chunk["path"][0].as_py())
        is_tail = token_ids >= id_layout.n_ids
        token_ids[is_tail] = resolved.sort_by("place")["id"].to_numpy()[
            token_ids[is_tail] - id_layout.n_ids
        ]
        return pack_pairs(token_ids, id_layout)

    encoded = docs.select("text").mapInArrow(encode, "path binary, tail array<string>")
    with_chunk_ids = encoded.withColumn("run", monotonically_increasing_id())
    chunks = materialize(with_chunk_ids, "word-runs")
    tails = chunks.select(
        col("run").alias("owner"), posexplode("tail").alias("place", "word")
    )
    tail_ids = (
        tails.join(vocabulary, "word").select("owner", "place", "id").groupBy("owner")
    )
    return (
        chunks.drop("tail")
        .groupBy("run")
        .cogroup(tail_ids)
        .applyInArrow(build_pairs, PACKETS)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], frequent: Lexicon
) -> Iterator[tuple[list[np.ndarray], list[pa.Array]]]:
    """Yield chunks of a few million token ids, with a boundary after each text, and tail words."""
    id_by_rank, id_arrays, tail_arrays = np.append(frequent.labels, _TAIL_CLASS), [], []
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"], lower=True)
        ids = id_by_rank[frequent.ranks(words.vocabulary)][words.codes]
        id_arrays.append(np.insert(ids, words.offsets[1:], BOUNDARY))
        tail_arrays.append(words.vocabulary.take(words.codes[ids == _TAIL_CLASS]))
        tail_bytes = sum(tail.nbytes for tail in tail_arrays)
        if (
            sum(map(len, id_arrays)) >= _TOKENS_PER_PACKET
            or tail_bytes >= _TAIL_BYTES_PER_PACKET
        ):
            yield id_arrays, tail_arrays
            id_arrays, tail_arrays = [], []
    if id_arrays:
        yield id_arrays, tail_arrays


def _partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each text using only the broadcast lexicon, and list its unresolved ``tail`` words.

    ``contexts`` holds three classes per tail word: the previous token's, its suffix's and the next
    token's.
    """
    lexicon_bc = broadcast(docs.sparkSession, model.lexicon)
    suffix_classes = model.ending_classes()
    factors = _padded_log_factors(model)
    n_end_tokens = model.clustering.transitions[BOUNDARY].sum()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(lexicon_bc.value.counts, 0) + SMOOTHING)
        classes = np.append(lexicon_bc.value.labels, _TAIL_CLASS)
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"], lower=True)
            ranks = lexicon_bc.value.ranks(words.vocabulary)
            class_ids = np.insert(
                classes[ranks][words.codes], words.offsets[1:], BOUNDARY
            )
            is_tail = (ranks < 0)[words.codes]
            n_tail = words.sum_by_text(is_tail)
            word_log_counts = words.sum_by_text(log_counts[ranks][words.codes])
            transition_scores = factors[np.roll(class_ids, 1), class_ids]
            tail = words.vocabulary.take(words.codes[is_tail])
            tail_idx = np.flatnonzero(class_ids == _TAIL_CLASS)
            context_cols = [
                class_ids[tail_idx - 1],
                suffix_classes[suffix_buckets(tail)],
                class_ids[tail_idx + 1],
            ]
            contexts = np.stack(context_cols, axis=1).ravel().astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.lengths + 1,
                    "n_known": words.lengths - n_tail + int(n_end_tokens > 0),
                    "log_counts": word_log_counts + np.log10(n_end_tokens + SMOOTHING),
                    "log_classes": np.add.reduceat(
                        transition_scores, lengths_to_offsets(words.lengths + 1)[:-1]
                    ),
                    "tail": pa.ListArray.from_arrays(lengths_to_offsets(n_tail), tail),
                    "contexts": pa.ListArray.from_arrays(
                        3 * lengths_to_offsets(n_tail), contexts
                    ),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _PARTIAL_SCORES_SCHEMA
    )


def _tail_transition_scores(model: ClassModel) -> Column:
    """Sum each text's log factors into and out of tail words, using the classes in ``found``."""
    factors = _padded_log_factors(model)
    n_classes = len(model.class_words)

    def sum_transitions(contexts: pa.Array, resolved: pa.Array) -> pa.Array:
        prev_class, tail_class, next_class = (
            contexts.flatten().to_numpy().reshape(-1, 3).T.copy()
        )
        n_tail = contexts.value_lengths().to_numpy() // 3
        text_ids = lengths_to_segment_ids(
            pc.fill_null(resolved.value_lengths(), 0).to_numpy()
        )
        positions, classes = np.divmod(resolved.flatten().to_numpy(), n_classes)
        tail_class[lengths_to_offsets(n_tail)[text_ids] + positions] = classes
        # A transition between two tail words is counted once, with the second word.
        prev_class = np.where(
            prev_class == _TAIL_CLASS, np.roll(tail_class, 1), prev_class
        )
        scores = factors[prev_class, tail_class] + factors[tail_class, next_class]
        return pa.array(
            np.bincount(lengths_to_segment_ids(n_tail), scores, len(n_tail)),
            pa.float64(),
        )

    return arrow_udf(sum_transitions, "double")("contexts", "found")


def _padded_log_factors(model: ClassModel) -> np.ndarray:
    """Return the log class factors, zero-padded for transitions into and out of ``_TAIL_CLASS``."""
    return np.pad(model.log_class_factors(), (0, 1))
