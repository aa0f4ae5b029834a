"""Score toxicity from the per-word marginals of a conditional random field (CRF) tagger.

A text's score is the maximum expected number of toxic words in any sliding window. Benign words in
a long text therefore neither dilute a toxic passage nor accumulate into a false positive. Platt
scaling converts the score to a probability. Scoring requires no shuffle.

With only document-level labels, word labels are derived by weak supervision: a word in a toxic
document is labelled toxic if it or its stem occurs in far more toxic documents than expected by
chance. If annotated spans are available, call ``train_span_tagger`` and ``calibrate`` instead.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, try_divide, when

from holdfast.llm import arrays
from holdfast.llm.calibration import fit_platt_scaling, sigmoid
from holdfast.llm.frames import broadcast, map_texts, with_struct_fields
from holdfast.llm.labelled import is_calibration_row, sample_labelled_docs
from holdfast.llm.span_tagger import (
    SPANS_SCHEMA,
    SpanTagger,
    extract_spans,
    spellings,
    split_words,
    train_span_tagger,
)
from holdfast.llm.words import SMALL_SLICE_BYTES, Words, rebatch_by_text_size
from holdfast.runtime import checkpoint, materialize

PASSAGE_WORDS = 256

_COUNT_SMOOTHING = 0.1
_SCORE_SCHEMA = (
    f"struct<toxic_words double, toxicity double, toxic_spans {SPANS_SCHEMA}>"
)


class ToxicityModel(NamedTuple):
    """A span tagger and the Platt coefficients that map its log toxic word count to log-odds."""

    tagger: SpanTagger
    slope: float
    shift: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8192,
    max_toxic_terms: int = 1 << 16,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and calibrate on a 20% holdout.

    At most ``max_rows`` labelled documents are sampled by id hash and used in full. Null ids and
    labels are ignored, and conflicting labels resolve to the minimum. The ``max_toxic_terms`` most
    significant terms provide the weak word labels. If no term qualifies, as with single-class or
    empty input, all texts get the same score.
    """
    sample = checkpoint(sample_labelled_docs(docs, labels, "toxic", max_rows))
    training = sample.filter(~is_calibration_row())
    examples = _with_weak_label_spans(
        training, select_toxic_terms(training, max_toxic_terms)
    )
    return calibrate(
        train_span_tagger(checkpoint(examples)), sample.filter(is_calibration_row())
    )


def calibrate(tagger: SpanTagger, sample: DataFrame) -> ToxicityModel:
    """Fit Platt scaling for a tagger on a bounded holdout sample of ``text`` and 0/1 ``label``.

    If either class is missing, a text's odds roughly equal its expected number of toxic words.
    """
    scored = score_toxicity(
        sample.select("text", "label"), ToxicityModel(tagger, 1.0, 0.0)
    )
    counts, labels = (
        c.to_numpy() for c in scored.select("toxic_words", "label").toArrow().columns
    )
    return ToxicityModel(
        tagger, *fit_platt_scaling(_smoothed_log_counts(counts), labels)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``toxic_words``, ``toxicity`` (a probability) and ``toxic_spans`` columns.

    ``toxic_words`` is the maximum expected number of toxic words in any window of ``PASSAGE_WORDS``
    words. A span is a run of words with marginals of at least ``threshold``, given as ``start`` and
    exclusive ``end`` code point offsets. Each row is scored independently on its full text, of any
    length, so ids may be null or duplicated and identical texts get identical scores. Null and
    empty texts have no spans and the minimum count of 0. Empty input produces empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        tagger, slope, intercept = broadcast_model.value
        tokenized = split_words(texts)
        marginals = tagger.marginals(tokenized)
        counts = _max_passage_scores(tokenized.words, marginals)
        scores = {
            "toxic_words": counts,
            "toxicity": sigmoid(slope * _smoothed_log_counts(counts) + intercept),
            "toxic_spans": extract_spans(tokenized, marginals, threshold),
        }
        return pa.record_batch(scores).to_struct_array()

    return with_struct_fields(docs, map_texts(score_batch, _SCORE_SCHEMA))


def select_toxic_terms(sample: DataFrame, limit: int) -> pa.Array:
    """Return the words and stems associated with ``label`` 1, most significant first.

    A term's toxic rate must be at least halfway between the base rate and 1. The significance
    threshold uses the Chernoff bound to keep the expected number of false positives among the
    tested terms below one.
    """
    occurrences = sample.select("text", "label").mapInArrow(
        _collect_term_occurrences, "spelling string, context long, clean long"
    )
    contexts = occurrences.groupBy("spelling", "context").agg(
        F.sum("clean").alias("clean")
    )
    class_counts = F.count("context").alias("toxic"), F.sum("clean").alias("clean")
    counts = materialize(contexts.groupBy("spelling").agg(*class_counts), "spellings")
    toxic = col("toxic")
    n = col("toxic") + col("clean")
    base_rate, n_tested = counts.agg(
        try_divide(F.sum(toxic), F.sum(n)), count_if(n > 2)
    ).first()
    if not n_tested or base_rate in (0, 1):
        return pa.array([], pa.string())
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / n / expected_rate)).otherwise(0)
        for count, expected_rate in ((toxic, base_rate), (col("clean"), 1 - base_rate))
    )
    significant = counts.filter(
        (toxic / n >= (1 + base_rate) / 2) & (log_likelihood_ratio > math.log(n_tested))
    )
    top_terms = significant.orderBy(log_likelihood_ratio.desc(), "spelling").limit(
        limit
    )
    return top_terms.toArrow()["spelling"].combine_chunks()


def _collect_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean document frequency and its first context in each toxic text.

    A context is a hash of the previous and next word. Duplicates and near-duplicates of a toxic
    text produce the same contexts, so their terms are counted only once.
    """
    for batch in rebatch_by_text_size(batches, SMALL_SLICE_BYTES):
        tokenized = split_words(batch["text"])
        words = tokenized.words
        has_prev = tokenized.follows()
        hashes = words.vocabulary_hashes()[words.codes]
        text_indices = words.owners()
        prev_hash = np.roll(hashes, 1) * has_prev
        next_hash = np.roll(hashes * has_prev, -1)
        contexts = (arrays.splitmix64(prev_hash) + next_hash).view(np.int64)
        is_toxic = batch["label"].to_numpy()[text_indices] == 1
        for terms in spellings(words.vocabulary):
            encoded = terms.dictionary_encode("encode")
            codes = encoded.indices.to_numpy()[words.codes]
            terms = encoded.dictionary
            first_idx = np.unique(text_indices << 32 | codes, return_index=True)[1]
            toxic_idx = first_idx[is_toxic[first_idx]]
            clean_codes, counts = np.unique(
                codes[first_idx[~is_toxic[first_idx]]], return_counts=True
            )
            for columns in (
                [
                    terms.take(codes[toxic_idx]),
                    contexts[toxic_idx],
                    np.zeros(len(toxic_idx), np.int64),
                ],
                [
                    terms.take(clean_codes),
                    pa.nulls(len(clean_codes), pa.int64()),
                    counts,
                ],
            ):
                rows = pa.record_batch(columns, ["spelling", "context", "clean"])
                yield rows.filter(rows["spelling"].is_valid())


def _with_weak_label_spans(sample: DataFrame, toxic_terms: pa.Array) -> DataFrame:
    broadcast_terms = broadcast(sample.sparkSession, toxic_terms)

    def find_toxic_spans(texts: pa.Array) -> pa.Array:
        tokenized = split_words(texts)
        variants = spellings(tokenized.words.vocabulary)
        is_match = pc.is_in(pa.concat_arrays(variants), broadcast_terms.value).to_numpy(
            zero_copy_only=False
        )
        return extract_spans(
            tokenized,
            is_match.reshape(len(variants), -1).any(axis=0)[tokenized.words.codes],
            1,
        )

    annotated = sample.withColumn("spans", map_texts(find_toxic_spans, SPANS_SCHEMA))
    return annotated.select(
        "text", when(col("label") == 1, col("spans")).alias("spans")
    )


def _max_passage_scores(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return each text's maximum sliding-window sum of marginals.

    Sums use fixed-point arithmetic so that results do not depend on other texts in the batch.
    """
    resolution = 2.0**-30
    prefix_sums = arrays.lengths_to_offsets(
        np.rint(marginals / resolution).astype(np.int64)
    )
    ends = np.minimum(
        np.arange(len(marginals)) + PASSAGE_WORDS, words.offsets[1:][words.owners()]
    )
    max_sums = np.zeros(len(words.lengths))
    non_empty = words.lengths > 0
    max_sums[non_empty] = np.maximum.reduceat(
        prefix_sums[ends] - prefix_sums[:-1], words.offsets[:-1][non_empty]
    )
    return max_sums * resolution


def _smoothed_log_counts(counts: np.ndarray) -> np.ndarray:
    return np.log(counts + _COUNT_SMOOTHING)
