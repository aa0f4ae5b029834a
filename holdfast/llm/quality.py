"""Quality filtering with heuristic rules, then calibrated logistic regression on hashed n-grams.

A text's features are its words, word bigrams and within-word character n-grams, hashed into a fixed
number of buckets and normalized by word count. Tasks featurize the labelled sample in parallel and
return only their summed gradients. Scoring requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from holdfast.llm import arrays
from holdfast.llm.calibration import fit_platt_scaling, sigmoid
from holdfast.llm.frames import broadcast, map_texts, with_struct_fields
from holdfast.llm.labelled import (
    FeatureBlocks,
    is_calibration_row,
    sample_labelled_docs,
)
from holdfast.llm.sparse_logistic import SparseRows, fit_logistic
from holdfast.llm.words import Words
from holdfast.runtime import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_N_HASH_BUCKETS = 1 << 17
_CHAR_NGRAM_SIZES = (2, 3)
_SCORES_SCHEMA = """struct<
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, quality_logit double, quality double>"""


class QualityModel(NamedTuple):
    """Logistic model with one weight per hash bucket (1 MiB in total).

    ``weights . features + bias`` is the log-odds.
    """

    weights: np.ndarray
    bias: float

    def logits(self, words: Words) -> np.ndarray:
        """Return the log-odds that each text is high quality."""
        word_ids, word_buckets = _hash_word_features(words)
        word_scores = np.bincount(
            word_ids, self.weights[word_buckets], len(words.vocabulary)
        )
        text_ids, bigram_buckets = _hash_bigram_features(words)
        total = words.sum_by_text(word_scores[words.codes])
        total = total + np.bincount(text_ids, self.weights[bigram_buckets], len(total))
        return total / np.maximum(words.lengths, 1) + self.bias


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8192, penalty: float = 0.02
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and calibrate on a 20% holdout.

    At most ``max_rows`` labelled documents are sampled by ID hash and used without truncation.
    Documents that fail the heuristic rules are excluded, since they are rejected regardless of the
    model. Null IDs and labels are ignored, and conflicting labels resolve to the lower value. If
    the training data has only one class, the model predicts that class for every text; with empty
    input, it predicts 0.5.
    """
    untrained = QualityModel(np.zeros(_N_HASH_BUCKETS), 0.0)
    scored = score_quality(
        sample_labelled_docs(docs, labels, "quality", max_rows), untrained
    )
    sample = checkpoint(
        scored.filter(~col("base_failed")).select("doc_id", "text", "label")
    )
    training = sample.filter(~is_calibration_row())
    n_negative, n_positive = training.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    if not n_negative or not n_positive:
        return untrained._replace(
            bias=float(np.log((n_positive + 1) / (n_negative + 1)))
        )

    features = FeatureBlocks(training, SparseRows, _sparse_features)
    uncalibrated = QualityModel(*fit_logistic(features.total, _N_HASH_BUCKETS, penalty))
    held_out = score_quality(sample.filter(is_calibration_row()), uncalibrated)
    margins = held_out.select("quality_logit", "label").toArrow()
    slope, intercept = fit_platt_scaling(
        *(column.to_numpy() for column in margins.columns)
    )
    return QualityModel(
        slope * uncalibrated.weights, slope * uncalibrated.bias + intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the rule counts, the calibrated probability ``quality`` and the ``kept`` flag.

    ``word_chars`` counts the code points in words, ``n_symbols`` the ``SYMBOLS``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by
    8-word windows that occur more than once. ``base_failed`` flags texts with fewer than 20 words
    (including null and empty texts) or more than 30% repeated words. Other texts are kept if
    ``quality`` is at least ``threshold``.

    Each row is scored independently on its full text, regardless of length, so IDs may be null or
    duplicated and identical texts get identical scores. Empty input returns no rows.
    """
    model_bc = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        logits = model_bc.value.logits(words)
        scores = {
            **_rule_counts(texts, words),
            "quality_logit": logits,
            "quality": sigmoid(logits),
        }
        return pa.record_batch(scores).to_struct_array()

    scored = with_struct_fields(docs, map_texts(score_batch, _SCORES_SCHEMA))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their original columns."""
    scored = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter("kept").select("row.*")


def _sparse_features(batch: pa.RecordBatch) -> SparseRows:
    words = Words.of(batch["text"])
    word_ids, word_buckets = _hash_word_features(words)
    word_buckets = word_buckets[np.argsort(word_ids, kind="stable")]
    n_features = np.bincount(word_ids, minlength=len(words.vocabulary))
    feature_offsets = arrays.lengths_to_offsets(n_features)
    text_ids, bigram_buckets = _hash_bigram_features(words)
    bigrams_by_text = np.split(
        bigram_buckets, np.searchsorted(text_ids, np.arange(1, len(words.lengths)))
    )
    indices, values = [], []
    for codes, text_bigram_buckets in zip(
        np.split(words.codes, words.offsets[1:-1]), bigrams_by_text, strict=True
    ):
        text_word_buckets = word_buckets[
            arrays.concat_ranges(feature_offsets[codes], n_features[codes])
        ]
        unique_buckets, counts = np.unique(
            np.concatenate([text_word_buckets, text_bigram_buckets]), return_counts=True
        )
        indices.append(unique_buckets)
        values.append(counts / max(len(codes), 1))
    return SparseRows(
        batch["label"].to_numpy(),
        np.array(list(map(len, indices))),
        np.concatenate(indices, dtype=np.int32),
        np.concatenate(values, dtype=np.float32),
    )


def _hash_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash bucket of each distinct word and its character n-grams."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    padded_vocab = b" ".join([b"", *vocab_bytes, b""]).decode(errors="replace")
    code_points = np.frombuffer(padded_vocab.encode("utf-32-le"), np.uint32)
    char_word_ids = np.cumsum(code_points == ord(" ")) - 1
    char_hashes = arrays.splitmix64(code_points)
    word_ids = [np.arange(len(vocab_bytes))]
    hashes = [words.vocabulary_hashes()]
    for n in _CHAR_NGRAM_SIZES:
        ngram_hashes = arrays.window_hashes(char_hashes, n)
        # An n-gram may start or end with the padding around its word, but has no interior spaces.
        within_word = np.flatnonzero(
            char_word_ids[: len(ngram_hashes)]
            == char_word_ids[n - 2 : n - 2 + len(ngram_hashes)]
        )
        word_ids.append(char_word_ids[within_word])
        hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_ids), _slots(np.concatenate(hashes))


def _hash_bigram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word bigram."""
    starts = words.window_starts(2)
    bigram_hashes = arrays.window_hashes(words.vocabulary_hashes()[words.codes], 2)
    # All repeated-word bigrams share one bucket, so repetition is detected regardless of the word.
    is_repeated = words.codes[starts] == words.codes[starts + 1]
    return words.owners()[starts], np.where(
        is_repeated, 0, _slots(bigram_hashes[starts])
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_N_HASH_BUCKETS - 1)).astype(np.int64)


def _rule_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_bytes, offsets = arrays.string_buffers(words.vocabulary)
    symbol_counts = np.diff(
        arrays.lengths_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[offsets]
    )
    n_words = words.lengths
    n_repeats = _count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": words.sum_by_text(char_counts[words.codes]),
        "n_symbols": words.sum_by_text(symbol_counts[words.codes]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeats,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    codes = encoded.indices.to_numpy()
    text_ids = arrays.lengths_to_segment_ids(lines.value_lengths().to_numpy())
    keys = np.sort((text_ids << 32 | codes)[has_word[codes]])
    return np.bincount(keys[~arrays.is_run_start(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated window.

    Candidate windows are found by hash, then compared word by word to rule out collisions.
    """
    text_ids, starts = words.owners(), words.window_starts(REPEAT_WINDOW)
    hashes = arrays.window_hashes(arrays.splitmix64(words.codes), REPEAT_WINDOW)[starts]
    starts = starts[
        arrays.duplicate_indices(hashes + text_ids[starts].astype(np.uint64))
    ]
    columns = [words.codes[starts + shift] for shift in range(REPEAT_WINDOW)]
    window_keys = np.column_stack([text_ids[starts].astype(np.int32), *columns])
    offsets = np.arange(len(starts) + 1) * window_keys.shape[1] * window_keys.itemsize
    window_ids = (
        arrays.binary_array(window_keys.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return words.sum_by_text(covered)
