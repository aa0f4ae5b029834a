"""Word-level span tagging with a linear-chain conditional random field (CRF).

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word's features
are the word itself, its prefixes, its suffix and the two adjacent words. Only features observed
on tagged words get a weight, which keeps the model small and interpretable.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from holdfast.llm import crf
from holdfast.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from holdfast.llm.frames import broadcast
from holdfast.llm.labelled import FeatureBlocks
from holdfast.llm.terms import TokenizedTexts
from holdfast.llm.words import SMALL_SLICE_BYTES, rebatch_by_text_size

SPANS_SCHEMA = "array<struct<start int, end int, probability double>>"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PREFIX_LENGTHS = (3, 4, 5, 7)
_SUFFIX_LENGTH = 3
_MIN_FEATURE_COUNT = 2
_TOLERANCE = 1e-3


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words for tagging."""
    return TokenizedTexts.of(texts, _SEPARATORS)


def spellings(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their prefixes such as ``idio-`` (null where a word is too short)."""
    word_lengths = pc.utf8_length(vocabulary)
    prefixes = []
    for n in _PREFIX_LENGTHS:
        prefix = pc.utf8_slice_codeunits(vocabulary, 0, n)
        prefixes.append(
            _concat_strings(prefix, pc.if_else(pc.greater(word_lengths, n), "-", None))
        )
    return [vocabulary, *prefixes]


class SpanTagger(NamedTuple):
    """A trained CRF. ``weights`` holds the feature weights, the bias and the transition weight."""

    features: pa.Array
    weights: np.ndarray

    def marginals(self, terms: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being in a span, given the whole text."""
        return _Chain.of(terms, self.features).posterior(self.weights).marginals


def train_span_tagger(
    examples: DataFrame, penalty: float = 0.3, max_features: int = 1 << 17
) -> SpanTagger:
    """Train a tagger on all ``examples``, each a ``text`` with ``spans`` (``start``, ``end``).

    Offsets are in code points, and ``end`` is exclusive. A word is tagged if it starts within a
    span; null spans tag nothing. Of the features observed on at least two tagged words, the
    ``max_features`` most frequent are kept, with ties broken by byte order. ``penalty`` is the L2
    regularization strength. The examples are scanned twice. If they contain no tagged words, the
    model never predicts a span.
    """
    features, feature_counts, n_tagged, n_words = _select_features(
        examples, max_features
    )
    initial_weights = np.append(
        np.zeros(len(features)), [math.log((n_tagged + 1) / (n_words + 2)), 0]
    )
    if not n_tagged:
        return SpanTagger(features, np.array([-math.inf, 0]))
    broadcast_features = broadcast(examples.sparkSession, features)

    def featurize(batch: pa.RecordBatch) -> _Chain:
        terms = split_words(batch["text"])
        return _Chain.of(
            terms, broadcast_features.value, _spans_to_tags(terms, batch["spans"])
        )

    blocks = FeatureBlocks(examples.select("text", "spans"), _Chain, featurize)
    l2_penalties = np.append(np.full(len(features), penalty), [0, penalty])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = blocks.total(lambda chain: chain.loss_and_gradient(weights))
        return (
            sums[0] + l2_penalties @ weights**2 / 2,
            sums[1:] + l2_penalties * weights,
        )

    # Estimate curvature from the observed feature counts on tagged words, which are close to the
    # expected counts at the optimum.
    curvatures = np.append(feature_counts, [n_tagged, n_tagged]) + l2_penalties
    return SpanTagger(
        features, crf.minimize(objective, initial_weights, curvatures, _TOLERANCE)
    )


def extract_spans(
    terms: TokenizedTexts, probabilities: np.ndarray, threshold: float
) -> pa.Array:
    """Return each text's runs of words at or above ``threshold``, with their max probability."""
    tagged_idx = np.flatnonzero(probabilities >= threshold)
    continues_span = (np.diff(tagged_idx, prepend=-2) == 1) & terms.follows()[
        tagged_idx
    ]
    run_starts = np.flatnonzero(~continues_span)
    run_ends = np.flatnonzero(~np.roll(continues_span, -1))
    list_offsets = np.searchsorted(tagged_idx[run_starts], terms.words.offsets)
    byte_offsets = (
        terms.starts[tagged_idx[run_starts]],
        terms.ends[tagged_idx[run_ends]],
    )
    text_starts = terms.bounds[lengths_to_segment_ids(np.diff(list_offsets))]
    *endpoints, text_starts = terms.code_points(np.stack([*byte_offsets, text_starts]))
    fields = [(endpoint - text_starts).astype(np.int32) for endpoint in endpoints]
    fields.append(
        np.maximum.reduceat(probabilities[tagged_idx], run_starts).astype(float)
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return pa.ListArray.from_arrays(list_offsets, spans)


class _Chain(NamedTuple):
    """A batch of texts concatenated into one linear chain.

    ``slots`` has one column of feature indices per distinct word. Its last two rows hold the
    context features that the word contributes to the next and previous word, respectively.
    Features that are not in the model have index -1.
    """

    codes: np.ndarray
    follows: np.ndarray
    slots: np.ndarray
    tags: np.ndarray | None

    @classmethod
    def of(
        cls, terms: TokenizedTexts, features: pa.Array, tags: np.ndarray | None = None
    ) -> "_Chain":
        names = _feature_names(terms.words.vocabulary)
        feature_idx = pc.fill_null(
            pc.index_in(pa.concat_arrays(names), features), -1
        ).to_numpy()
        return cls(
            terms.words.codes,
            terms.follows(),
            feature_idx.reshape(len(names), -1),
            tags,
        )

    def posterior(self, weights: np.ndarray) -> crf.Posterior:
        return crf.forward_backward(
            self._emissions(weights), weights[-1] * self.follows
        )

    def loss_and_gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of the tags and its gradient as one vector."""
        emissions = self._emissions(weights)
        posterior = crf.forward_backward(emissions, weights[-1] * self.follows)
        n_pairs = np.count_nonzero(self.tags & np.roll(self.tags, 1) & self.follows)
        loss = (
            posterior.log_partition - emissions[self.tags].sum() - weights[-1] * n_pairs
        )
        residuals = posterior.marginals - self.tags
        residual_sums = _sum_by_feature(
            self.codes, self.follows, residuals, self.slots.shape
        )
        feature_grad = np.bincount(
            self.slots.ravel() + 1, residual_sums.ravel(), len(weights) - 1
        )[1:]
        transition_grad = posterior.pair_marginals[self.follows].sum() - n_pairs
        return np.concatenate(
            [[loss], feature_grad, [residuals.sum(), transition_grad]]
        )

    def _emissions(self, weights: np.ndarray) -> np.ndarray:
        *word_weights, next_weights, prev_weights = np.append(weights[:-2], 0)[
            self.slots
        ]
        emissions = (sum(word_weights) + weights[-2])[self.codes]
        emissions[1:] += next_weights[self.codes[:-1]] * self.follows[1:]
        emissions[:-1] += prev_weights[self.codes[1:]] * self.follows[1:]
        return emissions


def _feature_names(vocabulary: pa.Array) -> list[pa.Array]:
    suffix = _concat_strings("-", pc.utf8_slice_codeunits(vocabulary, -_SUFFIX_LENGTH))
    return [
        *spellings(vocabulary),
        suffix,
        _concat_strings(vocabulary, " _"),
        _concat_strings("_ ", vocabulary),
    ]


def _sum_by_feature(
    codes: np.ndarray, follows: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum per-word ``values`` by feature, in the same layout as ``_feature_names``."""
    n_templates, vocab_size = shape
    word_sums = np.bincount(codes, values, vocab_size)
    next_sums = np.bincount(codes[:-1], values[1:] * follows[1:], vocab_size)
    prev_sums = np.bincount(codes[1:], values[:-1] * follows[1:], vocab_size)
    return np.stack([*[word_sums] * (n_templates - 2), next_sums, prev_sums])


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[pa.Array, np.ndarray, int, int]:
    """Return the selected features, their counts, and the tagged and total word counts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SMALL_SLICE_BYTES):
            terms = split_words(batch["text"])
            words = terms.words
            tags = _spans_to_tags(terms, batch["spans"])
            names = _feature_names(words.vocabulary)
            shape = len(names), len(words.vocabulary)
            batch_counts = (
                _sum_by_feature(words.codes, terms.follows(), tags, shape)
                .ravel()
                .astype(np.int64)
            )
            yield pa.record_batch(
                {"name": pa.concat_arrays(names), "n": batch_counts}
            ).filter(batch_counts > 0)
            # Sentinel rows carry the two totals. No feature shares their names or has a higher
            # count, so they sort first.
            yield pa.record_batch(
                {"name": ["", " "], "n": [len(tags), int(tags.sum())]}
            )

    partial_counts = examples.select("text", "spans").mapInArrow(
        count_features, "name string, n long"
    )
    counts = partial_counts.groupBy("name").agg(F.sum("n").alias("n"))
    candidates = counts.filter(
        (col("n") >= _MIN_FEATURE_COUNT) | col("name").isin("", " ")
    )
    top_features = (
        candidates.orderBy(desc("n"), "name").limit(max_features + 2).toArrow()
    )
    names = top_features["name"].combine_chunks()
    feature_counts = top_features["n"].to_numpy()
    n_words, n_tagged = feature_counts[:2].tolist() or (0, 0)
    return names[2:], feature_counts[2:], n_tagged, n_words


def _spans_to_tags(terms: TokenizedTexts, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that start within one of their text's ``spans``."""
    text_bounds = terms.code_points(terms.bounds)
    word_starts = terms.code_points(terms.starts)
    row_idx = lengths_to_segment_ids(pc.fill_null(spans.value_lengths(), 0).to_numpy())
    flat_spans = spans.flatten()
    endpoints = [
        pc.struct_field(flat_spans, name).to_numpy(False) for name in ("start", "end")
    ]
    is_valid = endpoints[0] < endpoints[1]
    text_starts = text_bounds[row_idx[is_valid]]
    text_ends = text_bounds[row_idx[is_valid] + 1]
    start_counts, end_counts = (
        np.bincount(
            np.searchsorted(
                word_starts,
                np.clip(text_starts + endpoint[is_valid], text_starts, text_ends),
            ),
            minlength=len(word_starts) + 1,
        )
        for endpoint in endpoints
    )
    return lengths_to_offsets(start_counts - end_counts)[1:-1] > 0


def _concat_strings(first: pa.Array | str, second: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(first, second, "")
