"""PII detection and redaction, using gradient-boosted trees to classify candidate spans.

The trees are trained with MLlib and compiled to a single SQL expression, so scoring is a
code-generated projection and no Python runs on the executors. Only spans are shuffled.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    expr,
    inline,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.calibration import fit_platt_scaling
from holdfast.llm.frames import document_key, num_partitions_for, temp_column_name
from holdfast.llm.pii_candidates import KINDS, generate_candidate_spans, span_features
from holdfast.runtime import checkpoint

_CALIBRATION_FOLDS = 4
_SPANS_PER_FIT_TASK = 50_000


class RedactionModel(NamedTuple):
    """Calibrated span classifier.

    ``margin`` is a SQL expression over ``span_features``, and ``slope * margin + shift`` is the
    log-odds.
    """

    margin: str
    slope: float
    shift: float

    def probability(self) -> Column:
        """Return the calibrated probability that a candidate span is PII."""
        return 1 / (1 + exp(-(self.slope * expr(self.margin) + self.shift)))


def train_redaction_model(
    annotated: DataFrame, n_trees: int = 12, depth: int = 5, max_spans: int = 200_000
) -> RedactionModel:
    """Train on ``text`` and its ground-truth ``spans`` (``start``, ``end``; null means no spans).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    ``max_spans`` of the candidates not marked ``certain`` are sampled by hash. Those from a quarter
    of the texts are held out for calibration, and the rest train the trees. Without training data,
    the model assigns every candidate probability 0.
    """
    texts = checkpoint(annotated.select(md5("text").alias("key"), "text", "spans"))
    true_spans = (
        texts.select("key", inline("spans")).select("key", "start", "end").distinct()
    )
    features = span_features()
    sample = checkpoint(
        generate_candidate_spans(texts)
        .filter(~col("certain"))
        .join(true_spans.withColumn("label", lit(1.0)), ["key", "start", "end"], "left")
        .orderBy(xxhash64("key", "generator", "start"))
        .limit(max_spans)
        .withColumns(features)
        .select("key", zeroifnull("label").alias("label"), *features)
    )
    is_held_out = pmod(F.hash("key"), lit(_CALIBRATION_FOLDS)) == 0
    training = sample.filter(~is_held_out)
    if not (n_spans := training.count()):
        return RedactionModel("0", 0.0, -np.inf)

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training
    )
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.4, seed=42)
    gbt_model = classifier.fit(
        vectors.repartition(num_partitions_for(n_spans, _SPANS_PER_FIT_TASK))
    )
    margin = trees_as_sql(gbt_model, list(features))
    margins = np.array(
        sample.filter(is_held_out).select(expr(margin), "label").collect()
    )
    return RedactionModel(margin, *fit_platt_scaling(*margins.reshape(-1, 2).T))


def detect_pii(
    docs: DataFrame, model: RedactionModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with each span replaced by a tag like ``<EMAIL>``.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``probability``
    and a ``certain`` flag. Spans are sorted by start, then in ``KINDS`` order. Spans marked
    ``certain`` (well-formed emails, IPv4 addresses, card numbers and international phone numbers)
    are always included. Any other span is included if its probability is at least ``threshold`` and
    no selected span contains it. Overlapping spans are redacted with the tag of the first.

    Null and empty texts have no spans and are left unchanged. IDs may be null or duplicated. Each
    text is redacted in a single pass, regardless of its number of spans. Empty input returns no
    rows.
    """
    key_col = temp_column_name()
    redactions_col = temp_column_name()
    candidates = generate_candidate_spans(
        docs.select(document_key("text").alias("key"), "text")
    )
    detected = _select_spans(candidates, model, threshold).toDF(
        key_col, "spans", redactions_col
    )
    joined = (
        docs.drop("spans")
        .withColumn(key_col, document_key("text"))
        .join(detected, key_col, "left")
    )
    joined = joined.drop(key_col).withColumn("spans", coalesce("spans", array()))
    return joined.withColumn(
        "redacted", _redact(col("text"), col(redactions_col))
    ).drop(redactions_col)


def trees_as_sql(gbt_model: GBTClassificationModel, feature_names: list[str]) -> str:
    """Compile the weighted sum of the model's trees to a SQL expression over ``feature_names``."""

    def compile_node(lines: Iterator[str], weight: float) -> str:
        if not (
            split := re.search(r"If \(feature (\d+) <= (\S+)\)", line := next(lines))
        ):
            return f"{weight * float(line.partition('Predict:')[2]):.17e}D"
        left = compile_node(lines, weight)
        _ = next(lines)
        right = compile_node(lines, weight)
        return f"if({feature_names[int(split[1])]} <= {float(split[2]):.17e}D, {left}, {right})"

    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in gbt_model.trees)
    return " + ".join(map(compile_node, tree_lines, gbt_model.treeWeights))


def _select_spans(
    candidates: DataFrame, model: RedactionModel, threshold: float
) -> DataFrame:
    is_certain = col("certain")
    scored = candidates.withColumns(span_features()).select(
        *("key", "start", "end", "start_byte", "end_byte", "kind", "certain"),
        when(is_certain, 1.0).otherwise(model.probability()).alias("probability"),
        array_position(lit(list(KINDS)), col("kind")).alias("rank"),
    )
    is_accepted = is_certain | (col("probability") >= threshold)
    sort_keys = "start", desc("end"), desc("certain"), desc("probability"), "rank"
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(when(is_accepted, col("end"))).over(preceding_window)
    selected = scored.withColumn("reached", zeroifnull(prev_max_end)).filter(
        is_certain | is_accepted & (col("end") > col("reached"))
    )
    span = struct("start", "rank", "end", "kind", "probability", "certain")
    spans = transform(sort_array(collect_list(span)), lambda s: s.dropFields("rank"))
    output_window = Window.partitionBy("key").orderBy("start", "rank", "end")
    prev_max_end_byte = F.max("end_byte").over(
        output_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = sort_array(
        collect_list(struct("start_byte", "hidden", "end_byte", "kind"))
    )
    with_offsets = selected.withColumn("hidden", zeroifnull(prev_max_end_byte))
    return with_offsets.groupBy("key").agg(
        spans.alias("spans"), redactions.alias("cuts")
    )


def _redact(text: Column, redactions: Column) -> Column:
    """Replace each byte range in ``redactions`` with its tag.

    A redaction's ``hidden`` field is the highest end offset of the preceding redactions. Offsets
    are in bytes because bytes can be indexed directly, whereas locating a code point requires a
    scan from the start of the text.
    """

    def redact_bytes(encoded: Column) -> Column:
        def prefix_with_tag(redaction: Column) -> Column:
            prefix_length = redaction["start_byte"] - redaction["hidden"]
            prefix = substring(encoded, redaction["hidden"] + 1, prefix_length).cast(
                "string"
            )
            return when(
                prefix_length >= 0,
                concat(prefix, lit("<"), upper(redaction["kind"]), lit(">")),
            )

        suffix = substr(encoded, array_max(redactions["end_byte"]) + 1).cast("string")
        return concat(array_join(transform(redactions, prefix_with_tag), ""), suffix)

    # Bind the text as a lambda argument so it is encoded once rather than once per redaction.
    redacted = transform(array(text.cast("binary")), redact_bytes)[0]
    return when(redactions.isNull(), text).otherwise(redacted)
