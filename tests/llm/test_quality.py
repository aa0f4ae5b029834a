import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.llm import labelled, quality
from holdfast.llm.calibration import fit_platt_scaling, sigmoid
from holdfast.llm.quality import drop_low_quality, score_quality, train_quality_model
from holdfast.llm.tables import read_table
from holdfast.llm.words import Words
from holdfast.runtime import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def model(spark, medium_data):
    labels = read_table(spark, medium_data, "labels").filter("doc_id % 3 > 0")
    return train_quality_model(read_table(spark, medium_data, "documents"), labels)


def test_rule_counts_match_reference(spark, model):
    phrase = generate_text("nine", 9)
    rows = edge_case_rows() + [
        (1, "a b\n\n \na b\na b \n \n<#$é>|"),
        (2, "x " * 9),
        (3, f"{phrase} {generate_text(3, 42)} {phrase}"),
        (4, f"{phrase} {generate_text(3, 41)} {phrase}"),
        (5, generate_text(5, 19)),
        (6, generate_text(5, 20)),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS"), model
    )
    actual = scored.select("doc_id", *COUNT_COLUMNS).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert {row.doc_id for row in actual if not row.base_failed} == {
        3,
        6,
        9006,
        9007,
        None,
    }
    assert scored.filter("base_failed AND kept").isEmpty()


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data, model):
    labels = read_table(spark, medium_data, "labels").filter("doc_id % 3 = 0")
    scored = score_quality(read_table(spark, medium_data, "documents"), model)
    joined = scored.join(
        labels.select("doc_id", col("quality").alias("truth")), "doc_id"
    )
    rows = joined.filter("NOT base_failed").collect()
    assert {row.truth for row in rows} == {0, 1}
    assert np.mean([row.kept == row.truth for row in rows]) >= 0.98
    assert np.mean([(row.quality - row.truth) ** 2 for row in rows]) < 0.02


def test_predictions_are_independent_of_training_task_count(
    spark, medium_data, model, monkeypatch
):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    monkeypatch.setattr(labelled, "_ROWS_PER_TASK", 1 << 20)
    single_task_model = train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    single_task, multi_task = (
        score_quality(docs, m).sort("doc_id").collect()
        for m in (single_task_model, model)
    )
    assert [row.kept for row in single_task] == [row.kept for row in multi_task]
    assert [row.quality for row in single_task] == pytest.approx(
        [row.quality for row in multi_task], abs=1e-4
    )


def test_features_are_unigrams_bigrams_and_character_ngrams():
    tokens = "né no no non né".split()
    char_ngrams = [
        f" {w} "[i : i + n]
        for w in tokens
        for n in (2, 3)
        for i in range(len(w) + 3 - n)
    ]
    counts = Counter([*zip(tokens), *itertools.pairwise(tokens), *char_ngrams])
    batch = pa.record_batch({"text": [" ".join(tokens)], "label": [1.0]})
    features = quality._sparse_features(batch)
    assert sorted(features.values * len(tokens)) == pytest.approx(
        sorted(counts.values())
    )
    weights = np.random.default_rng(0).normal(size=1 << 17)
    (logit,) = quality.QualityModel(weights, 0.0).logits(Words.of(batch["text"]))
    assert logit == pytest.approx(weights[features.columns] @ features.values)


def test_detects_repetition_of_out_of_vocabulary_words(spark):
    def repeat_words(text):
        """Deliberately corrupt the text by repeating each word three times."""
        return " ".join(f"{word} {word} {word}" for word in words(text))

    rows = [
        (n, generate_text(n, 60) if n % 3 else repeat_words(generate_text(n, 20)))
        for n in range(150)
    ]
    labels = create_small_df(
        spark, [(n, int(n % 3 > 0)) for n in range(150)], LABELS_SCHEMA
    )
    model = train_quality_model(documents(spark, rows), labels)
    oov_text = " ".join(f"x{n}" for n in range(30))
    scored = score_quality(
        documents(spark, [(1, oov_text), (2, repeat_words(oov_text))]), model
    )
    predictions = scored.select("doc_id", "base_failed", "kept").collect()
    assert sorted(predictions) == [(1, False, True), (2, False, False)]


def test_drop_low_quality_preserves_input_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "kept", "quality", "label"
    )
    labels = create_small_df(spark, [(9007, None), (None, 0), (9001, 0)], LABELS_SCHEMA)
    filtered = drop_low_quality(docs, train_quality_model(docs, labels))
    assert sorted_tuples(filtered.collect()) == sorted_tuples(
        docs.filter("length(text) > 100").collect()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = train_quality_model(docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, model).collect() == []


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = rng.random(50_000) < sigmoid(3 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)
    assert np.isfinite(fit_platt_scaling(margins, margins > 0)).all()
    assert fit_platt_scaling(margins, np.ones(50_000)) == (1, 0)
