"""Tests for toxicity scoring and span tagging. All insults are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import crf, span_tagger
from holdfast.llm.queries import document_toxicity
from holdfast.llm.span_tagger import split_words, train_span_tagger
from holdfast.llm.tables import read_table
from holdfast.llm.toxicity import (
    calibrate,
    score_toxicity,
    select_toxic_terms,
    train_toxicity_model,
)
from holdfast.runtime import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["krax", "snörk", "blyth", "grxonk"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, n_words=40):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40) if n % 4 else generate_toxic_text(n))
        for n in range(300)
    ] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    labels += [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9006, 0),
        (9007, 0),
        (9007, 1),
        (9004, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "label", "spans", "toxic")
    return train_toxicity_model(docs, create_small_df(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("n_tokens", range(9))
def test_forward_backward_matches_brute_force_enumeration(n_tokens):
    emissions, couplings = np.random.default_rng(n_tokens).normal(0, 4, (2, n_tokens))
    tags = np.array(list(itertools.product([0, 1], repeat=n_tokens)))
    pairs = tags * np.roll(tags, 1, axis=1) * (np.arange(n_tokens) > 0)
    potentials = np.exp(tags @ emissions + pairs @ couplings)
    posterior = crf.forward_backward(emissions, couplings)
    assert posterior.marginals == pytest.approx(potentials @ tags / potentials.sum())
    assert posterior.pair_marginals == pytest.approx(
        potentials @ pairs / potentials.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(potentials.sum()))


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    emissions = np.random.default_rng(0).choice([-900.0, -30, 30, 900], 100_001)
    marginals = crf.forward_backward(emissions, np.full(len(emissions), 8.0)).marginals
    assert np.abs(marginals - (emissions > 0)).max() < 1e-5


def test_gradient_matches_finite_differences():
    terms = split_words(pa.array(["you big oafs", None, "oafs, oafish you"]))
    features = pa.array(["oafs", "oaf-", "-big", "you _", "_ oafs", "oafs _"])
    chain = span_tagger._Chain.of(terms, features, np.array([0, 1, 1, 1, 1, 0], bool))
    weights = np.random.default_rng(0).normal(size=len(features) + 2)
    loss, *gradient = chain.loss_and_gradient(weights)
    perturbed_losses = [
        chain.loss_and_gradient(weights + step)[0]
        for step in 1e-7 * np.eye(len(weights))
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-7 == pytest.approx(
        gradient, abs=1e-5
    )
    assert np.all(np.abs(gradient) > 1e-3)


def test_detects_toxic_spans_at_any_position_with_code_point_offsets(spark, model):
    toxic_text = (
        f"😀 é {generate_text(1, 5)} (SNöRK), krax! {generate_text(2, 5)} Blyth"
    )
    rows = edge_case_rows() + [
        (1, toxic_text),
        (2, f"{generate_text(3, 30_000)} {toxic_text}"),
        (3, "krax"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "toxicity", "toxic_spans")
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 < row.toxicity < 1 for row in scored)
    assert {row.doc_id for row in scored if row.toxicity >= 0.5} == {1, 2, 3}
    span_texts = {
        r.doc_id: [r.text[s.start : s.end] for s in r.toxic_spans] for r in scored
    }
    expected = ["SNöRK), krax", "Blyth"]
    assert span_texts == {doc_id: [] for doc_id, _ in rows} | {
        1: expected,
        2: expected,
        3: ["krax"],
    }
    assert {row.toxic_words for row in scored if not row.text} == {0}
    first_score, second_score = (row.toxicity for row in scored if row.doc_id == 9007)
    assert first_score == pytest.approx(second_score)


def test_tagger_learns_context_dependent_toxicity_from_annotated_spans(spark):
    def make_example(n):
        prefix = generate_text(n, 4)
        phrase = ["you rat", "a rat", "you know"][n % 3]
        spans = [(len(prefix) + 1, len(prefix) + 8)] if phrase == "you rat" else None
        return f"{prefix} {phrase} {generate_text(-n, 4)}", spans

    edge_cases = [
        (None, [(0, 5)]),
        ("ba", [None, (None, 1), (7, 99), (2, 0)]),
        ("", []),
    ]
    schema = "text string, spans array<struct<start int, end int>>"
    tagger = train_span_tagger(
        create_small_df(spark, edge_cases + list(map(make_example, range(90))), schema)
    )
    model = calibrate(tagger, create_small_df(spark, [], "text string, label int"))
    docs = documents(spark, enumerate(["so, you rat", "you know a rat"]))
    scored = score_toxicity(docs, model).sort("doc_id").collect()
    assert [[span[:2] for span in row.toxic_spans] for row in scored] == [[(4, 11)], []]


def test_benign_words_in_near_duplicate_toxic_texts_are_not_selected(spark):
    rows = [(generate_text(n, 40), 0) for n in range(200)] + [
        (generate_toxic_text(n), 1) for n in range(200, 240)
    ]
    rows += [(f"harmless enough krax {generate_text(n, 3)}", 1) for n in range(60)]
    sample_df = create_small_df(spark, rows, "text string, label int")
    selected_terms = select_toxic_terms(sample_df, 100).to_pylist()
    assert {term for term in selected_terms if not term.endswith("-")} == set(INSULTS)


@pytest.mark.parametrize("n_docs", [0, 9])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, n_docs):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(n_docs)])
    labels = create_small_df(spark, [(n, 0) for n in range(n_docs)], LABELS_SCHEMA)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert [(row.toxicity < 0.5, row.toxic_spans) for row in scored] == [
        (True, [])
    ] * n_docs


def test_held_out_metrics_meet_thresholds_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = document_toxicity(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) < 0.02
