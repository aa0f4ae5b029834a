import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import class_model, exchange, neighbours, packets
from holdfast.llm.class_model import score_texts, train_class_model
from holdfast.llm.exchange import Clustering
from tests.llm.support import (
    documents,
    lower,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

END = " "
WORDS_BY_ROLE = [
    [f"{role}{n}" for n in range(6)] for role in ("article", "noun", "verb")
]


def tokens(text):
    return [*words(lower(text)), END]


def get_word_classes(model, vocab):
    known = dict(model.clustering.classes.select("word", "class").collect())
    suffix_classes = model.ending_classes()[
        class_model.suffix_buckets(pa.array(vocab))
    ].tolist()
    return {
        word: known.get(word, fallback)
        for word, fallback in zip(vocab, suffix_classes, strict=True)
    }


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(role) for _ in range(10) for role in WORDS_BY_ROLE)


def test_scores_match_reference_implementation(spark, many_partitions):
    training = [(n, generate_text(n, 80)) for n in range(40)] + edge_case_rows()
    rows = [*training, (50, f"{generate_text(50, 200)} never SEEN")]
    model = train_class_model(
        documents(spark, training), 5, n_passes=2, n_broadcast=100
    )
    counts = Counter(token for _, text in training for token in tokens(text))
    classes = get_word_classes(
        model, list({w for _, text in rows for w in words(lower(text))})
    ) | {END: 0}
    transitions = Counter(
        (classes[a], classes[b])
        for _, text in training
        for a, b in itertools.pairwise([END, *tokens(text)])
    )
    totals = Counter(map(classes.get, counts.elements()))
    n_types = Counter(map(classes.get, counts))

    def probability(previous, token):
        src, dst = classes[previous], classes[token]
        emission = (counts[token] + 0.1) / (
            totals[dst] + 0.1 * (n_types[dst] + (dst > 0))
        )
        return (transitions[src, dst] + 0.1) / (totals[src] + 0.1 * 5) * emission

    actual = score_texts(
        with_conflicting_columns(documents(spark, rows), "score", "tail"), model
    ).collect()
    assert len(actual) == len(rows) and model.n_tokens == counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in actual:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        unigram = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        score = sum(
            math.log10(probability(*pair))
            for pair in itertools.pairwise([END, *doc_tokens])
        )
        assert row[3:] == pytest.approx(
            (unigram, score, 10 ** (-score / len(doc_tokens)))
        )


def test_exchange_learns_parts_of_speech_and_beats_unigram_model(spark):
    model = train_class_model(
        documents(spark, [(n, generate_sentences(n)) for n in range(100)]), 6
    )
    role_classes = [
        set(get_word_classes(model, role).values()) for role in WORDS_BY_ROLE
    ]
    assert all(a.isdisjoint(b) for a, b in itertools.combinations(role_classes, 2))
    held_out = [
        (1, generate_sentences("new")),
        (2, " ".join(sorted(words(generate_sentences("new"))))),
    ]
    fluent, reordered = sorted(score_texts(documents(spark, held_out), model).collect())
    assert reordered.score < fluent.unigram_score < fluent.score
    assert fluent.perplexity < 7


@pytest.mark.parametrize("seed", range(20))
def test_best_classes_maximizes_likelihood(seed):
    rng = np.random.default_rng(seed)
    word_ids = np.concatenate([[0], rng.integers(0, 12, 150), [0]])
    classes = np.append(0, rng.integers(1, 5, 11))

    def count_transitions(class_id):
        class_ids = np.append(classes[:11], class_id)[word_ids]
        return np.bincount(class_ids[:-1] * 6 + class_ids[1:], minlength=36).reshape(
            6, 6
        )

    isolated = count_transitions(5)
    word_counts = isolated[None, 5, :5], isolated[None, :5, 5], isolated[None, 5, 5]
    likelihoods = [
        Clustering(classes, count_transitions(class_id)).likelihood()
        for class_id in range(1, 5)
    ]
    for class_id in range(1, 5):
        (best,) = exchange.best_classes(
            count_transitions(class_id)[:5, :5], np.array([class_id]), *word_counts
        )
        assert likelihoods[best - 1] == pytest.approx(max(likelihoods))


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    def make_text(start, first_role="noun", second_role="verb"):
        return " ".join(
            f"the {n}{first_role}-x is to {n}{second_role}-x it"
            for n in range(start, start + 100)
        )

    # Each of the 70,000 generated words occurs exactly once.
    model = train_class_model(
        documents(spark, [(n, make_text(n)) for n in range(0, 35_000, 100)])
    )
    rows = [(1, make_text(9900)), (2, make_text(9900, "verb", "noun"))]
    fluent, swapped = sorted(score_texts(documents(spark, rows), model).collect())
    assert fluent.unigram_score == pytest.approx(swapped.unigram_score)
    assert 10 * fluent.perplexity < swapped.perplexity


@pytest.mark.parametrize(("max_hot_words", "fan_out"), [(0, 128), (12, 3)])
def test_words_in_all_groups_are_reassigned_to_their_best_class(
    spark, many_partitions, monkeypatch, max_hot_words, fan_out
):
    monkeypatch.setattr(neighbours, "_PAIRS_PER_GROUP", 100)
    monkeypatch.setattr(neighbours, "_HOT_SHARE_OF_GROUP", 0.05)
    monkeypatch.setattr(neighbours, "_MAX_HOT_WORDS", max_hot_words)
    monkeypatch.setattr(neighbours, "_CELLS_PER_MERGE", 10)
    monkeypatch.setattr(packets, "_FAN_OUT", fan_out)
    monkeypatch.setattr(exchange, "_WORDS_PER_STEP", 7)
    rows = [(n, f"{generate_text(n, 30)} so so {'long' * 20}") for n in range(15)] + [
        (15, None)
    ]
    all_tokens = [END, *(token for _, text in rows for token in tokens(text))]
    vocab = sorted(set(all_tokens) - {END})

    def count_transitions(classes):
        class_ids = np.array([classes[token] for token in all_tokens])
        return np.bincount(class_ids[:-1] * 5 + class_ids[1:], minlength=25).reshape(
            5, 5
        )

    def train(n_passes, n_broadcast):
        docs = documents(spark, rows, partitions=2 + n_passes)
        model = train_class_model(docs, 5, n_passes=n_passes, n_broadcast=n_broadcast)
        classes = get_word_classes(model, vocab) | {END: 0}
        assert (model.clustering.transitions == count_transitions(classes)).all()
        return classes

    def is_best_move(word, old, new):
        likelihoods = [
            Clustering(None, count_transitions(old | {word: c})).likelihood()
            for c in range(1, 5)
        ]
        return likelihoods[new[word] - 1] == pytest.approx(max(likelihoods))

    initial = train(0, 1000)
    pass1 = train(1, 10)
    pass2 = train(2, 0)
    for word in vocab:
        assigned_in_pass1 = (
            is_best_move(word, initial, pass1) and pass1[word] == pass2[word]
        )
        assert assigned_in_pass1 or (
            initial[word] == pass1[word] and is_best_move(word, pass1, pass2)
        )


def test_best_classes_breaks_ties_by_lowest_class_id():
    # The corpus is a single one-word text, so all three classes are empty without that word.
    transitions = np.zeros((4, 4))
    transitions[0, 3] = transitions[3, 0] = 1
    boundary_counts = np.array([[1, 0, 0, 0]])
    assert exchange.best_classes(
        transitions, np.array([3]), boundary_counts, boundary_counts, np.array([0])
    ) == [1]


def test_training_stops_early_on_convergence(spark, monkeypatch):
    calls, original_exchange = [], exchange._exchange

    def spy_exchange(*args, **kwargs):
        calls.append(kwargs)
        return original_exchange(*args, **kwargs)

    monkeypatch.setattr(exchange, "_exchange", spy_exchange)
    model = train_class_model(documents(spark, [(1, "a b a b a b")]), 3, n_passes=50)
    assert len(calls) == 2
    assert sorted(get_word_classes(model, ["a", "b"]).values()) == [1, 2]


def test_skewed_tail_word_is_recognized_in_every_document(spark, many_partitions):
    model = train_class_model(
        documents(spark, [(1, "a a rare")]), 3, n_passes=0, n_broadcast=1
    )
    scored = score_texts(
        documents(spark, [(n, "rare " * 100) for n in range(40)]), model
    )
    assert scored.groupBy("n_known", "score").count().drop("score").collect() == [
        (101, 40)
    ]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(documents(spark, []), n_passes=1)
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert math.isfinite(row.score)


@pytest.mark.parametrize("kind", [np.uint8, np.uint16])
def test_sends_one_record_per_group_pair_regardless_of_shared_words(kind):
    layout = neighbours.WordIdLayout(n_groups=3, n_hot=1, n_ids=600)
    word_ids = np.append(
        np.random.default_rng(0).permutation(np.tile(np.arange(3, 600), 5)), 0
    )
    pairs = neighbours.pack_pairs(word_ids, layout)
    classes = np.arange(600).astype(kind)
    classes[:3] = neighbours.BOUNDARY

    def filter_by_group(table, group):
        return table.filter(table["bucket"].to_numpy() == group)

    totals = [
        neighbours._aggregate_cells(
            filter_by_group(pairs, group).to_batches(), layout.pair_post
        )
        for group in range(3)
    ]
    rows = [
        neighbours._pack_group_row(*total, layout).to_pylist()[0] for total in totals
    ]
    messages = pa.Table.from_batches(
        neighbours._build_messages(row, classes[row["bucket"] :: 3], layout)
        for row in rows
    )
    assert len(layout.class_post.open(messages)[0]) == 3 * 3
    for row, (group, cells, _) in zip(rows, totals, strict=True):
        unpacked = neighbours._unpack_group(
            row, filter_by_group(messages, group), layout, kind
        )
        assert unpacked.around.tolist() == classes[cells % 600].tolist()
