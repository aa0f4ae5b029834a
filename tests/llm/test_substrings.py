import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import packets, repeat_routes
from holdfast.llm.substrings import remove_repeated_spans
from holdfast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
    words,
)

small_alphabet_texts = st.text("abc", max_size=40)


def reference_substring_dedup(rows, width):
    first_occurrence = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        doc_words = words(text)
        for pos in range(len(doc_words) - width + 1):
            first_occurrence.setdefault(
                tuple(doc_words[pos : pos + width]), (doc_id, pos)
            )
    for doc_id, text in rows:
        doc_words, removed_positions = words(text), set()
        for pos in range(len(doc_words) - width + 1 if doc_id is not None else 0):
            if first_occurrence[tuple(doc_words[pos : pos + width])] < (doc_id, pos):
                removed_positions.update(range(pos, pos + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        )
        yield doc_id, len(doc_words), len(removed_positions), deduped_text


def assert_matches_reference(spark, rows, width):
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "version", "n_words"
    )
    actual = (
        remove_repeated_spans(docs, width, shard_bytes=20_000).drop("spans").collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        reference_substring_dedup(rows, width)
    )


@given(small_alphabet_texts, small_alphabet_texts, st.integers(1, 8))
def test_matching_statistics_match_brute_force_search(reference, text, limit):
    actual = SuffixAutomaton(reference.encode()).matching_statistics(
        text.encode(), limit
    )
    for end, (length, first_end) in enumerate(actual, 1):
        longest = max(
            n for n in range(min(end, limit) + 1) if text[end - n : end] in reference
        )
        assert length == longest
        assert first_end == reference.find(text[end - length : end]) + length - 1


def test_removes_duplicate_spans_within_and_across_documents(spark, many_partitions):
    passage = generate_text("passage", 300)
    at_threshold = generate_text("twenty", 20)
    below_threshold = generate_text("nineteen", 19)
    rows = edge_case_rows() + [
        (
            -5,
            f"{generate_text(1, 117)} {passage} {at_threshold} first {below_threshold} first",
        ),
        (2, f"{passage.replace(' ', chr(10))} {generate_text(2, 50)}"),
        (3, f"second {at_threshold} second {below_threshold} second"),
        (4, "echo " * 700),
        (5, f"{generate_text(5, 7)} " * 5),
        (6, passage.upper()),
        (7, " ".join(words(generate_text("long", 30_000))[-25:])),
    ]
    rows += [
        (100 + n, f"{generate_text(n + 10, n % 140)} {generate_text('hot', 55)} end{n}")
        for n in range(900)
    ]
    assert_matches_reference(spark, rows, 20)


@pytest.mark.parametrize("width", [1, 12, 20])
def test_matches_reference_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(60)]
    assert_matches_reference(spark, rows, width)


def test_finds_all_duplicates_when_packets_are_split_during_routing(spark, monkeypatch):
    monkeypatch.setattr(packets, "_FAN_OUT", 3)
    monkeypatch.setattr(repeat_routes, "_TEXT_BYTES_PER_BUCKET", 3000)
    rows = [
        (n, f"{generate_text(n, 90)} {generate_text(n % 25, 40)}") for n in range(80)
    ]
    assert_matches_reference(spark, rows, 20)


def test_spans_are_maximal_and_not_shared_across_duplicate_doc_ids(spark):
    passage = generate_text("passage", 400)
    rows = [(1, passage), (2, f"a b c {passage} d"), (2, generate_text("other", 500))]
    actual = remove_repeated_spans(documents(spark, rows)).collect()
    assert {row.n_words: row.spans for row in actual} == {
        400: [],
        404: [(3, 403)],
        500: [],
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_removes_thousands_of_disjoint_spans_from_long_document(spark):
    passage = generate_text("refrain", 20)
    unique_words = [f"w{i}" for i in range(10_000)]
    docs = documents(
        spark, [(1, " ".join(f"{passage} {word}" for word in unique_words))]
    )
    cleaned = remove_repeated_spans(docs).selectExpr("size(spans)", "text").collect()
    assert cleaned == [(9_999, " ".join([passage, *unique_words]))]
