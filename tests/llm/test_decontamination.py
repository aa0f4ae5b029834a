import math
import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.arrays import lengths_to_segment_ids
from holdfast.llm.decontamination import drop_contaminated, find_leaks
from holdfast.llm.queries import benchmark_leaks
from holdfast.llm.tables import read_table
from holdfast.llm.wand import Bm25Index, CollectionStats
from holdfast.runtime import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def occurrences(term_lists):
    return lengths_to_segment_ids(list(map(len, term_lists))), np.concatenate(
        term_lists
    )


def build_index(entries, n_terms, threshold):
    doc_freqs = np.bincount(
        np.concatenate(list(map(np.unique, entries))), minlength=n_terms
    )
    stats = CollectionStats(len(entries), np.mean(list(map(len, entries))), doc_freqs)
    return Bm25Index(*occurrences(entries), stats, threshold)


def reference_bm25_search(entries, queries, threshold):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(entry) / avg_length)))
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(query)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                yield (query_id, entry_id), score


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_retrieval_matches_brute_force_search(threshold, monkeypatch):
    monkeypatch.setattr("holdfast.llm.wand._POSTINGS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(75)]
    queries = [rng.zipf(1.3, 40) % 200 for _ in range(150)] + entries
    expected = dict(reference_bm25_search(entries, queries, threshold))
    batches = build_index(entries, 200, threshold).retrieve(*occurrences(queries))
    hits = [hit for batch in batches for hit in zip(*batch, strict=True)]
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_query_skips_most_postings():
    rng = np.random.default_rng(0)
    entries = rng.zipf(1.1, (5000, 30)) % 100_000
    terms = np.unique(rng.zipf(1.1, 128) % 100_000)
    n_postings = sum(len(np.intersect1d(entry, terms)) for entry in entries)
    assert (
        build_index(list(entries), 100_000, 0.5).n_leading(terms).sum()
        < n_postings / 20
    )


def reference_leaks(words, items):
    """Compute the expected leaks, assuming each question and answer is indexed as one chunk."""
    starts = range(0, max(len(words) - 64, 1), 64)
    best = {}
    chunks = [field for item in items for field in item]
    for (query_id, chunk_id), score in reference_bm25_search(
        chunks, [words[s:][:128] for s in starts], 0.5
    ):
        question, answer = items[chunk_id // 2]
        item, start = question + answer, starts[query_id]
        context = (
            f" {' '.join(words[max(start - len(item), 0) : start + 128 + len(item)])} "
        )
        match_starts = [
            i
            for i in range(len(item) - 3)
            if f" {' '.join(item[i : i + 4])} " in context
        ]
        covered = {i + k for i in match_starts for k in range(4)}
        n_in_question = sum(i < len(question) for i in covered)
        coverage = n_in_question / len(question), (len(covered) - n_in_question) / len(
            answer
        )
        if len(covered) >= 10 and max(coverage) >= 0.5:
            best[chunk_id // 2] = max(
                best.get(chunk_id // 2, ()), (len(covered), coverage, score)
            )
    return [
        (item, score, *coverage) for item, (_, coverage, score) in sorted(best.items())
    ]


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
def test_leaks_of_edited_items_match_reference_across_shard_sizes(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (generate_text(f"q{n}", 12 + n).split(), generate_text(f"a{n}", 11).split())
        for n in range(30)
    ]
    texts = []
    for n in range(120):
        item_words = [*items[n % 30][0], *items[n % 30][1]]
        edited = [
            word if rng.random() > 0.12 else "other"
            for word in item_words[rng.randrange(20) :]
        ]
        texts.append(
            generate_text(n, rng.randrange(200)).split()
            + edited
            + generate_text(-n, 30).split()
        )
    item_rows = [(n, *map(" ".join, fields)) for n, fields in enumerate(items)]
    docs = create_small_df(spark, enumerate(map(" ".join, texts)), "n int, text string")
    actual = find_leaks(
        docs, create_small_df(spark, item_rows, ITEMS_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    assert 30 < sum(row.contaminated for row in actual) < 115
    for row in actual:
        assert row.leaks == list(
            map(pytest.approx, reference_leaks(texts[row.n], items))
        )


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
def test_detects_injected_items_without_flagging_clean_documents(spark, shard_bytes):
    items = [
        (n, generate_text(f"q{n}", 30), generate_text(f"a{n}", 12)) for n in range(20)
    ]
    items += [
        (20, generate_text("essay", 400), None),
        (21, None, None),
        (22, "ba", "ce"),
        items[1],
    ]
    (_, q1, a1), (_, q2, a2), (_, q3, _), (_, q4, a4), (_, q5, a5) = items[1:6]
    edited = " ".join(
        "other" if i % 10 == 9 else w for i, w in enumerate(f"{q4} {a4}".split())
    )
    rows = edge_case_rows() + [
        (1, f"{generate_text(1, 20_000)} {q1} {a1}"),
        (
            2,
            f"{generate_text(2, 110)} {q2.upper()}?\n\n({a2}) {generate_text(3, 200)} {q1} {a1}",
        ),
        (3, f"{q3} {generate_text(4, 100)}"),
        (4, edited),
        (5, " ".join(sorted(f"{q5} {a5}".split()))),
        (6, f"{generate_text(6, 33)} {items[20][1]}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "leaks", "item_id")
    actual = find_leaks(
        docs, create_small_df(spark, items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    leaks = {row.doc_id: row.leaks for row in actual if row.contaminated}
    assert len(actual) == len(rows)
    item_ids = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids == {1: [1], 2: [1, 2], 3: [3], 4: [4], 6: [20]}
    assert leaks[1][0] == pytest.approx((1, 1, 1, 1))
    assert leaks[3][0][2:] == (1, 0)
    assert leaks[6][0][2:] == (1, None)


def test_drop_contaminated_handles_empty_inputs(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "contaminated")
    for items in [], [(None, None, "")]:
        clean_docs = drop_contaminated(
            docs, create_small_df(spark, items, ITEMS_SCHEMA)
        )
        assert sorted_tuples(clean_docs.collect()) == sorted_tuples(docs.collect())
    items = create_small_df(spark, [(1, generate_text(1, 30), "x")], ITEMS_SCHEMA)
    assert drop_contaminated(documents(spark, []), items).collect() == []


def test_detects_all_verbatim_leaks_in_sample_data(spark, medium_data):
    items = read_table(spark, medium_data, "benchmark").collect()
    docs = read_table(spark, medium_data, "documents").collect()
    verbatim = {
        (d.doc_id, item.item_id) for d in docs for item in items if item.text in d.text
    }
    rows = benchmark_leaks(spark, medium_data).collect()
    detected = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert verbatim and verbatim <= detected
    assert len(detected) <= 1.2 * len(verbatim)
