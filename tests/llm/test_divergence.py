import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.divergence import audit_sources
from holdfast.llm.pattern_tree import PatternTree
from holdfast.runtime import create_small_df
from tests.llm.support import (
    lower,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

ROWS = [
    *[
        ("en", f"s{n % 7 * (n % 3)}", generate_text(n, 10 + 9 * n).title())
        for n in range(40)
    ],
    *[
        (None, [None, "", "é"][n % 3], text)
        for n, (_, text) in enumerate(edge_case_rows())
    ],
    *[("tied", source, "x1y-z w_É") for source in "abc" for _ in range(3)],
    *[("tied", "d", "k j i h")] * 3,
    ("en", "silent", "123 ..."),
    ("rare", "a", "once"),
    ("rare", "b", None),
    *[("alone", "a", "word")] * 3,
]


def make_corpus(spark, rows):
    docs = create_small_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)
    return with_conflicting_columns(
        docs, "term", "item", "value", "rank", "p", "documents"
    )


def reference_divergence(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def smoothed_distribution(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freq[lang].items() if n >= min_documents]
        q = smoothed_distribution(sum(sources.values(), Counter()), vocab)
        for source, counts in sources.items():
            p, others = smoothed_distribution(counts, vocab), set(sources) - {source}
            pairs = {
                name: sum(
                    term_divergences(
                        p, smoothed_distribution(sources[name], vocab)
                    ).values()
                )
                for name in others
            }
            terms = {
                term: score
                for term, score in term_divergences(p, q).items()
                if counts[term] and p[term] > q[term]
            }
            for part, values, limit in ("pair", pairs, None), (
                "term",
                terms,
                top_terms,
            ):
                ordered = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ordered, 1):
                    yield lang, source, part, item, -value, rank


@pytest.mark.parametrize("min_documents", [1, 3])
def test_audit_matches_brute_force_reference(spark, many_partitions, min_documents):
    actual = audit_sources(
        make_corpus(spark, ROWS), min_documents, top_terms=3
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_divergence(ROWS, min_documents, 3)
    )


def test_audit_handles_skewed_prefix_without_range_partitioning(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    samples = np.random.default_rng(0).choice(words, (60, 30))
    # Both large sources use every term once, so all paths begin with the same two nodes.
    rows = [("en", source, " ".join(words)) for source in ("large", "larger")]
    rows += [("en", f"s{i}", " ".join(sample)) for i, sample in enumerate(samples)]
    audit = audit_sources(make_corpus(spark, rows), min_documents=2, top_terms=3)
    assert sorted_tuples(audit.collect()) == sorted_tuples(
        reference_divergence(rows, 2, 3)
    )
    assert "rangepartitioning" not in get_physical_plan(audit)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_corpus(spark, [])).collect() == []


@given(
    st.lists(
        st.sets(st.integers(0, 5), min_size=1).map(sorted), min_size=1, max_size=12
    ),
    st.integers(1, 40),
)
def test_pattern_tree_has_one_node_per_prefix_and_correct_pair_weights(
    paths, batch_size
):
    paths = sorted(paths)
    items = np.concatenate(paths)
    multiplicities = np.arange(1, len(paths) + 1)
    tree = PatternTree(items, np.array(list(map(len, paths))), multiplicities)
    assert len(tree.nodes) == len(
        {tuple(p[: n + 1]) for p in paths for n in range(len(p))}
    )

    actual, expected = Counter(), Counter()
    for batch in tree.ancestry(batch_size):
        assert len(batch[0]) < batch_size + max(map(len, paths))
        for node, ancestor, weight in zip(*batch, strict=True):
            actual[items[ancestor], items[node]] += weight
    for path, multiplicity in zip(paths, multiplicities, strict=True):
        expected.update(dict.fromkeys(itertools.combinations(path, 2), multiplicity))
    assert actual == expected
