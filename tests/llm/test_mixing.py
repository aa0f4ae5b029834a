from collections import Counter

import numpy as np
import pytest

from holdfast.llm.arrays import splitmix64
from holdfast.llm.mixing import mix_sources, permute, allocate_budget
from holdfast.llm.queries import source_weights
from tests.llm.support import (
    documents,
    edge_case_rows,
    sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan


def make_traceable_document(doc_id, n_words, source):
    """Build a document row in which each word encodes its source, doc_id and position."""
    return (
        doc_id,
        "  ".join(f"{source}:{doc_id}:{pos}" for pos in range(n_words)),
        source,
    )


ROWS = [
    *[make_traceable_document(n, 10, "Z") for n in range(10)],
    *[make_traceable_document(n, 100, "a") for n in range(10, 89)],
    *[make_traceable_document(n, 1000, None) for n in (90, 91)],
    (92, None, "é"),
]


def plan(docs, seed=42):
    return mix_sources(docs, source_weights, block_words=32, shard_blocks=16, seed=seed)


def test_allocate_budget_redistributes_excess_within_caps():
    targets = allocate_budget(
        100, np.array([5, 3, 1, 1, 0]), np.array([10, 50, 90, 90, 90])
    )
    assert targets.tolist() == [10, 50, 20, 20, 0]
    assert allocate_budget(100, np.array([1, 1]), np.array([3, 0])).tolist() == [3, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 1000])
def test_permute_returns_each_index_once(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (10, 20)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second != sorted(second)


def reference_mix(targets):
    """Count the words sampled per document, reading each source block by block up to its target."""
    taken = Counter()
    for source_index, (source, target) in enumerate(targets.items()):
        packed = [
            doc_id
            for doc_id, text, doc_source in ROWS
            if doc_source == source
            for _ in words(text)
        ]
        n_full, sampled = len(packed) // 32, []
        for epoch in range(3):
            key = splitmix64(
                splitmix64(np.full(n_full, source_index << 32 | epoch)) + np.uint64(42)
            )
            for block in [
                *permute(np.arange(n_full), np.full(n_full, n_full), key),
                n_full,
            ]:
                sampled += packed[32 * block :][:32]
        taken.update(sampled[:target])
    return taken


def test_mix_matches_reference(spark):
    usage = (
        plan(documents(spark, ROWS))
        .usage()
        .filter("taken > 0")
        .select("doc_id", "taken")
    )
    assert dict(usage.collect()) == reference_mix(
        {"Z": 300, "a": 3700, "é": 0, None: 6000}
    )


def test_sources_meet_targets_and_usage_blocks_and_excerpts_agree(
    spark, many_partitions
):
    docs = documents(spark, ROWS)
    mix = plan(docs)
    usage = mix.usage().collect()
    assert {row.source: (row.source_size, row.target) for row in usage} == {
        "Z": (100, 300),
        "a": (7900, 3700),
        "é": (0, 0),
        None: (2000, 6000),
    }
    assert all(row.taken <= row.size * (1 if row.source == "a" else 3) for row in usage)

    blocks = mix.blocks(docs).collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    by_source = Counter(word.split(":")[0] for word in word_counts.elements())
    assert by_source == {"Z": 300, "a": 3700, "None": 6000}
    by_document = Counter(int(word.split(":")[1]) for word in word_counts.elements())
    assert by_document == {row.doc_id: row.taken for row in usage if row.taken}
    assert sorted(b.shard * 16 + b.slot for b in blocks) == list(range(len(blocks)))
    assert sum(len(block.words) != 32 for block in blocks) == 7
    assert len(set(Counter(b.shard for b in blocks if b.source == "a").values())) > 2

    excerpts = mix.excerpts(docs).collect()
    assert Counter(word for row in excerpts for word in words(row.text)) == word_counts
    assert [row.text for row in excerpts if row.doc_id == 90] == [ROWS[89][1]] * 3


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    baseline, repartitioned, reseeded = (
        sorted_tuples(plan(documents(spark, rows, partitions), seed).usage().collect())
        for rows, partitions, seed in [(ROWS, 1, 1), (ROWS[::-1], 5, 1), (ROWS, 1, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_mix_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "target", "taken", "span", "epoch"
    )
    mix = mix_sources(docs, {None: 1})
    sizes = [
        (doc_id, len(words(text)), len(words(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted_tuples(
        mix.usage().select("doc_id", "size", "taken").collect()
    ) == sorted_tuples(sizes)
    non_empty_rows = [row for row in docs.collect() if words(row.text)]
    assert sorted_tuples(mix.excerpts(docs).collect()) == sorted_tuples(non_empty_rows)


def test_slots_are_not_broadcast(spark):
    assert "Broadcast" not in get_physical_plan(plan(documents(spark, ROWS)).pieces)


def test_empty_input_returns_empty_mix(spark):
    assert plan(documents(spark, [])).usage().collect() == []
