import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, collect_list, shiftleft

from holdfast.llm.components import connected_components
from holdfast.llm.gray_index import GrayIndex, gray_rank
from holdfast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from holdfast.runtime import create_small_df
from tests.llm.support import (
    documents,
    lower,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
    words,
)


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def make_near_duplicate_chain(n_copies):
    """Yield (doc_id, text) rows in which each text differs from the previous one by one word."""
    tokens = generate_text("drift", 900).split()
    for doc_id in range(n_copies):
        tokens[doc_id * 11] = f"edit{doc_id}"
        yield doc_id, " ".join(tokens)


@pytest.mark.parametrize("page_size", [8, 1000])
def test_groups_match_all_pairs_reference(spark, many_partitions, page_size):
    rows = [
        *make_near_duplicate_chain(60),
        *[(100 + n, generate_text(n % 30, 40)) for n in range(40)],
        *edge_case_rows(),
    ]
    rows.append((200, generate_text(0, 40).replace("a", "A").replace(" ", "\n ")))
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    pairs = itertools.combinations(fingerprints, 2)
    groups = reference_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a[1] ^ b[1]).bit_count() <= 2]
    )
    expected = [
        (
            *row,
            min(
                (doc_id for doc_id, _ in groups[row] if doc_id is not None),
                default=None,
            ),
        )
        for row in fingerprints
    ]
    assert any((a[1] ^ b[1]).bit_count() > 2 for a in fingerprints for b in groups[a])

    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    actual = near_duplicate_groups(docs, page_size=page_size).collect()
    assert sorted_tuples(
        (i, bits % 2**64, group) for i, bits, group in actual
    ) == sorted_tuples(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        (5, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (3, generate_text(2, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [3, 3, 9001, 9004, 9005, 9006, 9007, None]
    assert sorted_tuples(deduplicated.select("doc_id").collect()) == sorted_tuples(
        zip(expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_leaves, radius", [(1, 2), (5, 0), (700, 2), (1024, 4)])
def test_gray_index_matches_brute_force_hamming_search(n_leaves, radius):
    rng = np.random.default_rng(n_leaves)
    flips = np.uint64(1) << rng.integers(0, 64, (n_leaves, 2), np.uint64)
    leaves = np.sort(
        rng.choice(rng.integers(0, 2**64, 9, np.uint64), n_leaves) ^ flips.sum(axis=1)
    )
    actual = GrayIndex(leaves).search(leaves, radius, n_leaves)
    expected = np.argwhere(np.bitwise_count(leaves[:, None] ^ leaves) <= radius)
    assert (
        np.concatenate([np.column_stack(pairs) for pairs in actual]).tolist()
        == expected.tolist()
    )


def test_adjacent_values_in_gray_order_differ_by_one_bit(spark):
    patterns = spark.range(64).select(shiftleft("id", 58).alias("bits"))
    ordered = [
        row.bits % 2**64 for row in patterns.orderBy(gray_rank(col("bits"))).collect()
    ]
    assert ordered[0] == 0
    assert {(a ^ b).bit_count() for a, b in itertools.pairwise(ordered)} == {1}


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components = connected_components(
        create_small_df(spark, edges, "left long, right long"), 150
    )
    members = components.groupBy("component").agg(collect_list("node")).collect()
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert {frozenset(nodes) for _, nodes in members} == set(
        map(frozenset, expected.values())
    )
