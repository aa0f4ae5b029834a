from collections import Counter

import numpy as np
import pytest

from holdfast.llm import neighbours, packets
from holdfast.llm.neighbours import (
    NeighbourTable,
    WordIdLayout,
    assign_word_ids,
    pack_pairs,
)
from holdfast.runtime import create_small_df


def random_token_sequence(n_groups, n_hot=1, n_members=200, tokens_per_group=2000):
    layout = WordIdLayout(n_groups, n_hot, n_members * n_groups)
    rng = np.random.default_rng(n_groups)
    return (
        rng.integers(n_hot * n_groups, layout.n_ids, tokens_per_group * n_groups),
        layout,
    )


def build_neighbour_table(spark, tokens, layout):
    return NeighbourTable(spark.createDataFrame(pack_pairs(tokens, layout)), layout)


def test_hot_word_is_spread_evenly_across_groups():
    tokens, layout = random_token_sequence(n_groups=20, n_hot=2, n_members=5000)
    tokens[::3] = layout.n_groups
    packed = pack_pairs(tokens, layout)
    group_sizes = Counter()
    for i, group in enumerate(packed["bucket"].to_pylist()):
        group_sizes[group] += layout.pair_post.open(packed[i : i + 1])[1].sum()
    assert group_sizes.total() == 2 * len(tokens)
    assert max(group_sizes.values()) < 1.2 * group_sizes.total() / layout.n_groups


def test_packets_per_pass_scale_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(packets, "_FAN_OUT", 8)

    def count_packets(n_groups):
        with build_neighbour_table(spark, *random_token_sequence(n_groups)) as table:
            return table.assign(lambda ids: ids % 7).count()

    assert count_packets(64) <= 8 * count_packets(8)


@pytest.mark.parametrize("fan_out", [3, 128])
def test_assign_propagates_neighbour_class_to_every_cell(
    spark, many_partitions, monkeypatch, fan_out
):
    monkeypatch.setattr(packets, "_FAN_OUT", fan_out)
    tokens, layout = random_token_sequence(n_groups=11, n_hot=3, tokens_per_group=300)
    tokens[::2], tokens[::5], tokens[::7] = 11, 22, 0

    def class_of(ids):
        return np.where(ids < 33, ids // 11, ids % 5)

    def count_class_bigrams(group):
        row_indices = (2 * group.classes[:, None] + np.arange(2)).ravel()
        flat_indices = np.repeat(row_indices, group.lengths) * 5 + group.around
        return np.bincount(flat_indices, group.counts, 50).astype(np.int64)

    with build_neighbour_table(spark, tokens, layout) as table:
        actual = table.total(table.assign(class_of), count_class_bigrams, 50).reshape(
            5, 2, 5
        )
    pairs = class_of(tokens) * 5 + class_of(np.roll(tokens, -1))
    expected = np.bincount(pairs, minlength=25).reshape(5, 5)
    assert (actual[:, 0] == expected).all() and (actual[:, 1] == expected.T).all()


def test_reassign_shuffles_only_messages(spark, monkeypatch, capsys):
    with build_neighbour_table(spark, *random_token_sequence(n_groups=4)) as table:
        messages = table.assign(lambda ids: ids % 7)
        monkeypatch.setattr(neighbours, "materialize", lambda rows, purpose: rows)
        table.reassign(messages, lambda group: group.classes).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_word_ids_put_hot_words_first_and_are_contiguous_per_group(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PAIRS_PER_GROUP", 40)
    monkeypatch.setattr(neighbours, "_MAX_HOT_WORDS", 2)
    counts = {"b": 900, "a" * 100: 900, "c": 800} | {f"rare{n}": 1 for n in range(36)}
    words, layout = assign_word_ids(
        create_small_df(spark, counts.items(), "word string, count long")
    )
    ids = dict(words.select("word", "id").collect())
    # With 39 words plus the boundary token, no word has more than 40 distinct successors.
    assert layout[:2] == (4, 3) and max(ids.values()) < layout.n_ids
    assert (ids.pop("a" * 100), ids.pop("b")) == (4, 8)
    for group in range(4):
        members = sorted(
            word_id // 4 for word_id in ids.values() if word_id % 4 == group
        )
        assert members == list(range(3, 3 + len(members)))
