import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit

from holdfast.llm import phrase_counts
from holdfast.llm.collocations import mine_collocations
from holdfast.llm.frames import exact_quotient, top_n_per_group
from holdfast.llm.phrase_counts import count_phrases
from holdfast.runtime import create_small_df
from tests.llm.support import edge_case_rows, sorted_tuples, with_conflicting_columns


def generate_small_vocab_text(seed, n_words):
    """Generate text from a tiny vocabulary so that many phrase counts are near any low threshold."""
    rng = random.Random(seed)
    words = rng.choices(
        "a A b c é É d-e f\0".split(), [9, 3, 6, 3, 2, 1, 1, 1], k=n_words
    )
    return "".join(
        word + rng.choice([" "] * 9 + ["\t ", ".", " ,\n", "\x0b?"]) for word in words
    )


ROWS = [
    *[
        (["en", "de", None, "und", ""][n % 5], generate_small_vocab_text(n, 50))
        for n in range(40)
    ],
    *[("odd", text) for _, text in edge_case_rows()],
    *[("one", "new york city")] * 3,
    ("one", "la la la la la"),
    ("mute", "..."),
]


def make_corpus(spark, rows):
    df = create_small_df(spark, rows, "lang string, text string").repartition(3)
    return with_conflicting_columns(
        df, "phrase", "shard", "bucket", "rank", "n_buckets"
    )


def reference_phrase_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + n]))
                    for i in range(len(words) - n + 1)
                )
    return counts


def reference_collocations(rows, min_count, max_words, top_n):
    counts = reference_phrase_counts(rows, max_words)
    by_lang = {}
    candidates = [
        (*key, freq)
        for key, freq in counts.items()
        if freq >= min_count and " " in key[1]
    ]
    for lang, phrase, freq in candidates:
        containing_counts = [
            c[2] for c in candidates if c[0] == lang and f" {phrase} " in f" {c[1]} "
        ]
        if sum(2 * count >= freq for count in containing_counts) == 1:
            words, splits = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = (
                    counts[lang, " ".join(part)] for part in (words[:k], words[k:])
                )
                splits.append((10**6 * freq * freq // (left * right), k, left, right))
            by_lang.setdefault(lang, []).append(
                (-min(splits)[0], -freq, phrase, *min(splits)[2:])
            )
    return [
        (lang, rank, phrase, -freq, left, right, counts[lang, ""], -score)
        for lang, scored in by_lang.items()
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(scored)[:top_n], 1
        )
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"n_shards": 1},
        {"n_shards": 3, "bucket_bytes": 500},
        {"n_shards": 2, "max_slots": 1500},
    ],
    ids=["one shard", "many shards and buckets", "a crowded table"],
)
def test_counts_are_exact_across_shard_settings(spark, settings):
    expected = [
        (*key, n) for key, n in reference_phrase_counts(ROWS, 3).items() if n >= 3
    ]
    actual = count_phrases(make_corpus(spark, ROWS), min_count=3, **settings).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_shares_scans_across_lengths_and_prunes_phrases_with_rare_subphrases(
    spark, monkeypatch
):
    steps, original_totals = [], phrase_counts._totals

    def spy_totals(df, *args):
        steps.append(
            {phrase for row in df.collect() for phrase in row.phrases.split("\n")}
        )
        return original_totals(df, *args)

    monkeypatch.setattr(phrase_counts, "_totals", spy_totals)
    rows = [("en", f"x y z rare{n}" + " " * 5000) for n in range(40)]
    count_phrases(make_corpus(spark, rows), min_count=2, n_shards=3)
    lengths = [{len(phrase.split()) for phrase in step if phrase} for step in steps]
    assert lengths == [{1}, {1, 2}, {1, 2, 3}, {2, 3}, {3}]
    assert {phrase for step in steps for phrase in step if " " in phrase} == {
        "x y",
        "y z",
        "x y z",
    }


@pytest.mark.parametrize(("max_words", "top"), [(3, 12), (4, 10_000)])
def test_ranking_matches_reference_implementation(spark, max_words, top):
    actual = mine_collocations(
        make_corpus(spark, ROWS), 3, max_words, top=top
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_collocations(ROWS, 3, max_words, top)
    )
    assert {row.phrase for row in actual if row.lang == "one"} == {
        "new york city",
        "la la la",
    }


def test_empty_corpus_has_no_collocations(spark):
    assert mine_collocations(make_corpus(spark, [])).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**15
    score = exact_quotient(
        [lit(10**6), lit(freq), lit(freq)], [lit(freq), col("id") + freq]
    )
    assert spark.range(2).select(score).collect() == [(1_000_000,), (999_999,)]


def test_top_n_per_group_is_correct_with_deep_merge_tree(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 70)
    df = session.range(3000).withColumn("group", col("id") % 2)
    top_rows = top_n_per_group(df, ["group"], [desc("id")], 2).collect()
    assert sorted(top_rows) == [(2996, 0, 2), (2997, 1, 2), (2998, 0, 1), (2999, 1, 1)]
