"""Tests for URL tokenization and classification. All URLs are synthetic."""

import itertools
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm import urls
from holdfast.llm.queries import URL_RULES, resolve_tokenizer_file, url_verdicts
from holdfast.llm.url_examples import generate_synthetic_urls
from holdfast.runtime import create_small_df
from tests.llm.support import sorted_tuples, with_conflicting_columns

BENIGN_WORDS = "garden library school recipe museum travel".split()
SPAM_WORDS = "lucky bonus spin winner cheap prize".split()
LABELS_SCHEMA = "url string, blocked boolean"
WORD_COUNTS = {"a": 50, "ab": 7, "ba": 20, "abb": 3, "c": 1}


@pytest.fixture(scope="module")
def lexicon(spark):
    texts = [
        (f"{', '.join(BENIGN_WORDS).title()}! {' '.join(SPAM_WORDS)} win inner",),
        (None,),
    ]
    return urls.build_lexicon(create_small_df(spark, texts, "text string"))


def make_pages(spark, page_urls):
    return create_small_df(
        spark, [(None, url) for url in page_urls], "page_id long, url string"
    )


def classify_pages(pages, labels, lexicon, rules=()):
    tokenized = urls.tokenize_urls(pages, lexicon)
    return urls.classify_urls(
        pages, tokenized, urls.train_url_model(labels, lexicon), rules
    )


def splits(text):
    yield from [[text]] if text else [[]]
    for pos in range(1, len(text)):
        yield from ([text[:pos], *rest] for rest in splits(text[pos:]))


@given(st.text("abc", max_size=9))
def test_segment_returns_maximum_likelihood_split(text):
    def log_likelihood(words):
        return sum(
            math.log(WORD_COUNTS.get(word, 26.0 ** -len(word)) / 100) for word in words
        )

    segments = urls.segment(text, WORD_COUNTS, 100)
    assert "".join(segments) == text
    assert log_likelihood(segments) == pytest.approx(
        max(map(log_likelihood, splits(text)))
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark, lexicon):
    long_name = "q" * 5000
    cases = [
        (
            "https://WWW.Example.ORG/en/12?a#b",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org?x=/es/", "example.org", "", None),
        ("http://É.com/DE/\n#/de/", "É.com", "/DE/\n", None),
        ("a?b://com/de/c://d", "com", "/de/c://d", "com/de/"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        (f"http://{long_name}/{long_name}", long_name, f"/{long_name}", None),
        *[(url, "", "", None) for url in ("example.org/es/", "", None)],
    ]
    pages = with_conflicting_columns(
        make_pages(spark, [case[0] for case in cases]), "host", "rule", "verdict"
    )
    classified_df = classify_pages(
        pages, create_small_df(spark, [], LABELS_SCHEMA), lexicon, URL_RULES
    )
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted_tuples(row[:4] for row in actual) == sorted_tuples(cases)
    assert {row.rule for row in actual if row.verdict == "block"} == {
        "example.org/en/1",
        "com/de/",
    }


def test_classifies_unseen_hosts_by_host_words(spark, lexicon):
    names = [
        "".join(pair)
        for vocabulary in (BENIGN_WORDS, SPAM_WORDS)
        for pair in itertools.permutations(vocabulary, 2)
    ]
    train_df, test_df = (
        make_pages(spark, [f"http://{n}.test/x" for n in names[k::2]]) for k in (0, 1)
    )
    labels = train_df.withColumn("blocked", col("url").rlike("|".join(SPAM_WORDS)))
    actual = classify_pages(test_df, labels, lexicon).collect()
    assert len(actual) == 30
    for row in actual:
        assert set(row.host_words[:2]) <= set(
            SPAM_WORDS if row.verdict == "block" else BENIGN_WORDS
        )


def test_posterior_matches_reference_naive_bayes(spark, lexicon):
    labels = [
        ("x://luckyspin/win", True),
        ("x://cheaptravel", True),
        ("x://cheaptravel?", False),
    ]
    labels += [
        ("x://travel/win/win", False),
        ("x://garden", None),
        (None, False),
        ("x://", False),
    ]
    blocked_counts = Counter("lucky spin /win cheap travel".split())
    allowed_counts = Counter("travel /win /win".split())

    def likelihood(counts):
        smoothing = 0.2 * counts.total() / 8
        tokens = ["cheap", "travel", "travel", "/win"]
        return math.prod(
            (counts[token] + smoothing) / (counts.total() + 5 * smoothing)
            for token in tokens
        )

    page = make_pages(spark, ["x://cheaptravel.travel.museum/win"])
    (actual,) = classify_pages(
        page, create_small_df(spark, labels, LABELS_SCHEMA), lexicon
    ).collect()
    assert actual.block_probability == pytest.approx(
        1 / (1 + likelihood(allowed_counts) / likelihood(blocked_counts))
    )


def test_segments_words_of_any_length(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    lexicon = urls.build_lexicon(
        create_small_df(spark, [(f"{long_word} {long_word}en wien",)], "text string")
    )
    (url,) = urls.tokenize_urls(
        make_pages(spark, [f"x://{'q' * 40}{long_word}wien"]), lexicon
    ).collect()
    assert url.host_words == ["q" * 40, long_word, "wien"]


def test_classifies_held_out_hosts_accurately_without_splitting_common_words(spark):
    texts = create_small_df(spark, [("thre alpha " * 200,)], "text string")
    lexicon = urls.build_lexicon(
        texts, urls.load_tokenizer_words(resolve_tokenizer_file())
    )
    labels = generate_synthetic_urls(spark)
    is_held_out = F.hash(urls.extract_host(col("url"))) % 4 == 0
    names = {
        "threads": False,
        "alphabets": False,
        "essex": False,
        "bestcasinodeals": True,
    }
    hard_cases = {
        f"http://{name}.example.net/": blocked for name, blocked in names.items()
    }
    pages = labels.filter(is_held_out).union(
        create_small_df(spark, hard_cases.items(), LABELS_SCHEMA)
    )
    actual = classify_pages(pages, labels.filter(~is_held_out), lexicon).collect()
    misclassified = {
        row.url for row in actual if row.blocked != (row.verdict == "block")
    }
    assert len(misclassified) <= 0.01 * len(actual) and misclassified.isdisjoint(
        hard_cases
    )


def test_labels_host_by_majority_vote_of_pages(spark):
    flags_by_host = {
        "bad": [True, True, None],
        "even": [True, True, False, None],
        "small": [True],
    }
    rows = [
        (f"x://{host}/{n}", is_toxic)
        for host, flags in flags_by_host.items()
        for n, is_toxic in enumerate(flags)
    ]
    pages = create_small_df(spark, rows, "url string, toxic boolean")
    labels = urls.label_by_content(pages, col("toxic"), min_pages=3).collect()
    host_labels = {(row.url.split("/")[2], row.blocked) for row in labels}
    assert host_labels == {("bad", True), ("even", False), ("small", None)}


def test_model_blocks_only_spam_hosts_in_sample_data(spark, medium_data):
    actual = url_verdicts(spark, medium_data).filter("rule IS NULL").collect()
    assert {(row.verdict, "-" in row.host) for row in actual} == {
        ("allow", False),
        ("block", True),
    }


def test_empty_input_returns_no_rows(spark):
    lexicon = urls.build_lexicon(create_small_df(spark, [], "text string"))
    assert (
        classify_pages(
            make_pages(spark, []), create_small_df(spark, [], LABELS_SCHEMA), lexicon
        ).collect()
        == []
    )
