"""Filter URLs with explicit rules, falling back to naive Bayes on host and path tokens.

Hostnames concatenate words, as in ``bestcasinodeals``, so they are segmented with the Viterbi
algorithm under a unigram model. Word counts and token weights are joined as DataFrames, so neither
has to fit in memory, and each host is segmented once regardless of how many pages it has.
"""

import itertools
import json
import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.frames import look_up, temp_column_name
from holdfast.llm.words import count_words
from holdfast.runtime import checkpoint, create_small_df

_KEY_LETTERS = 12
_MIN_HOST_WORD_LETTERS = 3
_SMOOTHING = 0.1


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Naive Bayes log-odds of blocking: a ``prior`` and a ``weight`` per training ``token``."""

    prior: float
    weights: DataFrame


def extract_host(url: Column) -> Column:
    """Extract the host, with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path without its query or fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def load_tokenizer_words(tokenizer_file: str) -> list[str]:
    """Load a byte-level tokenizer's words, most frequent first, followed by their plurals.

    One- and two-letter words are excluded because most are just prefixes of longer words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    # Byte-level tokenizers encode a leading space as U+0120 and merge frequent words first.
    tokens = filter(
        re.compile("\u0120[A-Za-z]{3,}").fullmatch, sorted(vocab, key=vocab.get)
    )
    words = [token[1:].lower() for token in tokens]
    return list(dict.fromkeys([*words, *(f"{word}s" for word in words)]))


def build_lexicon(texts: DataFrame, common_words: Sequence[str] = ()) -> DataFrame:
    """Return ``word`` and ``count`` for all a-z words in texts of any length, ignoring nulls.

    ``common_words`` is a general vocabulary, most frequent first, that is added with pseudo-counts
    following Zipf's law. This avoids splitting common words that are missing from the corpus.
    """
    letter_runs = explode(regexp_extract_all("word", lit(r"\p{L}+"), 0))
    zipf_counts = [
        (word, len(common_words) // rank) for rank, word in enumerate(common_words, 1)
    ]
    common_counts = create_small_df(
        texts.sparkSession, zipf_counts, "word string, count long"
    )
    words = (
        count_words(texts)
        .select(letter_runs.alias("word"), "count")
        .union(common_counts)
    )
    ascii_words = words.filter(col("word").rlike("^[a-z]++$"))
    return checkpoint(ascii_words.groupBy("word").agg(F.sum("count").alias("count")))


def segment(text: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split ``text`` into its most probable word sequence, preferring a longer last word on ties.

    An unknown word gets the probability of a word seen once, divided by 26 for each letter.
    """
    word_lengths = set(map(len, counts))
    letter_cost = math.log(26)
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(text) + 1):
        cost, start = min(best_unknown, (best[-1][0] + math.log(total), end - 1))
        best_unknown = cost + letter_cost, start
        known_candidates = (
            (best[end - n][0] + math.log(total / counts[text[end - n : end]]), end - n)
            for n in word_lengths
            if n <= end and text[end - n : end] in counts
        )
        best.append(min([best_unknown, *known_candidates]))
    boundaries = [len(text)]
    while boundaries[-1]:
        boundaries.append(best[boundaries[-1]][1])
    return [text[start:end] for start, end in itertools.pairwise(reversed(boundaries))]


def tokenize_urls(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct ``host`` and ``path`` in the ``url`` column, with the words of both.

    A null URL has an empty host and path, and no words.
    """
    url = col("url")
    url_parts = pages.select(
        extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    urls = checkpoint(url_parts.distinct())
    hosts = _segment_hosts(urls.select("host").distinct(), lexicon)
    path_words = regexp_extract_all(lower("path"), lit(r"\p{L}+"), 0)
    tokens = look_up(urls, hosts, ["host"], spread_by="path").withColumn(
        "path_words", path_words
    )
    return checkpoint(tokens)


def label_by_content(
    pages: DataFrame, is_bad: Column, min_pages: int = 10
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if most of its host's pages satisfy ``is_bad``.

    ``is_bad`` may come from the toxicity or quality operators, and null counts as false. Hosts with
    fewer than ``min_pages`` pages get a null label.
    """
    host = extract_host(col("url")).alias("host")
    page_flags = checkpoint(pages.select("url", host, is_bad.alias("bad")))
    n_pages = count("*")
    is_blocked = when(n_pages >= min_pages, 2 * count_if("bad") > n_pages).alias(
        "blocked"
    )
    labelled = look_up(
        page_flags.distinct(),
        page_flags.groupBy("host").agg(is_blocked),
        ["host"],
        "url",
    )
    return labelled.select("url", "blocked")


def train_url_model(labels: DataFrame, lexicon: DataFrame) -> UrlModel:
    """Fit multinomial naive Bayes on all rows of ``labels`` (``url``, ``blocked``).

    Labels are deduplicated by host and path, and a pair is blocked if any of its labels is. Null
    labels are ignored. If either class is missing, all weights are zero and only the prior applies.
    """
    blocked, url = col("blocked"), col("url")
    grouped = labels.groupBy(
        extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    url_labels = grouped.agg(F.max(blocked).alias("blocked"))
    labelled = tokenize_urls(labels, lexicon).join(url_labels, ["host", "path"])
    class_counts = count_if(blocked).alias("bad"), count_if(~blocked).alias("good")
    tokens = labelled.filter(blocked.isNotNull()).withColumn(
        "token", explode(_url_tokens())
    )
    counts = checkpoint(tokens.groupBy("token").agg(*class_counts))
    url_counts = url_labels.agg(*class_counts).first()
    vocab_size, n_bad, n_good = counts.agg(
        count("*"), F.sum("bad"), F.sum("good")
    ).first()

    def log_prob(count_col: str, total: int) -> Column:
        # Scale smoothing by class size, or every rare token would favour the minority class.
        pseudo_count = 2 * _SMOOTHING * total / (n_bad + n_good)
        return log(
            (col(count_col) + pseudo_count) / (total + pseudo_count * vocab_size)
        )

    weight = (
        log_prob("bad", n_bad) - log_prob("good", n_good)
        if n_bad and n_good
        else lit(0.0)
    )
    prior = math.log((url_counts.bad + 1) / (url_counts.good + 1))
    return UrlModel(prior, counts.select("token", weight.alias("weight")))


def classify_urls(
    pages: DataFrame,
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``host_words``, ``block_probability``, ``rule`` and ``verdict``.

    ``urls`` is the output of ``tokenize_urls`` for ``pages``. The longest matching rule takes
    precedence, with ties going to the first. If no rule matches, the verdict is ``block`` when the
    probability exceeds ``threshold`` and ``allow`` otherwise. A URL that is null or lacks ``://``
    has an empty host and path and is scored by the prior. All rows are returned, including
    duplicates. URLs may be of any length, and empty input produces empty output.
    """
    tokens = urls.select("host", "path", explode(_url_tokens()).alias("token"))
    tokens = tokens.withColumn("url", xxhash64("host", "path"))
    weighted_tokens = look_up(
        tokens, model.weights, ["token"], spread_by="url", how="inner"
    )
    weight_sums = weighted_tokens.groupBy("host", "path").agg(
        F.sum("weight").alias("evidence")
    )
    probability = 1 / (1 + exp(-model.prior - zeroifnull("evidence")))
    scores = urls.join(weight_sums, ["host", "path"], "left").select(
        "host", "path", "host_words", probability.alias("block_probability")
    )

    salt_col, url = temp_column_name(), col("url")
    pages = pages.drop(*scores.columns).withColumn(
        salt_col, xxhash64(to_json(struct("*")))
    )
    pages = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    scored = look_up(pages, scores, ["host", "path"], spread_by=salt_col).drop(salt_col)
    rule = _longest_matching_rule(rules)
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], model_verdict)
    return scored.withColumns({"rule": rule["name"], "verdict": verdict})


def _url_tokens() -> Column:
    """Combine host and path words into one token array.

    Path words are prefixed with ``/`` to distinguish them from host words. Short host words are
    dropped as segmentation noise.
    """
    host_tokens = F.filter(
        "host_words", lambda word: length(word) >= _MIN_HOST_WORD_LETTERS
    )
    return concat(host_tokens, transform("path_words", lambda w: concat(lit("/"), w)))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_schema = "struct<name string, verdict string>"
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(rule_schema),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*rule_matches, lit(None).cast(rule_schema))


def _segment_hosts(hosts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join each host's substrings to the lexicon and segment the host using the matched counts."""
    total = lexicon.agg(F.sum("count")).first()[0] or 1

    def segment_batch(hostnames: pa.Array, entries: pa.Array) -> pa.Array:
        words = []
        for hostname, host_entries in zip(
            hostnames.to_pylist(), entries.to_pylist(), strict=True
        ):
            counts = {entry["word"]: entry["count"] for entry in host_entries}
            letter_runs = re.findall("[a-z]+", hostname)
            words.append(
                [word for run in letter_runs for word in segment(run, counts, total)]
            )
        return pa.array(words, pa.list_(pa.string()))

    # The lookahead captures an n-gram at every position. Long words use their prefix as join key.
    ngrams = regexp_extract_all("host", lit(f"(?=([a-z]{{1,{_KEY_LETTERS}}}))"), 1)
    substrings = transform(
        ngrams,
        lambda ngram: transform(
            sequence(lit(1), length(ngram)), lambda n: left(ngram, n)
        ),
    )
    host_keys = hosts.withColumn(
        "key", explode_outer(array_distinct(flatten(substrings)))
    )
    keyed_lexicon = lexicon.select(
        left("word", lit(_KEY_LETTERS)).alias("key"), "word", "count"
    )
    candidates = look_up(
        checkpoint(host_keys), keyed_lexicon, ["key"], spread_by="host"
    )
    entries = collect_list(when(contains("host", "word"), struct("word", "count")))
    return (
        candidates.groupBy("host")
        .agg(entries.alias("entries"))
        .select(
            "host",
            arrow_udf(segment_batch, "array<string>")("host", "entries").alias(
                "host_words"
            ),
        )
    )
