"""Entry points that run each corpus operator on a data directory with production settings."""

import itertools
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    zeroifnull,
)

from holdfast.llm import class_model, pii, quality, token_files, toxicity, urls
from holdfast.llm.collocations import mine_collocations
from holdfast.llm.decontamination import find_leaks
from holdfast.llm.divergence import audit_sources
from holdfast.llm.mixing import Weights, mix_sources
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.substrings import remove_repeated_spans
from holdfast.llm.tables import read_table, read_test_items
from holdfast.llm.url_examples import generate_synthetic_urls
from holdfast.runtime import run_concurrently, new_scratch_path
from holdfast.sources.tables import has_table

URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def source_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, itertools.cycle((5, 2, 1))))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Set TOKENIZER_DIR or tokenizer_dir to the folder of {TOKENIZER_FILE}"
        )
    return os.path.join(directory, TOKENIZER_FILE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, predicted quality probability and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlaps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_test_items(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        *[
            zeroifnull(array_max(f"leaks.{name}")).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ],
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Hostnames are segmented with a lexicon built from the page text and the tokenizer vocabulary.
    The model is trained on the ``url_labels`` table (``url``, ``blocked``) if it exists, and on
    synthetic URLs otherwise.
    """
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    lexicon = urls.build_lexicon(
        page_texts, urls.load_tokenizer_words(resolve_tokenizer_file(tokenizer_dir))
    )
    has_labels = has_table(spark, data_dir, "url_labels")
    labels = (
        read_table(spark, data_dir, "url_labels")
        if has_labels
        else generate_synthetic_urls(spark)
    )
    tokenized, model = run_concurrently(
        spark,
        lambda: urls.tokenize_urls(pages, lexicon),
        lambda: urls.train_url_model(labels, lexicon),
    )
    classified = urls.classify_urls(
        pages.select("page_id", "url"), tokenized, model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return each document's word counts and cleaned-text SHA-256."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mixture."""
    return mix_sources(read_table(spark, data_dir, "documents"), source_weights).usage()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = pii.detect_pii(
        docs, pii.train_redaction_model(generate_synthetic_examples(spark))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents to token files and return a per-document summary read from them."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def export_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_tokens(
        docs, output_path, resolve_tokenizer_file(tokenizer_dir), keep_order=keep_order
    )
    tokens = token_files.read_tokens(docs.sparkSession, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=10)
    model = class_model.train_class_model(docs.filter(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by cohesion."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, training on an 80% split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(one_in=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's top 10 distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def _is_held_out(one_in: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(0)
