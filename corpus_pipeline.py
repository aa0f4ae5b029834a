"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, including extra ones. Empty input produces empty output. Texts
are evaluated in full, without truncation. Nulls in columns other than ``doc_id``, ``text`` and
``source`` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.mixing import mix_sources
from holdfast.llm.quality import drop_low_quality, train_quality_model
from holdfast.llm.queries import export_tokens, source_weights
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tables import read_table, read_test_items
from holdfast.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those rejected by the rules or a model trained on ``labels``."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_test_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their target weights.

    Each sampled document or excerpt produces one row with the original id and with ``n_chars`` set
    to the length of the sampled text. Rows are returned in mix order. Texts with no words are never
    sampled, and a null source is treated as a separate source.
    """
    mixed_df = mix_sources(docs, source_weights).excerpts(docs)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the rows to token files in input order and return each row's location and checksum.

    A null or empty text is encoded as just the end-of-text token.
    """
    return export_tokens(docs, token_dir, keep_order=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to the new directory ``token_dir``, or by default to the shared one.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"token_dir": token_dir} if stage is encode else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs), name)
    return docs
