"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, floor, size

from holdfast.llm.words import split_words
from holdfast.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark texts as completion tasks whose answer is the last quarter of the words."""
    words = split_words("text")
    n_question_words = size(words) - floor(size(words) / 4).cast("int")
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        array_join(F.slice(words, 1, n_question_words), " ").alias("question"),
        array_join(F.slice(words, n_question_words + 1, size(words)), " ").alias(
            "answer"
        ),
    )
