"""Collocation mining: find phrases whose parts occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    call_function,
    col,
    contains,
    desc,
    flatten,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    struct,
    transform,
    when,
)

from holdfast.llm.frames import exact_quotient, look_up, top_n_per_group
from holdfast.llm.phrase_counts import count_phrases
from holdfast.operators.joins import join_summary
from holdfast.runtime import materialize

_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    absorbing_percent: int = 50,
    top: int = 2000,
    **count_options: int,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations per language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates have two to ``max_words`` words and occur ``a`` >= ``min_count`` times among the
    ``n`` words of their language. Splitting a phrase gives a prefix and a suffix that occur ``l``
    and ``r`` times, and the split scores ``floor(1,000,000 * a^2 / (l * r))``. The lowest-scoring
    split is used, with ties going to the leftmost. A candidate is dropped as subsumed if a longer
    one accounts for at least ``absorbing_percent`` percent of its occurrences. Score ties are
    broken by descending frequency, then by byte order.

    Only ``text`` and ``lang`` are read. Null and empty texts have no words, a null ``lang`` becomes
    ``und``, duplicate rows are all counted, and texts may be of any length. Empty input returns no
    rows. ``count_options`` are forwarded to ``count_phrases``.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    counts = count_phrases(docs, min_count, max_words, **count_options)
    candidates = _with_split_counts(counts, max_words)
    freq = col("a")
    part_counts = col("part_counts")

    # Checking prefixes and suffixes is enough: any subsumed phrase is also subsumed by a candidate
    # that starts or ends with it.
    parts = candidates.select(
        "lang", "a", part_counts, posexplode(_phrase_splits()).alias("place", "phrase")
    )
    subsumed = parts.filter(100 * freq >= absorbing_percent * part_counts[col("place")])
    filtered = candidates.join(
        subsumed.select("lang", "phrase").distinct(), ["lang", "phrase"], "anti"
    )

    def score_split(k: int) -> Column:
        left = part_counts[2 * k]
        right = part_counts[2 * k + 1]
        score = exact_quotient([lit(_SCORE_SCALE), freq, freq], [left, right]).alias(
            "score"
        )
        fields = score, lit(k).alias("k"), left.alias("l"), right.alias("r")
        return when(left.isNotNull(), struct(*fields))

    min_split = array_min(array(*map(score_split, range(max_words - 1))))
    scored = filtered.withColumn("cut", min_split).select(
        "lang", "phrase", "a", "cut.*"
    )
    ranked = top_n_per_group(
        scored, ["lang"], [desc("score"), desc("a"), asc("phrase")], top
    )
    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    return join_summary(ranked, totals, ["lang"]).select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _phrase_splits() -> Column:
    """Return a flat array with the prefix and suffix of ``phrase`` at each split point in order."""
    phrase = col("phrase")
    n_words = length(phrase) - length(replace(phrase, lit(" "))) + 1

    def split_at(k: Column) -> Column:
        parts = (
            call_function("substring_index", phrase, lit(" "), n)
            for n in (k, k - n_words)
        )
        return array(*parts)

    return flatten(transform(sequence(lit(1), n_words - 1), split_at))


def _with_split_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Return each multi-word phrase, its count ``a`` and the counts of its ``_phrase_splits``."""
    multiword = counts.filter(contains("phrase", lit(" "))).withColumnRenamed(
        "count", "a"
    )
    parts = multiword.select("*", posexplode(_phrase_splits()).alias("place", "part"))
    joined = look_up(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"], "phrase"
    )
    counts_by_pos = [
        F.max(when(col("place") == pos, col("count")))
        for pos in range(2 * max_words - 2)
    ]
    pivoted = joined.groupBy("lang", "phrase", "a").agg(
        array(*counts_by_pos).alias("part_counts")
    )
    return materialize(pivoted, "candidates")
