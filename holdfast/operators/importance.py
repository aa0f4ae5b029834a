"""Permutation feature importance, measured as the drop in ROC-AUC when a feature is permuted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from holdfast.operators.ordering import rank_within
from holdfast.operators.ranking import ranking_metrics
from holdfast.runtime import checkpoint, create_small_df

ScoreFn = Callable[[DataFrame, Column | None], DataFrame]
PermutedScoreFn = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def permutation_importance(
    df: DataFrame,
    score_fn: ScoreFn,
    features: Sequence[str],
    key: str,
    permuted_score_fn: PermutedScoreFn | None = None,
) -> DataFrame:
    """Compute the exact ROC-AUC before and after permuting each feature, and rank the features.

    The permutation is deterministic: a circular shift by half the row count, in ``key`` order.
    The lowest ``scrambled_auc`` ranks first, with ties broken by feature name. Both AUCs are null
    unless ``label`` contains both classes.

    Args:
        df: Rows that the model can score, with a ``label`` column.
        score_fn: Adds ``score`` to the rows that match a condition, like ``ChurnModel.score``.
        features: The columns to permute, one at a time.
        key: A column that uniquely identifies each row.
        permuted_score_fn: Scores all permuted variants of a row at once, like
            ``ChurnModel.score_swaps``. If omitted, each variant is exploded into its own row and
            scored with ``score_fn``.
    """
    paired = _with_permuted_features(df, features, key)
    if permuted_score_fn:
        variants = _scores_from_arrays(
            permuted_score_fn(score_fn(paired, None), "donor", features)
        )
    else:
        variants = _scores_by_variant(paired, score_fn, features)
    variant_metrics = checkpoint(
        ranking_metrics(variants.withColumnRenamed("label", "actual"), ["variant"])
    )
    baseline_metrics = variant_metrics.filter(col("variant") == len(features))
    feature_lookup = create_small_df(
        df.sparkSession, enumerate(features), "variant int, feature string"
    )
    n = baseline_metrics.agg(
        zeroifnull(F.sum(col("n_positive") + col("n_negative")))
    ).scalar()
    return feature_lookup.join(variant_metrics, "variant", "left").select(
        "feature",
        n.alias("n"),
        baseline_metrics.agg(F.max("roc_auc")).scalar().alias("base_auc"),
        col("roc_auc").alias("scrambled_auc"),
        row_number()
        .over(Window.orderBy("roc_auc", "feature"))
        .alias("importance_rank"),
    )


def _with_permuted_features(
    df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Add ``donor``, a struct of another row's features, using one self-join for all features."""
    ranked = checkpoint(rank_within(df, [], [key]))
    rank, n = col("rank"), col("group_size")
    target_rank = pmod(rank - 1 - shiftright(n, 1), n) + 1
    donors = ranked.select(target_rank.alias("rank"), struct(*features).alias("donor"))
    return ranked.join(donors, "rank").drop("rank", "group_size")


def _scores_by_variant(
    df: DataFrame, score_fn: ScoreFn, features: Sequence[str]
) -> DataFrame:
    """Score each row once per ``variant``, the index of the permuted feature.

    The last variant is the unpermuted baseline.
    """
    variant, donor = col("variant"), col("donor")
    changed_flags = array(
        *[~donor[name].eqNullSafe(col(name)) for name in features], lit(False)
    )
    scored = score_fn(df, None).withColumnRenamed("score", "own_score")
    variants = scored.select("*", posexplode(changed_flags).alias("variant", "differs"))
    permuted = variants.withColumns(
        {
            name: when(variant == index, donor[name]).otherwise(col(name))
            for index, name in enumerate(features)
        }
    )
    # Most features have low cardinality, so the value is often unchanged and needs no rescoring.
    rescored = score_fn(permuted, col("differs"))
    variant_score = coalesce("score", "own_score").alias("score")
    return checkpoint(rescored.select("variant", variant_score, "label"))


def _scores_from_arrays(scored: DataFrame) -> DataFrame:
    """Explode ``scores`` and the baseline ``score`` into the ``_scores_by_variant`` format.

    The scores are checkpointed before the explode, while there is still one row per input row.
    """
    checkpointed = checkpoint(scored.select("label", "score", "scores"))
    exploded_scores = posexplode(array_append("scores", col("score"))).alias(
        "variant", "swapped"
    )
    variants = checkpointed.select("label", "score", exploded_scores)
    return variants.select(
        "variant", coalesce("swapped", "score").alias("score"), "label"
    )
