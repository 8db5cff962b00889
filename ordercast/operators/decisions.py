"""Convert scores to decisions: which product, if any, each user is predicted to order.

``scores`` has ``cutoff``, ``user_id``, ``sku_id`` and ``score``, and may contain duplicate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnan, lit, struct

from ordercast.config import THRESHOLD
from ordercast.operators.ordering import with_row_number
from ordercast.schemas import PAIR_KEY

USER_KEYS = ["cutoff", "user_id"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop null and NaN scores. Spark sorts NaN above every number, so it would rank first."""
    return scores.filter(col("score").isNotNull() & ~isnan("score"))


def top_product_per_user(
    scores: DataFrame, tie_break: Sequence[str] = ("sku_id",)
) -> DataFrame:
    """Return each user's top-scoring row per cutoff; ties go to the lowest ``tie_break`` values.

    Uses an aggregate instead of a ranking window, so that a user with millions of rows is partially
    aggregated before the shuffle.
    """
    top_row = F.min(struct(-col("score"), *tie_break, "score")).alias("best")
    return (
        filter_valid_scores(scores)
        .groupBy(*USER_KEYS)
        .agg(top_row)
        .select(*USER_KEYS, *[f"best.{name}" for name in (*tie_break, "score")])
    )


def apply_threshold(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each user's top product, with ``decision`` 1 if it meets the threshold, else 0."""
    return top_product_per_user(scores).withColumn(
        "decision", (col("score") >= threshold).cast("int")
    )


def select_predictions(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each user's top product, only if its score meets the threshold."""
    return top_product_per_user(scores.filter(col("score") >= threshold))


def with_submitted(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Flag each user's predicted row as ``submitted`` among one category's scored candidates."""
    product_keys = ["sku_id", "brand"]
    predictions = top_product_per_user(
        scored.filter(col("score") >= threshold), product_keys
    )
    flags = predictions.select(*USER_KEYS, *product_keys, lit(True).alias("submitted"))
    return scored.join(flags, [*USER_KEYS, *product_keys], "left").fillna(
        {"submitted": False}
    )


def max_score_per_pair(scores: DataFrame) -> DataFrame:
    """Return the highest valid score per cutoff and pair."""
    return (
        filter_valid_scores(scores)
        .groupBy("cutoff", *PAIR_KEY)
        .agg(F.max("score").alias("score"))
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank pairs by descending score, starting at 1, both overall and per user in each cutoff."""
    pairs = max_score_per_pair(scores)
    score_desc = desc("score")
    ranked = with_row_number(pairs, "overall_rank", ["cutoff"], [score_desc, *PAIR_KEY])
    return with_row_number(ranked, "user_rank", USER_KEYS, [score_desc, "sku_id"])
