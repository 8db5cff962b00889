"""Threshold-independent ranking and calibration metrics for scores against actual orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log, try_divide

from ordercast.functions.measures import sum_columns
from ordercast.operators.decisions import max_score_per_pair
from ordercast.operators.labels import get_ordered_pairs, with_labels
from ordercast.operators.ordering import with_running_total

# Scores are clipped to these bounds so that a wrong score of 0 or 1 keeps the log loss finite.
LOG_LOSS_CLIP_BOUNDS = (0.000001, 0.999999)

# Lower edges of the calibration bins. They double at each step and span the decision threshold.
SCORE_BIN_EDGES = (0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64)


def label_scores(
    scores: DataFrame, actions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each pair's highest score in ``[0, 1]``, with a ``label`` of 1 if it was ordered."""
    valid_scores = scores.filter(
        col("cutoff").isin(*cutoffs) & col("score").between(0, 1)
    )
    return with_labels(
        max_score_per_pair(valid_scores), get_ordered_pairs(actions, cutoffs)
    )


def compute_auc_and_log_loss(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting as half, and the log loss for each cutoff.

    Each positive forms a concordant pair with every lower-scored negative. A running total over
    the distinct scores counts these pairs without a cross join.
    """
    score_counts = labelled_df.groupBy("cutoff", "score").agg(
        count("*").alias("pair_count"),
        F.sum("label").alias("positives"),
        F.sum(1 - col("label")).alias("negatives"),
    )
    score_counts = with_running_total(
        score_counts, "negatives_so_far", "negatives", ["cutoff"], ["score"]
    )
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    concordant_pairs = positives * (col("negatives_so_far") - negatives / 2)
    lower_bound, upper_bound = LOG_LOSS_CLIP_BOUNDS
    clipped_score = least(greatest("score", lit(lower_bound)), lit(upper_bound))
    loss = -positives * log(clipped_score) - negatives * log(1 - clipped_score)
    return score_counts.groupBy("cutoff").agg(
        *sum_columns(["pair_count", "positives"]),
        try_divide(F.sum(concordant_pairs), F.sum(positives) * F.sum(negatives)).alias(
            "auc"
        ),
        (F.sum(loss) / F.sum("pair_count")).alias("logloss"),
    )


def calibration(
    labelled_df: DataFrame, bin_edges: Sequence[float] = SCORE_BIN_EDGES
) -> DataFrame:
    """Compare the predicted order probability with the observed rate, per cutoff and score bin."""
    bin_index = sum(((col("score") >= edge).cast("int") for edge in bin_edges), lit(0))
    cutoff_window = Window.partitionBy("cutoff")
    overall_rate = F.sum("positives").over(cutoff_window) / F.sum("pair_count").over(
        cutoff_window
    )
    return (
        labelled_df.groupBy("cutoff", bin_index.alias("band"))
        .agg(
            count("*").alias("pair_count"),
            F.sum("label").alias("positives"),
            avg("score").alias("mean_score"),
            avg("label").alias("order_rate"),
        )
        .withColumn("lift", try_divide("order_rate", overall_rate))
    )
