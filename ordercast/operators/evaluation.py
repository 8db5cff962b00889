"""Evaluate predicted pairs against actual orders.

``predictions`` and ``ground_truth`` are any tables with ``cutoff``, ``user_id`` and ``sku_id``;
duplicates count once. Window functions in this module run only on report rows, a few per cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from ordercast.functions.measures import f_scores, safe_divide, sum_columns
from ordercast.operators.decisions import USER_KEYS
from ordercast.operators.periods import create_cutoffs_df

HIT_COUNTS = [
    "predicted_users",
    "predicted_pairs",
    "actual_users",
    "actual_pairs",
    "user_hits",
    "pair_hits",
]
SCORE_COLUMNS = ["f11", "f12", "final_score"]

# Mean scores within this tolerance are tied, so summation order cannot affect the result.
TIE_TOLERANCE = 1e-12


def match_users(
    predictions: DataFrame, ground_truth: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cutoff and user with a prediction, an order or both.

    Counts each user's ``predicted_pairs``, ``actual_pairs`` and ``pair_hits``. For users with one
    prediction, ``sku_id`` and the ``carry`` columns describe it; they are null for users with none.
    The tables are unioned and aggregated twice, avoiding a join that one user could skew.
    """
    pair_keys = [*USER_KEYS, "sku_id"]
    combined = predictions.select(
        *pair_keys, *carry, lit(True).alias("picked")
    ).unionByName(
        ground_truth.select(*pair_keys, lit(True).alias("ordered")),
        allowMissingColumns=True,
    )
    carry_aggs = [F.max(name).alias(name) for name in carry]
    return (
        combined.groupBy(*pair_keys)
        .agg(
            F.max("picked").alias("picked"),
            F.max("ordered").alias("ordered"),
            *carry_aggs,
        )
        .groupBy(*USER_KEYS)
        .agg(
            count("picked").alias("predicted_pairs"),
            count("ordered").alias("actual_pairs"),
            expr("count_if(picked AND ordered) AS pair_hits"),
            expr("min(if(picked, sku_id, NULL)) AS sku_id"),
            *carry_aggs,
        )
    )


def with_user_counts(matched: DataFrame) -> DataFrame:
    """Add user-level indicators to ``match_users`` rows so all ``HIT_COUNTS`` can be summed."""
    has_prediction = col("predicted_pairs") > 0
    has_order = col("actual_pairs") > 0
    flags = {
        "predicted_users": has_prediction,
        "actual_users": has_order,
        "user_hits": has_prediction & has_order,
    }
    return matched.withColumns(
        {name: flag.cast("bigint") for name, flag in flags.items()}
    )


def evaluate_predictions(
    predictions: DataFrame, ground_truth: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute hit counts, precision, recall and F scores per cutoff, including empty cutoffs.

    If either table has a ``label`` column, only its rows with label 1 are used.
    """
    positives = [
        df.filter("label = 1") if "label" in df.columns else df
        for df in (predictions, ground_truth)
    ]
    matched = match_users(*positives).filter(col("cutoff").isin(*cutoffs))
    metrics = {
        f"{level}_{metric}": safe_divide(f"{level}_hits", f"{denominator}_{level}s")
        for level in ("user", "pair")
        for metric, denominator in (("precision", "predicted"), ("recall", "actual"))
    }
    return (
        with_user_counts(matched)
        .unionByName(
            create_cutoffs_df(ground_truth.sparkSession, cutoffs),
            allowMissingColumns=True,
        )
        .groupBy("cutoff")
        .agg(*sum_columns(HIT_COUNTS))
        .withColumns({**metrics, **f_scores()})
    )


def evaluate_top1_predictions(
    predictions: DataFrame, ground_truth: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Run ``evaluate_predictions`` for at most one product per user, with one ``predicted`` count."""
    return _to_top1_metrics(evaluate_predictions(predictions, ground_truth, cutoffs))


def _to_top1_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.withColumnRenamed("predicted_users", "predicted").drop(
        "predicted_pairs"
    )


def drop_precision_recall(metrics: DataFrame) -> DataFrame:
    """Drop the precision and recall columns, leaving the counts and F scores."""
    return metrics.drop(
        "user_precision", "user_recall", "pair_precision", "pair_recall"
    )


def with_mean_scores(metrics: DataFrame) -> DataFrame:
    """Add each score's unweighted mean over the cutoffs. Counts are never pooled."""
    all_cutoffs = Window.partitionBy()
    return metrics.withColumns(
        {f"mean_{name}": avg(name).over(all_cutoffs) for name in SCORE_COLUMNS}
    )


def user_outcomes(decisions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Classify the decision outcome for each predicted or actual buyer."""
    matched = match_users(decisions, ground_truth, carry=["decision"])
    has_prediction = col("decision") == 1
    has_order = col("actual_pairs") > 0
    outcome = (
        when(has_prediction & (col("pair_hits") > 0), "pair_hit")
        .when(has_prediction & has_order, "wrong_product")
        .when(has_prediction, "false_alarm")
        .when(col("decision") == 0, "below_threshold")
        .otherwise("never_scored")
    )
    return matched.filter(has_prediction | has_order).select(
        *USER_KEYS,
        when(has_prediction, col("sku_id")).alias("predicted_sku_id"),
        col("actual_pairs").alias("ordered_products"),
        outcome.alias("outcome"),
    )


def sweep_thresholds(
    top_products: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[date],
    max_pct: int,
) -> DataFrame:
    """Evaluate the users' ``top_products`` at every threshold from 1% to ``max_pct``%.

    Each user is counted once, at the highest threshold that their score meets. Cumulative sums in
    descending threshold order then give the counts for all thresholds in one pass.
    """
    clamped_score = least(greatest("score", lit(0.0)), lit(max_pct / 100))
    rounded_pct = F.round(clamped_score * 100).cast("int")
    threshold_bucket = rounded_pct - (clamped_score < rounded_pct / 100).cast("int")
    user_counts = with_user_counts(
        match_users(top_products, ground_truth, carry=["score"])
    )
    grid = create_cutoffs_df(ground_truth.sparkSession, cutoffs).withColumn(
        "threshold_pct", explode(sequence(lit(1), lit(max_pct)))
    )
    cutoff_window = Window.partitionBy("cutoff")
    cumulative_window = cutoff_window.orderBy(desc("threshold_pct"))
    count_exprs = {
        name: F.sum(name).over(
            cutoff_window if name.startswith("actual") else cumulative_window
        )
        for name in HIT_COUNTS
    }
    metrics = (
        user_counts.filter(col("cutoff").isin(*cutoffs))
        .withColumn("threshold_pct", threshold_bucket)
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("cutoff", "threshold_pct")
        .agg(*sum_columns(HIT_COUNTS))
        .withColumns(count_exprs)
        .filter("threshold_pct >= 1")
        .withColumns(f_scores())
    )
    return _with_best_threshold(_to_top1_metrics(metrics))


def _with_best_threshold(metrics: DataFrame) -> DataFrame:
    mean_score = col("mean_final_score")
    threshold = col("threshold_pct")
    threshold_window = Window.partitionBy(threshold)
    global_window = Window.partitionBy()
    best_threshold = F.min(when(col("tied"), threshold)).over(global_window)
    return (
        metrics.withColumn(
            "mean_final_score", avg("final_score").over(threshold_window)
        )
        .withColumn(
            "tied", mean_score >= F.max(mean_score).over(global_window) - TIE_TOLERANCE
        )
        .withColumn("is_best", threshold == best_threshold)
        .drop("tied")
    )
