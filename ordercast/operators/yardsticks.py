"""Benchmarks for model evaluation: a rule-based baseline and the upper bound on recall."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, min_by, struct

from ordercast.functions.dates import start_of_day
from ordercast.functions.measures import is_action_type, safe_divide, action_time
from ordercast.operators.decisions import USER_KEYS
from ordercast.operators.periods import join_cutoff_windows, create_cutoffs_df
from ordercast.schemas import CART_ADD, CART_REMOVE, ORDER, PAIR_KEY


def aggregate_cart_states(actions: DataFrame, *keys: str) -> DataFrame:
    """Return the times of the last cart add and last removal or order per key. Supports streaming."""
    return (
        actions.filter(is_action_type(CART_ADD, CART_REMOVE, ORDER))
        .groupBy(*keys)
        .agg(
            F.max(action_time(CART_ADD)).alias("added_at"),
            F.max(action_time(CART_REMOVE, ORDER)).alias("cleared_at"),
        )
    )


def filter_open_carts(cart_states: DataFrame) -> DataFrame:
    """Keep the cart states whose last add came strictly after any removal or order."""
    return cart_states.filter(
        "added_at IS NOT NULL AND (cleared_at IS NULL OR cleared_at < added_at)"
    )


def predict_cart_baseline(
    actions: DataFrame, cutoffs: Sequence[date], window_days: int
) -> DataFrame:
    """Predict that each user orders the most recently added product still in their cart."""
    window_actions = join_cutoff_windows(actions, cutoffs, before=window_days)
    recency_key = struct(start_of_day(max(cutoffs)) - col("added_at"), "sku_id")
    return (
        filter_open_carts(aggregate_cart_states(window_actions, "cutoff", *PAIR_KEY))
        .groupBy(*USER_KEYS)
        .agg(min_by("sku_id", recency_key).alias("sku_id"))
    )


def compute_recall_by_window(
    actions: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[date],
    windows: Sequence[int],
) -> DataFrame:
    """Count candidate pairs and compute their recall, per cutoff and look-back window.

    A pair belongs to every window that contains its latest action, so its recency is computed once.
    """
    window_actions = join_cutoff_windows(actions, cutoffs, before=max(windows))
    pairs = (
        window_actions.select("cutoff", *PAIR_KEY, "days_before")
        .unionByName(
            ground_truth.selectExpr("cutoff", *PAIR_KEY, "true AS ordered"),
            allowMissingColumns=True,
        )
        .groupBy("cutoff", *PAIR_KEY)
        .agg(F.min("days_before").alias("age"), F.max("ordered").alias("ordered"))
    )
    counts_per_user = pairs.groupBy(*USER_KEYS).agg(
        count("ordered").alias("orders"),
        *[expr(f"count_if(age <= {days}) AS pairs_{days}") for days in windows],
        *[
            expr(f"count_if(age <= {days} AND ordered) AS covered_{days}")
            for days in windows
        ],
    )
    window_structs = [expr(f"""struct(
                {days} AS window_days,
                coalesce(sum(pairs_{days}), 0) AS candidate_pairs,
                coalesce(sum(orders), 0) AS actual_pairs,
                count_if(orders > 0) AS actual_users,
                coalesce(sum(covered_{days}), 0) AS covered_pairs,
                count_if(orders > 0 AND pairs_{days} > 0) AS covered_users
            )""") for days in windows]
    return (
        counts_per_user.unionByName(
            create_cutoffs_df(actions.sparkSession, cutoffs), allowMissingColumns=True
        )
        .groupBy("cutoff")
        .agg(array(*window_structs).alias("windows"))
        .select("cutoff", inline("windows"))
        .withColumn("pair_recall", safe_divide("covered_pairs", "actual_pairs"))
        .withColumn("user_recall", safe_divide("covered_users", "actual_users"))
    )
