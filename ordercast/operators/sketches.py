"""Approximate aggregations using bounded-size sketches, for logs too large for exact results."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from ordercast.functions.measures import count_actions, is_action_type
from ordercast.operators.ratios import ORDER_COUNT_COLUMN, aggregate_history
from ordercast.schemas import ENTITY_KEYS, NON_ORDER_TYPES, ORDER, VIEW

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%. Small sets use less memory.
HLL_LG_CONFIG_K = 14

# The error of a frequent-items sketch is less than this factor times the rows per counter.
FREQUENT_ITEMS_ERROR = 3

# Sketches of the whole log are merged in two stages, so that no task receives one per input split.
SKETCHES_PER_MERGE = 1000


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_LG_CONFIG_K)


def estimate_ratio_medians(
    actions: DataFrame, start: date, end: date, accuracy: int
) -> DataFrame:
    """Estimate the medians used to impute ratios, with relative rank error ``1 / accuracy``."""

    def estimate_for_entity(entity: str) -> DataFrame:
        ratio_exprs = {
            code: f"try_divide({ORDER_COUNT_COLUMN}, action_{code})"
            for code in NON_ORDER_TYPES
        }
        median_structs = [f"""struct(
                {code} AS action_type,
                count({ratio}) AS pool_size,
                coalesce(percentile_approx({ratio}, 0.5, {accuracy}), 0) AS median_estimate
            )""" for code, ratio in ratio_exprs.items()]
        totals_with_orders = aggregate_history(actions, entity, [end], start).filter(
            f"{ORDER_COUNT_COLUMN} > 0"
        )
        summary = totals_with_orders.selectExpr(
            f"array({', '.join(median_structs)}) AS pools"
        )
        return summary.select(lit(entity).alias("entity"), inline("pools"))

    return estimate_for_entity("user").union(estimate_for_entity("product"))


def build_daily_sketches(actions: DataFrame) -> DataFrame:
    """Count actions and build HLL sketches of candidates and users, per day and category."""
    return actions.groupBy(to_date("action_time").alias("action_day"), "cate").agg(
        count("*").alias("action_rows"),
        _hll_sketch(xxhash64("user_id", "sku_id", "brand")).alias("candidates"),
        _hll_sketch(col("user_id")).alias("users"),
    )


def estimate_window_cardinalities(
    sketches: DataFrame, first_cutoff: date, last_cutoff: date, window_days: int
) -> DataFrame:
    """Estimate candidates and users per look-back window from ``build_daily_sketches`` output."""
    covering_cutoffs = sequence(
        date_add("action_day", 1), date_add("action_day", window_days)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("candidates", "users")
    ]
    return (
        sketches.withColumn("cutoff", explode(covering_cutoffs))
        .filter(col("cutoff").between(first_cutoff, last_cutoff))
        .groupBy("cutoff", "cate")
        .agg(F.sum("action_rows").alias("action_rows"), *estimates)
    )


def estimate_reach(actions: DataFrame) -> DataFrame:
    """Return exact view and order counts and estimated distinct viewers and buyers per product."""

    def estimate_distinct_users(action_type: int) -> Column:
        user_id = when(is_action_type(action_type), col("user_id"))
        return hll_sketch_estimate(_hll_sketch(user_id))

    return (
        actions.groupBy("sku_id")
        .agg(
            count_actions(VIEW).alias("view_rows"),
            count_actions(ORDER).alias("order_rows"),
            estimate_distinct_users(VIEW).alias("viewers_estimate"),
            estimate_distinct_users(ORDER).alias("buyers_estimate"),
        )
        .withColumn(
            "buyers_per_viewer", try_divide("buyers_estimate", "viewers_estimate")
        )
    )


def estimate_heavy_hitters(actions: DataFrame, min_share: float) -> DataFrame:
    """Find users and products with at least ``min_share`` of all rows, without a shuffle by key.

    To avoid false negatives, the result includes those within the sketch's error of the threshold.
    """
    max_error = min_share / 4
    num_counters = ceil(FREQUENT_ITEMS_ERROR / max_error)
    top_k = int(1 / (min_share - 2 * max_error))
    sketch_exprs = [
        f"approx_top_k_accumulate({key}, {num_counters})"
        for key in ENTITY_KEYS.values()
    ]
    top_items = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})")
    return (
        actions.groupBy(floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(count("*"), *map(expr, sketch_exprs))
        .toDF("merge_group", "total_rows", *ENTITY_KEYS)
        .unpivot("total_rows", list(ENTITY_KEYS), "entity", "sketch")
        .groupBy("entity")
        .agg(F.sum("total_rows").alias("total_rows"), top_items.alias("top"))
        .selectExpr("entity", "inline(top) AS (entity_id, rows_estimate)", "total_rows")
        .filter(col("rows_estimate") >= (min_share - max_error) * col("total_rows"))
    )
