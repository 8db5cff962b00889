"""Conversion metrics by funnel step, lead time, user segment and time of day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    hour,
    to_date,
    try_divide,
    when,
)

from ordercast.functions.codes import AGE_BANDS
from ordercast.functions.dates import day_type
from ordercast.functions.measures import (
    count_actions,
    is_action_type,
    safe_divide,
    sum_columns,
    action_time,
)
from ordercast.schemas import CANDIDATE_KEY, CART_ADD, ORDER, PAIR_KEY, VIEW


def funnel(actions: DataFrame) -> DataFrame:
    """Compute the view-to-cart-to-order funnel per category and brand.

    A journey counts as ordered if a cart add falls between its first view and its last order. Only
    distinct cart-add timestamps are joined back, so a journey matches at most one row per second.
    """
    journeys = actions.groupBy(*CANDIDATE_KEY).agg(
        F.min(action_time(VIEW)).alias("first_view"),
        F.max(action_time(ORDER)).alias("last_order"),
    )
    cart_adds = (
        actions.filter(is_action_type(CART_ADD))
        .select(*CANDIDATE_KEY, "action_time")
        .distinct()
    )
    ordered_count = count_if(col("last_order") >= col("carted_at"))
    return (
        journeys.join(cart_adds, CANDIDATE_KEY, "left")
        .groupBy(*journeys.columns)
        .agg(
            expr(
                "min(action_time) FILTER (WHERE action_time >= first_view) AS carted_at"
            )
        )
        .groupBy("cate", "brand")
        .agg(
            count("*").alias("journeys"),
            count("first_view").alias("viewed"),
            count("carted_at").alias("carted"),
            ordered_count.alias("ordered"),
            (count("last_order") - ordered_count).alias("other_ordered"),
        )
        .withColumn("cart_rate", safe_divide("carted", "viewed"))
        .withColumn("order_rate", safe_divide("ordered", "carted"))
    )


def lead_times(actions: DataFrame) -> DataFrame:
    """Compute the distribution of days from first interaction to first order, per category."""
    lead_days = datediff(
        to_date(F.min(action_time(ORDER))), to_date(F.min("action_time"))
    )
    category_window = Window.partitionBy("cate")
    running_total = F.sum("pair_count").over(category_window.orderBy("lead_days"))
    return (
        actions.groupBy(*PAIR_KEY, "cate")
        .agg(lead_days.alias("lead_days"))
        .filter("lead_days IS NOT NULL")
        .groupBy("cate", "lead_days")
        .agg(count("*").alias("pair_count"))
        .withColumn(
            "cumulative_share",
            running_total / F.sum("pair_count").over(category_window),
        )
    )


def conversion_by_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute conversion by age band, sex and level, with cube subtotals labelled ``all``."""
    segment_cols = ["age_band", "sex_code", "level_code"]
    profiles = users.select(
        "user_id",
        when(col("age").isin(*AGE_BANDS), col("age")).alias("age_band"),
        col("sex").cast("string").alias("sex_code"),
        col("user_lv_cd").cast("string").alias("level_code"),
    )
    return (
        actions.groupBy("user_id")
        .agg(
            count_actions(VIEW).alias("view_rows"),
            count_actions(ORDER).alias("order_rows"),
        )
        .join(profiles, "user_id", "left")
        .fillna("unknown", segment_cols)
        .cube(*segment_cols)
        .agg(
            count("*").alias("user_count"),
            count_if(col("order_rows") > 0).alias("buyers"),
            *sum_columns(["view_rows", "order_rows"]),
        )
        .fillna("all", segment_cols)
        .withColumn("buyer_share", col("buyers") / col("user_count"))
    )


def conversion_by_hour(actions: DataFrame, holidays: Sequence[date]) -> DataFrame:
    """Compute orders per view by day type and hour; ``weight`` is the ratio to the overall rate."""
    # The unpartitioned window only spans aggregated rows: 24 hours for each of three day types.
    window = Window.partitionBy()
    overall_rate = try_divide(
        F.sum("order_rows").over(window), F.sum("view_rows").over(window)
    )
    return (
        actions.filter(is_action_type(VIEW, ORDER))
        .groupBy(
            day_type(to_date("action_time"), holidays).alias("day_kind"),
            hour("action_time").alias("hour_of_day"),
        )
        .agg(
            count_actions(VIEW).alias("view_rows"),
            count_actions(ORDER).alias("order_rows"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("orders_per_view", try_divide("order_rows", "view_rows"))
        .withColumn("weight", try_divide("orders_per_view", overall_rate))
    )
