"""Crawler detection: accounts with many views but no cart adds or orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    to_date,
    try_divide,
)

from ordercast.functions.dates import time_slot
from ordercast.functions.measures import count_actions, is_action_type, sum_columns
from ordercast.operators.joins import LookupTable
from ordercast.schemas import CART_ADD, ORDER, PAIR_KEY, VIEW
from ordercast.session import materialize

SECONDS_PER_MINUTE = 60


class CrawlerSplit(NamedTuple):
    """One summary row per crawler, and the action log with crawlers removed."""

    crawlers: DataFrame
    clean_log: DataFrame


def split_off_crawlers(actions: DataFrame, min_views: int) -> CrawlerSplit:
    """Summarise and filter out users with at least ``min_views`` views but no cart add or order."""
    crawler_counts = (
        actions.groupBy("user_id")
        .agg(
            count("*").alias("action_rows"),
            count_actions(VIEW).alias("view_rows"),
            bool_or(is_action_type(CART_ADD, ORDER)).alias("shops"),
        )
        .filter((col("view_rows") >= min_views) & ~col("shops"))
        .drop("shops")
    )
    crawlers = LookupTable(crawler_counts, ["user_id"], weight="action_rows")
    day = to_date("action_time").alias("day")
    minute = time_slot(col("action_time"), SECONDS_PER_MINUTE).alias("minute")
    minute_counts = actions.groupBy(*PAIR_KEY, day, minute).count()
    crawler_activity = materialize(
        crawlers.attach(minute_counts, spread_by=["sku_id", "minute"], how="left_semi")
    )
    product_counts = crawler_activity.groupBy("user_id").agg(
        count_distinct("sku_id").alias("product_count")
    )
    activity_stats = (
        crawler_activity.groupBy("user_id", "day", "minute")
        .agg(*sum_columns(["count"]))
        .groupBy("user_id")
        .agg(
            count_distinct("day").alias("active_days"),
            F.max("count").alias("peak_minute_actions"),
        )
    )
    crawler_summary = (
        crawlers.rows.join(product_counts, "user_id")
        .join(activity_stats, "user_id")
        .withColumn("log_share", try_divide("action_rows", lit(actions.count())))
    )
    clean_log = crawlers.attach(
        actions, spread_by=["sku_id", "action_time"], how="left_anti"
    )
    return CrawlerSplit(crawler_summary, clean_log)
