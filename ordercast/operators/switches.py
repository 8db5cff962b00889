"""Product switches between consecutive views: next-viewed rankings and substitute groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    row_number,
    sequence,
)

from ordercast.config import VISIT_GAP_MINUTES
from ordercast.functions.dates import seconds_interval, time_slot
from ordercast.functions.measures import is_action_type
from ordercast.operators.graph import find_connected_components
from ordercast.operators.joins import LookupTable
from ordercast.schemas import VIEW
from ordercast.session import materialize

# Width of the time buckets used to sort views, in gaps. The last gap is copied to the next bucket.
GAPS_PER_TIME_BUCKET = 8


def find_product_switches(
    actions: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Return ``user_id``, ``sku_id`` and ``next_sku_id`` for consecutive views of different products.

    Views more than ``gap_minutes`` apart are not a switch, so a user's views need not be sorted in
    one partition. They are split into time buckets, each overlapping the end of the previous one.
    """
    max_gap = seconds_interval(60 * gap_minutes)
    bucket_seconds = 60 * gap_minutes * GAPS_PER_TIME_BUCKET
    view_time = col("action_time")
    bucket_window = Window.partitionBy("user_id", "slot").orderBy(
        view_time, "next_sku_id"
    )
    return (
        actions.filter(is_action_type(VIEW))
        .select("user_id", view_time, col("sku_id").alias("next_sku_id"))
        .distinct()
        .withColumn("own_slot", time_slot(view_time, bucket_seconds))
        .withColumn(
            "slot",
            explode(
                sequence("own_slot", time_slot(view_time + max_gap, bucket_seconds))
            ),
        )
        .withColumn("sku_id", lag("next_sku_id").over(bucket_window))
        .withColumn("pause", view_time - lag(view_time).over(bucket_window))
        .filter(
            expr("slot = own_slot AND sku_id != next_sku_id")
            & (col("pause") <= max_gap)
        )
        .select("user_id", "sku_id", "next_sku_id")
    )


def rank_next_products(
    actions: DataFrame, top_k: int, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Return each product's ``top_k`` next-viewed products, ranked by distinct users."""
    switch_counts = materialize(
        find_product_switches(actions, gap_minutes)
        .groupBy("sku_id", "next_sku_id")
        .agg(count_distinct("user_id").alias("user_count"))
    )
    totals = switch_counts.groupBy("sku_id").agg(
        F.sum("user_count").alias("all_switches")
    )
    # Spark applies the per-product limit before the shuffle, unless the window also computes a sum.
    rank_window = Window.partitionBy("sku_id").orderBy(
        desc("user_count"), "next_sku_id"
    )
    return (
        switch_counts.withColumn("next_rank", row_number().over(rank_window))
        .filter(col("next_rank") <= top_k)
        .join(totals, "sku_id")
        .selectExpr(
            *switch_counts.columns,
            "user_count / all_switches AS switch_share",
            "next_rank"
        )
    )


def find_substitute_groups(
    actions: DataFrame,
    min_users: int,
    max_viewers_per_switcher: int,
    gap_minutes: int = VISIT_GAP_MINUTES,
) -> DataFrame:
    """Group viewed products into connected components; a product with no edges is its own group.

    Two products share an edge if at least ``min_users`` users switched between them, and those
    users make up at least ``1 / max_viewers_per_switcher`` of each product's viewers.
    """
    views = actions.filter(is_action_type(VIEW))
    viewer_counts = views.groupBy("sku_id").agg(
        count_distinct("user_id").alias("viewers")
    )
    viewer_lookup = LookupTable(viewer_counts, ["sku_id"], weight="viewers")
    switches = find_product_switches(actions, gap_minutes)
    edges = materialize(
        _build_edges(switches, viewer_lookup, min_users, max_viewers_per_switcher)
    )
    degrees = (
        edges.select(explode(array("low", "high")).alias("sku_id"))
        .groupBy("sku_id")
        .agg(count("*").alias("links"))
    )
    members = materialize(
        viewer_lookup.rows.join(
            find_connected_components(edges).toDF("sku_id", "root"), "sku_id", "left"
        )
        .join(degrees, "sku_id", "left")
        .select("sku_id", coalesce("root", "sku_id").alias("group_sku_id"), "links")
        .fillna({"links": 0})
    )
    group_sizes = members.groupBy("group_sku_id").agg(count("*").alias("group_size"))
    size_lookup = LookupTable(group_sizes, ["group_sku_id"], weight="group_size")
    members_with_size = size_lookup.attach(members, spread_by=["sku_id"])
    return members_with_size.select("sku_id", "group_sku_id", "group_size", "links")


def _build_edges(
    switches: DataFrame,
    viewer_lookup: LookupTable,
    min_users: int,
    max_viewers_per_switcher: int,
) -> DataFrame:
    endpoints = ["sku_id", "next_sku_id"]
    edges = (
        switches.groupBy(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
        )
        .agg(count_distinct("user_id").alias("users"))
        .filter(col("users") >= min_users)
    )
    for endpoint in ("low", "high"):
        edges = (
            viewer_lookup.attach(
                edges.withColumn("sku_id", col(endpoint)), spread_by=["low", "high"]
            )
            .filter(col("users") * max_viewers_per_switcher >= col("viewers"))
            .drop("sku_id", "viewers")
        )
    return edges.drop("users")
