"""Source data quality audits: cross-table integrity, duplicate actions and snapshot consistency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    nanvl,
    to_date,
)

from ordercast.functions.measures import is_action_type, sum_columns
from ordercast.operators.joins import LookupTable
from ordercast.schemas import (
    ACTION_TYPES,
    CANDIDATE_KEY,
    PAIR_KEY,
    ShopTables,
    get_column_names,
)
from ordercast.session import materialize

SNAPSHOT_CHECKS = ["missing_dates", "off_calendar_rows", "decreases", "contradictions"]


def audit_integrity(
    tables: ShopTables, start: date, end: date, category: int
) -> DataFrame:
    """Count the failing actions, and their distinct users and products, for each check."""
    conditions = {
        "no_profile": "has_profile IS NULL",
        "before_registration": "day < user_reg_tm",
        "not_in_catalogue": f"cate = {category} AND listed_cate IS NULL",
        "catalogue_mismatch": "cate != listed_cate OR brand != listed_brand",
        "several_codes": "has_several_codes",
        "no_reviews": "has_reviews IS NULL",
        "outside_period": f"day < DATE'{start}' OR day >= DATE'{end}'",
    }
    checks = {
        name: f"if({condition}, logged, 0)" for name, condition in conditions.items()
    }
    checks["unknown_type"] = "of_unknown_type"
    stack_args = ", ".join(
        f"'{name}', {count_expr}" for name, count_expr in checks.items()
    )
    check_names = tables.actions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(checks))).alias("check_name")
    )
    return (
        _enrich_action_counts(tables)
        .selectExpr(
            *PAIR_KEY,
            f"stack({len(checks)}, {stack_args}) AS (check_name, action_rows)",
        )
        .filter("action_rows > 0")
        .unionByName(check_names, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            *sum_columns(["action_rows"]),
            count_distinct("user_id").alias("user_count"),
            count_distinct("sku_id").alias("product_count"),
        )
    )


def _enrich_action_counts(tables: ShopTables) -> DataFrame:
    """Count actions per candidate and day, then join user and product attributes."""
    daily_counts = materialize(
        tables.actions.groupBy(*CANDIDATE_KEY, to_date("action_time").alias("day")).agg(
            count("*").alias("logged"),
            count_if(~is_action_type(*ACTION_TYPES)).alias("of_unknown_type"),
        )
    )
    profiles = tables.users.selectExpr("user_id", "user_reg_tm", "true AS has_profile")
    users = daily_counts.groupBy("user_id").count().join(profiles, "user_id", "left")
    catalogue = tables.products.selectExpr(
        "sku_id", "cate AS listed_cate", "brand AS listed_brand"
    )
    products = (
        daily_counts.groupBy("sku_id")
        .agg(
            count("*").alias("count"),
            expr(
                "min(cate) < max(cate) OR min(brand) < max(brand) AS has_several_codes"
            ),
        )
        .join(catalogue, "sku_id", "left")
        .join(
            tables.reviews.selectExpr("sku_id", "true AS has_reviews").distinct(),
            "sku_id",
            "left",
        )
    )
    for dimension, join_key in ((users, "user_id"), (products, "sku_id")):
        lookup = LookupTable(dimension, [join_key], weight="count")
        daily_counts = lookup.attach(daily_counts, spread_by=[*PAIR_KEY, "day"]).drop(
            "count"
        )
    return daily_counts


def audit_duplicates(actions: DataFrame) -> DataFrame:
    """Measure how much exact duplicates inflate the row counts per day and action type."""
    copies = col("copies")
    return (
        actions.groupBy(*get_column_names("user_actions"))
        .agg(count("*").alias("copies"))
        .groupBy(to_date("action_time").alias("action_day"), "action_type")
        .agg(
            F.sum(copies).alias("action_rows"),
            count("*").alias("distinct_rows"),
            count_if(copies > 1).alias("repeated_groups"),
            F.max(copies).alias("max_copies"),
        )
        .withColumn(
            "surplus_share", expr("(action_rows - distinct_rows) / action_rows")
        )
    )


def audit_snapshots(snapshots: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Find products whose review history has gaps, extra dates, decreasing totals or conflicts.

    A product has at most one row per day, which bounds the size of its window partition.
    """
    on_calendar = col("dt").isin(list(calendar))
    previous_count = lag("comment_num").over(Window.partitionBy("sku_id").orderBy("dt"))
    has_bad_rate = nanvl("bad_comment_rate", lit(0.0)) > 0
    return (
        snapshots.withColumn("decreased", col("comment_num") < previous_count)
        .groupBy("sku_id")
        .agg(
            count("*").alias("snapshot_rows"),
            (len(set(calendar)) - count_if(on_calendar)).alias("missing_dates"),
            count_if(~on_calendar).alias("off_calendar_rows"),
            count_if("decreased").alias("decreases"),
            count_if((col("has_bad_comment") == 1) != has_bad_rate).alias(
                "contradictions"
            ),
        )
        .filter(greatest(*SNAPSHOT_CHECKS) > 0)
    )
