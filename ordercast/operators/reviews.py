"""Point-in-time lookups of review snapshots.

A lookup uses only the snapshot period that began on the last calendar date strictly before the
as-of date. It takes each product's latest row in that period, with no fallback to older periods.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, max_by, to_date, try_divide, when

from ordercast.config import REVIEW_CALENDAR
from ordercast.functions.dates import explode_dates, last_date_before
from ordercast.functions.measures import count_actions, is_action_type, sum_columns
from ordercast.schemas import ORDER, REVIEW_COLUMNS, UNKNOWN, VIEW


def reviews_as_of(
    snapshots: DataFrame,
    cutoffs: Sequence[date],
    calendar: Sequence[date] = REVIEW_CALENDAR,
) -> DataFrame:
    """Return each product's review columns as of each cutoff."""
    first_period_start = max(
        (day for day in calendar if day < min(cutoffs)), default=min(cutoffs)
    )
    snapshot_date = col("dt")
    return (
        snapshots.filter(
            (snapshot_date >= first_period_start) & (snapshot_date < max(cutoffs))
        )
        .withColumn("cutoff", explode_dates(cutoffs))
        .filter(
            (snapshot_date >= last_date_before("cutoff", calendar))
            & (snapshot_date < col("cutoff"))
        )
        .groupBy("cutoff", "sku_id")
        .agg(*[max_by(name, "dt").alias(name) for name in REVIEW_COLUMNS])
    )


def compute_conversion_by_review_state(
    actions: DataFrame, snapshots: DataFrame, calendar: Sequence[date] = REVIEW_CALENDAR
) -> DataFrame:
    """Count views and orders by category and by the review state as of the action date.

    The log is aggregated by product and day before the as-of join, and the snapshot period is part
    of the join key, so popular products do not skew the join.
    """
    state_cols = ["comment_num", "has_bad_comment"]
    daily_counts = (
        actions.filter(is_action_type(VIEW, ORDER))
        .groupBy("sku_id", "cate", to_date("action_time").alias("day"))
        .agg(
            count_actions(VIEW).alias("view_rows"),
            count_actions(ORDER).alias("order_rows"),
        )
        .withColumn("period", last_date_before("day", calendar))
    )
    period_snapshots = snapshots.withColumn(
        "period", last_date_before("dt", calendar, inclusive=True)
    )
    prior_snapshot_date = when(col("dt") < col("day"), col("dt"))
    return (
        daily_counts.join(period_snapshots, ["sku_id", "period"], "left")
        .groupBy(*daily_counts.columns)
        .agg(*[max_by(name, prior_snapshot_date).alias(name) for name in state_cols])
        .fillna(UNKNOWN, state_cols)
        .groupBy("cate", *state_cols)
        .agg(
            *sum_columns(["view_rows", "order_rows"]),
            count_distinct("sku_id").alias("product_count")
        )
        .withColumn("orders_per_view", try_divide("order_rows", "view_rows"))
    )
