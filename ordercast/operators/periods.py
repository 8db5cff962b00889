"""Date-range filters and cutoff window joins for actions.

``actions`` can be the raw log or a table of daily counts: all bounds fall on midnight, so both
give the same results. Ranges are half-open: the start is inclusive and the end is exclusive.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date

from ordercast.functions.dates import explode_dates


def action_day(actions: DataFrame) -> Column:
    """Return a column expression for the calendar date of each row."""
    return (
        col("action_day") if "action_day" in actions.columns else to_date("action_time")
    )


def filter_date_range(actions: DataFrame, start: date, end: date) -> DataFrame:
    """Filter actions to ``[start, end)``. The bounds are pushed down to prune month partitions."""
    if "action_month" in actions.columns:
        month_bounds = f"{start:%Y-%m}", f"{end - timedelta(1):%Y-%m}"
        actions = actions.filter(col("action_month").between(*month_bounds))
    day = action_day(actions)
    return actions.filter((day >= start) & (day < end))


def join_cutoff_windows(
    actions: DataFrame, cutoffs: Sequence[date], *, before: int = 0, after: int = 0
) -> DataFrame:
    """Join each action to every cutoff T whose window ``[T - before, T + after)`` contains it.

    ``before`` and ``after`` are in days. Adds ``cutoff`` and ``days_before``, which is 1 on the day
    before the cutoff and 0 on the cutoff date. All cutoffs share one scan.
    """
    start = min(cutoffs) - timedelta(before)
    end = max(cutoffs) + timedelta(after)
    return (
        filter_date_range(actions, start, end)
        .withColumn("cutoff", explode_dates(cutoffs))
        .withColumn("days_before", datediff("cutoff", action_day(actions)))
        .filter(col("days_before").between(1 - after, before))
    )


def create_cutoffs_df(spark: SparkSession, cutoffs: Sequence[date]) -> DataFrame:
    """Create one row per cutoff, for reports that must include cutoffs with no data."""
    return spark.range(1, numPartitions=1).select(
        explode_dates(cutoffs).alias("cutoff")
    )
