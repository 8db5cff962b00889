"""Running aggregates over the action stream.

Spark partially aggregates each batch before the shuffle and keeps one small state row per key, so
hot keys cause no skew and earlier actions are never reread.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    sequence,
    to_date,
    try_divide,
)

from ordercast.functions.dates import explode_dates
from ordercast.functions.measures import count_actions, is_action_type, sum_columns
from ordercast.operators.counts import window_counts, with_indicators
from ordercast.operators.ratios import with_ratios
from ordercast.operators.yardsticks import aggregate_cart_states, filter_open_carts
from ordercast.schemas import (
    CANDIDATE_KEY,
    CART_ADD,
    COUNT_COLUMNS,
    ORDER,
    PAIR_KEY,
    TABLES,
    VIEW,
)
from ordercast.sources.parquet import create_empty_df
from ordercast.streaming.job import StreamJob
from ordercast.streaming.live_table import LiveTable


class RunningAggregate(StreamJob):
    """Upserts the aggregates computed by ``transform`` into a table after each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]) -> None:
        super().__init__(spark, folder)
        schema = (
            self.transform(create_empty_df(spark, TABLES["user_actions"]))
            .schema.toNullable()
            .toDDL()
        )
        self.table = LiveTable(spark, f"{folder}/rows", schema, key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class WindowCounts(RunningAggregate):
    """Maintains trailing-window counts per candidate for an upcoming cutoff."""

    def __init__(
        self, spark: SparkSession, folder: str, cutoff: date, windows: Sequence[int]
    ) -> None:
        self.cutoff = cutoff
        self.windows = windows
        super().__init__(spark, folder, CANDIDATE_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return window_counts(stream_df, [self.cutoff], self.windows).drop("cutoff")


class ProductConversion(RunningAggregate):
    """Tracks action counts and conversion ratios per product since a start date.

    A single order can shift a median and therefore the ratios of many other products, so only the
    counts are stored and the ratios are computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, start_date: date) -> None:
        self.start_date = start_date
        super().__init__(spark, folder, ["sku_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        indicators_df = with_indicators(stream_df).filter(
            col("action_day") >= self.start_date
        )
        return indicators_df.groupBy("sku_id").agg(*sum_columns(COUNT_COLUMNS))

    def read(self) -> DataFrame:
        totals_df = self.table.read().withColumn("cutoff", explode_dates([date.max]))
        return with_ratios(totals_df, "product").drop("cutoff")


class OpenCarts(RunningAggregate):
    """Tracks products that users have added to their cart and not since removed or ordered.

    Cleared carts are retained in state so that a late-arriving cart add cannot reopen them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, PAIR_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_cart_states(stream_df, *PAIR_KEY)

    def read(self) -> DataFrame:
        return filter_open_carts(self.table.read())


class BrandDemand(RunningAggregate):
    """Counts views, cart adds and orders per category and brand in each date's trailing window."""

    def __init__(self, spark: SparkSession, folder: str, window_days: int) -> None:
        self.days = window_days
        super().__init__(spark, folder, ["cutoff", "cate", "brand"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_action_type(VIEW, CART_ADD, ORDER))
            .withColumn("days_before", explode(sequence(lit(1), lit(self.days))))
            .withColumn("cutoff", date_add(to_date("action_time"), "days_before"))
            .groupBy("cutoff", "cate", "brand")
            .agg(
                count_actions(VIEW).alias("view_rows"),
                count_actions(CART_ADD).alias("cart_rows"),
                count_actions(ORDER).alias("order_rows"),
            )
            .withColumn("orders_per_view", try_divide("order_rows", "view_rows"))
        )
