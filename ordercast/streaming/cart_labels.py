"""Label cart adds by whether they convert to an order, handling out-of-order events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ordercast.functions.measures import is_action_type, action_time
from ordercast.schemas import CART_ADD, ORDER, PAIR_KEY
from ordercast.streaming.job import StreamJob
from ordercast.streaming.live_table import LiveTable

SCHEMA = "user_id BIGINT, sku_id BIGINT, cart_time TIMESTAMP_NTZ, order_time TIMESTAMP_NTZ, label INT"


class CartOrderLabels(StreamJob):
    """Matches each distinct cart add to its user-product pair's first order within the horizon.

    A stream-stream join would pair every add with every order. Instead, the state holds one row per
    pair and day with everything needed to label that day's adds: the same-day adds and orders, and
    the earliest order on the following days. Events are deduplicated, so row size is bounded by the
    number of seconds in a day. Only state rows updated by a batch are relabelled.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon_days: int) -> None:
        super().__init__(spark, folder)
        self.horizon_days = horizon_days
        self.labels = LiveTable(
            spark, f"{folder}/rows", SCHEMA, [*PAIR_KEY, "cart_time"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lookback_days = when(is_action_type(ORDER), self.horizon_days).otherwise(0)
        is_same_day = col("days_back") == 0
        return (
            stream_df.filter(is_action_type(CART_ADD, ORDER))
            .withColumn("days_back", explode(sequence(lit(0), lookback_days)))
            .groupBy(
                *PAIR_KEY, date_sub(to_date("action_time"), "days_back").alias("day")
            )
            .agg(
                collect_set(
                    when(is_same_day, struct("action_time", "action_type"))
                ).alias("own"),
                F.min(when(~is_same_day, col("action_time"))).alias("later_order"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rest_of_day_window = Window.partitionBy(*PAIR_KEY, "day").orderBy(
            desc("action_time")
        )
        next_order = coalesce(
            F.min(action_time(ORDER)).over(rest_of_day_window), "later_order"
        )
        within_horizon = expr(
            f"next_order < action_time + INTERVAL {self.horizon_days:d} DAYS"
        )
        labels_df = (
            batch_df.select(*PAIR_KEY, "day", "later_order", inline("own"))
            .withColumn("next_order", next_order)
            .filter(is_action_type(CART_ADD))
            .select(
                *PAIR_KEY,
                col("action_time").alias("cart_time"),
                when(within_horizon, col("next_order")).alias("order_time"),
                when(within_horizon, 1).otherwise(0).alias("label"),
            )
        )
        self.labels.update(labels_df, batch_id)

    def read(self) -> DataFrame:
        return self.labels.read()
