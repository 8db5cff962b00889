"""Incremental sessionization of the action stream.

Spark's built-in session windows either drop late rows or re-emit every session after each batch.
This job merges each batch with overlapping or adjacent stored sessions and rewrites only those.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ordercast.functions.dates import seconds_interval, time_slot
from ordercast.functions.measures import count_actions
from ordercast.operators.joins import with_join_hint
from ordercast.schemas import CART_ADD, ORDER, VIEW
from ordercast.streaming.job import StreamJob
from ordercast.streaming.live_table import LiveTable

SESSION_COLUMNS = ["user_id", "session_start", "session_end"]
SESSION_COUNT_COLUMNS = ["action_rows", "view_rows", "cart_rows", "order_rows"]
SCHEMA = (
    "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, action_rows BIGINT, "
    "view_rows BIGINT, cart_rows BIGINT, order_rows BIGINT, absorbed BOOLEAN"
)


class UserSessions(StreamJob):
    """Maintains user sessions, split wherever inactivity exceeds ``gap_minutes``.

    A late-arriving action may move a session's start or merge two sessions. The superseded session
    is then written as a tombstone, flagged ``absorbed``.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int) -> None:
        super().__init__(spark, folder)
        self.gap_seconds = 60 * gap_minutes
        self.sessions = LiveTable(
            spark, f"{folder}/rows", SCHEMA, ["user_id", "session_start"]
        )

    def write_batch(self, batch_df: DataFrame, number: int) -> None:
        partial_sessions_df = self._pieces(batch_df).persist()
        try:
            stored_df = self.within_reach(partial_sessions_df, number).withColumn(
                "is_new", lit(False)
            )
            self.sessions.update(
                self._changes(partial_sessions_df.unionByName(stored_df)), number
            )
        finally:
            partial_sessions_df.unpersist()

    def read(self) -> DataFrame:
        return self.sessions.read().filter("NOT absorbed").drop("absorbed")

    def within_reach(self, partial_sessions_df: DataFrame, number: int) -> DataFrame:
        """Return sessions stored before batch ``number`` that may merge with its partial sessions.

        The scan starts at the earliest bound across all users, but per-user bounds are applied
        before the aggregation, so a late action only causes that user's sessions to be reprocessed.
        """
        gap = seconds_interval(self.gap_seconds)
        user_bounds_df = partial_sessions_df.groupBy("user_id").agg(
            (F.min("session_start") - gap).alias("since"),
            (F.max("session_end") + gap).alias("until"),
        )
        user_count, min_time = user_bounds_df.agg(
            count("*"), F.min("since").cast("string")
        ).first()

        def filter_overlapping(versions_df: DataFrame) -> DataFrame:
            return (
                versions_df.filter(
                    col("session_end") >= lit(min_time).cast("timestamp_ntz")
                )
                .join(with_join_hint(user_bounds_df, user_count), "user_id")
                .filter("session_end >= since AND session_start <= until")
                .drop("since", "until")
            )

        return (
            self.sessions.read(number, among=filter_overlapping)
            .filter("NOT absorbed")
            .drop("absorbed")
        )

    def _pieces(self, actions_df: DataFrame) -> DataFrame:
        """Pre-aggregate actions into one partial session per user and gap-sized time bucket.

        Actions in a bucket always share a session. This bounds the rows per user by the time range,
        regardless of action volume.
        """
        return (
            actions_df.groupBy(
                "user_id", time_slot(col("action_time"), self.gap_seconds)
            )
            .agg(
                F.min("action_time").alias("session_start"),
                F.max("action_time").alias("session_end"),
                count("*").alias("action_rows"),
                count_actions(VIEW).alias("view_rows"),
                count_actions(CART_ADD).alias("cart_rows"),
                count_actions(ORDER).alias("order_rows"),
            )
            .select(*SESSION_COLUMNS, *SESSION_COUNT_COLUMNS, lit(True).alias("is_new"))
        )

    def _changes(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Merge partial sessions and return the new or updated sessions, plus any tombstones."""
        user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_time = col("session_start") - F.max("session_end").over(preceding_window)
        is_session_start = col("opens")
        session_window = Window.partitionBy("user_id", "session")
        totals = {
            name: F.sum(name).over(session_window) for name in SESSION_COUNT_COLUMNS
        }
        return (
            partial_sessions_df.withColumn(
                "opens",
                coalesce(idle_time > seconds_interval(self.gap_seconds), lit(True)),
            )
            .withColumn("session", count_if(is_session_start).over(user_window))
            .withColumns(
                {
                    **totals,
                    "session_end": F.max("session_end").over(session_window),
                    "changed": F.max("is_new").over(session_window),
                }
            )
            .filter(col("changed") & (is_session_start | ~col("is_new")))
            .select(
                *SESSION_COLUMNS,
                *SESSION_COUNT_COLUMNS,
                (~is_session_start).alias("absorbed"),
            )
        )
