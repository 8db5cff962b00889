"""Streaming alerts for likely buyers, scored with a saved model."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from ordercast.config import TARGET_CATEGORY, THRESHOLD, FeatureSpec
from ordercast.functions.dates import explode_dates, start_of_day
from ordercast.functions.measures import sum_columns
from ordercast.models.purchase import PurchaseModel
from ordercast.operators.counts import (
    aggregate_window_counts,
    daily_counts,
    with_indicators,
)
from ordercast.operators.feature_sets import fill_defaults, with_product_features
from ordercast.operators.joins import LookupTable, with_join_hint
from ordercast.operators.periods import filter_date_range
from ordercast.operators.profiles import user_features
from ordercast.operators.ratios import (
    counts_since,
    aggregate_history,
    compute_ratio_medians,
    with_ratios,
)
from ordercast.operators.reviews import reviews_as_of
from ordercast.schemas import (
    CANDIDATE_KEY,
    COUNT_COLUMNS,
    PAIR_KEY,
    PROFILE_COLUMNS,
    ShopTables,
)
from ordercast.session import materialize
from ordercast.sources.parquet import create_empty_df, write_table
from ordercast.streaming.job import StreamJob
from ordercast.streaming.live_table import SNAPSHOT_INTERVAL, LiveTable

_COUNTS_DDL = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
_PROFILE_DDL = ", ".join(f"{name} INT" for name in PROFILE_COLUMNS)
USER_SCHEMA = (
    f"user_id BIGINT, last_action TIMESTAMP_NTZ, {_PROFILE_DDL}, {_COUNTS_DDL}"
)
DAY_SCHEMA = f"action_day DATE, user_id BIGINT, sku_id BIGINT, cate INT, brand INT, {_COUNTS_DDL}"
ALERT_SCHEMA = "user_id BIGINT, sku_id BIGINT, alert_time TIMESTAMP_NTZ, score DOUBLE"

DAY_KEY = ["action_day", *CANDIDATE_KEY]
_LATEST_VALUE_COLUMNS = ["last_action", *PROFILE_COLUMNS]
_TOTAL_ACTIONS_EXPR = " + ".join(COUNT_COLUMNS)

# Batch 0 holds the historical data, so streaming batches are stored starting at 1.
HISTORY_BATCH = 0


@dataclass(frozen=True)
class AlertRule:
    """Alert configuration: model, go-live date, features, target category and score threshold."""

    model: PurchaseModel
    live_from: date
    spec: FeatureSpec = FeatureSpec()
    category: int = TARGET_CATEGORY
    threshold: float = THRESHOLD


class BuyerAlerts(StreamJob):
    """Rescores all candidates of each active user and alerts once per user-product pair.

    Each batch scores a user once per active day in that batch, using the next midnight as the
    cutoff. ``alert_time`` is the user's last action on the first day the score reaches the
    threshold, so a multi-day backlog produces the same alerts as daily batches. A late-arriving
    action is counted under its event date and triggers rescoring as of the user's latest active day.

    Slowly changing data is frozen at go-live: user profiles, the medians used to impute ratios, and
    all product features. Each batch reads at most ``snapshot_every`` earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        make_table = partial(LiveTable, spark, snapshot_every=snapshot_every)
        self.users = make_table(f"{folder}/users", USER_SCHEMA, ["user_id"])
        self.days = make_table(
            f"{folder}/days", DAY_SCHEMA, DAY_KEY, partition_by=("action_day",)
        )
        self.alerts = make_table(f"{folder}/rows", ALERT_SCHEMA, PAIR_KEY)

    def start_from(self, shop: ShopTables) -> None:
        """Bootstrap state from historical data as of go-live, unless already initialized."""
        if self.alerts.batches.is_finished(HISTORY_BATCH) or self.has_started():
            return
        live_from = self.rule.live_from
        spec = self.rule.spec
        totals_df = materialize(
            aggregate_history(shop.actions, "user", [live_from], spec.history_start)
        )
        write_table(compute_ratio_medians(totals_df), f"{self.folder}/context/medians")
        write_table(self._product_features(shop), f"{self.folder}/context/products")
        users_df = totals_df.join(user_features(shop.users), "user_id", "full")
        last_action = col("last_day").cast("timestamp_ntz")
        self.users.update(
            users_df.withColumn("last_action", last_action), HISTORY_BATCH
        )
        recent_df = filter_date_range(
            shop.actions, live_from - timedelta(self._reach), live_from
        )
        self.days.update(self._watched_days(recent_df), HISTORY_BATCH)
        self.alerts.update(create_empty_df(self.spark, ALERT_SCHEMA), HISTORY_BATCH)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id += HISTORY_BATCH + 1
        user_lookup = self._moments(batch_df, batch_id)
        min_cutoff, max_cutoff, row_count = user_lookup.rows.agg(
            F.min("cutoff"), F.max("cutoff"), count("*")
        ).first()
        min_cutoff = min_cutoff or self.rule.live_from
        max_cutoff = max_cutoff or self.rule.live_from
        user_updates_df = user_lookup.rows.filter("is_latest").select(
            "user_id", *_LATEST_VALUE_COLUMNS, *COUNT_COLUMNS
        )
        self.users.update(user_updates_df, batch_id)

        in_lookback = col("action_day") >= min_cutoff - timedelta(self._reach)
        active_users_df = with_join_hint(user_updates_df.select("user_id"), row_count)
        stored_counts_df = self.days.read(
            batch_id,
            lambda df: df.filter(in_lookback).join(active_users_df, "user_id", "semi"),
        )
        new_counts_df = (
            self._watched_days(batch_df)
            .filter(in_lookback)
            .withColumn("is_new", lit(True))
        )
        daily_counts_df = (
            stored_counts_df.unionByName(new_counts_df, allowMissingColumns=True)
            .groupBy(*DAY_KEY)
            .agg(*sum_columns(COUNT_COLUMNS), F.max("is_new").alias("is_new"))
            .persist()
        )
        try:
            self.days.update(
                daily_counts_df.filter("is_new").drop("is_new"),
                batch_id,
                self._within_a_window,
            )
            features_df = self._features(
                daily_counts_df, user_lookup, min_cutoff, max_cutoff
            )
            existing_alerts_df = self.alerts.read(
                batch_id, lambda df: df.join(active_users_df, "user_id", "semi")
            )
            self.alerts.update(
                self._first_crossings(
                    features_df.join(existing_alerts_df, PAIR_KEY, "anti")
                ),
                batch_id,
            )
        finally:
            daily_counts_df.unpersist()

    def read(self) -> DataFrame:
        return self.alerts.read()

    @property
    def _reach(self) -> int:
        return max(self.rule.spec.windows)

    def _watched_days(self, actions_df: DataFrame) -> DataFrame:
        return daily_counts(actions_df.filter(col("cate") == self.rule.category))

    def _product_features(self, shop: ShopTables) -> DataFrame:
        """Build features for all known products, including those with no actions yet."""
        cutoffs = [self.rule.live_from]
        spec = self.rule.spec
        totals_df = aggregate_history(
            shop.actions, "product", cutoffs, spec.history_start
        )
        products_df = (
            shop.products.select("sku_id")
            .union(shop.reviews.select("sku_id"))
            .distinct()
            .withColumn("cutoff", explode_dates(cutoffs))
            .join(with_ratios(totals_df, "product"), ["cutoff", "sku_id"], "full")
        )
        reviews_df = reviews_as_of(shop.reviews, cutoffs, spec.review_calendar)
        features_df = with_product_features(products_df, shop.products, reviews_df)
        return features_df.drop("cutoff", "last_day", *COUNT_COLUMNS)

    def _context(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/context/{name}")

    @cached_property
    def _products(self) -> LookupTable:
        return LookupTable(self._context("products"), ["sku_id"], weight="source_rows")

    def _moments(self, batch_df: DataFrame, batch_id: int) -> LookupTable:
        """Return each user's totals, ratios and profile as of the cutoff after each active day."""
        new_counts_df = (
            with_indicators(batch_df)
            .groupBy("user_id", "action_day")
            .agg(
                F.max("action_time").alias("last_action"),
                *counts_since(self.rule.spec.history_start),
            )
        )
        active_users_df = with_join_hint(
            new_counts_df.select("user_id"), new_counts_df.count()
        )
        stored_users_df = self.users.read(
            batch_id, lambda df: df.join(active_users_df, "user_id", "semi")
        )
        # Each user has at most one row per day, so the date range bounds the window partition size.
        user_window = Window.partitionBy("user_id")
        cumulative_window = user_window.orderBy("cutoff")
        last_action_day = to_date("last_action")
        last_stored_day = F.max(when(col("action_day").isNull(), last_action_day)).over(
            user_window
        )
        running_totals_df = (
            stored_users_df.unionByName(new_counts_df, allowMissingColumns=True)
            .withColumn(
                "cutoff", date_add(greatest(last_action_day, last_stored_day), 1)
            )
            .select(
                "user_id",
                "action_day",
                col("cutoff").alias("own_cutoff"),
                (col("cutoff") == F.max("cutoff").over(user_window)).alias("is_latest"),
                *(
                    F.max(name).over(cumulative_window).alias(name)
                    for name in _LATEST_VALUE_COLUMNS
                ),
                *(
                    F.sum(name).over(cumulative_window).alias(name)
                    for name in COUNT_COLUMNS
                ),
            )
            .filter("action_day IS NOT NULL")
            .drop("action_day")
            .distinct()
            .withColumn("cutoff", explode_dates([self.rule.live_from]))
        )
        ratios_df = with_ratios(running_totals_df, "user", self._context("medians"))
        ratios_df = ratios_df.withColumns(
            {"cutoff": col("own_cutoff"), "activity": expr(_TOTAL_ACTIONS_EXPR)}
        )
        return LookupTable(
            ratios_df.drop("own_cutoff"), ["cutoff", "user_id"], weight="activity"
        )

    def _features(
        self,
        daily_counts_df: DataFrame,
        user_lookup: LookupTable,
        min_cutoff: date,
        max_cutoff: date,
    ) -> DataFrame:
        """Build candidate features, including ``last_action``, as of each of a user's cutoffs."""
        start_cutoff = greatest(date_add("action_day", 1), lit(min_cutoff))
        end_cutoff = least(date_add("action_day", self._reach), lit(max_cutoff))
        exploded_df = (
            daily_counts_df.filter(start_cutoff <= end_cutoff)
            .withColumn("cutoff", explode(sequence(start_cutoff, end_cutoff)))
            .withColumn("days_before", datediff("cutoff", "action_day"))
        )
        matched_df = user_lookup.attach(
            exploded_df, spread_by=["sku_id"], how="left_semi"
        )
        features_df = user_lookup.attach(
            aggregate_window_counts(matched_df, self.rule.spec.windows),
            spread_by=["sku_id"],
        )
        features_df = self._products.attach(features_df, spread_by=["user_id"])
        return fill_defaults(features_df, self.rule.spec, keep=["last_action"])

    def _first_crossings(self, features_df: DataFrame) -> DataFrame:
        time_asc_score_desc = struct("last_action", -col("score"))
        # Explode blocks predicate pushdown on the score, which would evaluate every tree twice.
        exploded_score = explode(array("score")).alias("score")
        return (
            self.rule.model.score(features_df)
            .select(*PAIR_KEY, "last_action", exploded_score)
            .filter(col("score") >= self.rule.threshold)
            .groupBy(*PAIR_KEY)
            .agg(
                F.min("last_action").alias("alert_time"),
                min_by("score", time_asc_score_desc).alias("score"),
            )
        )

    def _within_a_window(self, daily_counts_df: DataFrame) -> DataFrame:
        """Drop counts older than the longest window. Safe because a user's cutoff only advances."""
        users_df = self.users.read().selectExpr(
            "user_id", "last_action", f"{_TOTAL_ACTIONS_EXPR} AS activity"
        )
        user_lookup = LookupTable(users_df, ["user_id"], weight="activity")
        age_days = coalesce(datediff("last_action", "action_day"), lit(0))
        return user_lookup.attach(daily_counts_df, spread_by=["sku_id"]).filter(
            age_days < self._reach
        )


class ReplayedBuyerAlerts(BuyerAlerts):
    """Buyer alerts for a full log replay, skipping actions already counted in the history batch."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("action_time") >= start_of_day(self.rule.live_from))
