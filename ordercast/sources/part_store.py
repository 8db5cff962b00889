"""The four intermediate tables used to build a feature set, each cached until its source changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordercast.config import FeatureSpec
from ordercast.operators.counts import daily_counts_around_cutoffs, range_counts
from ordercast.operators.feature_sets import FeatureParts
from ordercast.operators.labels import get_ordered_pairs
from ordercast.operators.profiles import user_features
from ordercast.operators.reviews import reviews_as_of
from ordercast.schemas import COUNT_COLUMNS
from ordercast.session import materialize, run_concurrently
from ordercast.sources.tables import read_actions, read_table
from ordercast.sources.versions import (
    SourceVersion,
    get_or_build_cutoffs,
    get_or_build_table,
)

_CANDIDATE = "user_id BIGINT, sku_id BIGINT, cate INT, brand INT"
USER_SCHEMA = "user_id BIGINT, age INT, sex INT, user_lv_cd INT"
RANGE_SCHEMA = ", ".join([_CANDIDATE, *(f"{name} BIGINT" for name in COUNT_COLUMNS)])
LABEL_SCHEMA = f"cutoff DATE, {_CANDIDATE}, label INT"
REVIEW_SCHEMA = "cutoff DATE, sku_id BIGINT, comment_num INT, has_bad_comment INT, bad_comment_rate DOUBLE"

# Supplies daily counts to use instead of the action log. Called only when a table must be built.
DailyCountsProvider = Callable[[], DataFrame]


@dataclass(frozen=True)
class DerivedTableStore:
    """A cache of tables derived from ``data_dir`` that builds only missing or stale tables."""

    spark: SparkSession
    data_dir: str
    folder: str
    spec: FeatureSpec = FeatureSpec()

    def user_features(self) -> DataFrame:
        """Return the encoded user profile features."""
        profiles = read_table(self.spark, self.data_dir, "user_profiles")
        cache_key = SourceVersion.of(profiles).through()
        build = partial(user_features, profiles)
        return get_or_build_table(
            self.spark, f"{self.folder}/user_features", USER_SCHEMA, cache_key, build
        )

    def review_states(self, cutoffs: Sequence[date]) -> DataFrame:
        """Return each product's review features as of each cutoff."""
        snapshots = read_table(self.spark, self.data_dir, "comment_snapshots")
        version = SourceVersion.of(snapshots)
        calendar = self.spec.review_calendar
        cache_keys = {
            cutoff: repr((version.through(cutoff), calendar)) for cutoff in cutoffs
        }
        build = partial(reviews_as_of, snapshots, calendar=calendar)
        path = f"{self.folder}/review_states"
        return get_or_build_cutoffs(self.spark, path, REVIEW_SCHEMA, cache_keys, build)

    def range_counts(
        self, start: date, end: date, get_counts: DailyCountsProvider | None = None
    ) -> DataFrame:
        """Return the six action counts per candidate over ``[start, end)``."""
        actions, version = self._log
        path = f"{self.folder}/pair_counts/{start}_{end}"

        def build() -> DataFrame:
            return range_counts(get_counts() if get_counts else actions, start, end)

        return get_or_build_table(
            self.spark, path, RANGE_SCHEMA, version.through(end), build
        )

    def labels(
        self, cutoffs: Sequence[date], get_counts: DailyCountsProvider | None = None
    ) -> DataFrame:
        """Return the user-product pairs with an order in the label horizon after each cutoff."""
        (actions, version), horizon = self._log, self.spec.horizon_days
        cache_keys = {
            day: repr((version.through(day + timedelta(horizon)), horizon))
            for day in cutoffs
        }

        def build(stale_cutoffs: list[date]) -> DataFrame:
            return get_ordered_pairs(
                get_counts() if get_counts else actions, stale_cutoffs, horizon
            )

        return get_or_build_cutoffs(
            self.spark, f"{self.folder}/labels", LABEL_SCHEMA, cache_keys, build
        )

    def parts(self, cutoff: date) -> FeatureParts:
        """Return all four intermediate tables for a cutoff.

        The labels and the shorter windows share one scan of the action log. The longest window is
        scanned separately, because pre-aggregating it by day would shuffle its rows twice.
        """
        # Populate the cached property before starting threads, or each would list the files again.
        actions, _ = self._log
        max_window, *shorter_windows = sorted(self.spec.windows, reverse=True)

        @cache
        def get_daily_counts() -> DataFrame:
            lookback = max(shorter_windows, default=0)
            horizon = self.spec.horizon_days
            return materialize(
                daily_counts_around_cutoffs(
                    actions, [cutoff], before=lookback, after=horizon
                )
            )

        def get_window_counts(
            days: int, get_counts: DailyCountsProvider | None = None
        ) -> DataFrame:
            counts = self.range_counts(cutoff - timedelta(days), cutoff, get_counts)
            return counts.withColumn("window_days", lit(days))

        def get_labels_and_shorter_windows() -> list[DataFrame]:
            window_dfs = [
                get_window_counts(days, get_daily_counts) for days in shorter_windows
            ]
            return [self.labels([cutoff], get_daily_counts), *window_dfs]

        users, reviews, max_window_df, (labels, *window_dfs) = run_concurrently(
            self.spark,
            self.user_features,
            partial(self.review_states, [cutoff]),
            partial(get_window_counts, max_window),
            get_labels_and_shorter_windows,
        )
        return FeatureParts(
            users, reviews, reduce(DataFrame.union, window_dfs, max_window_df), labels
        )

    @cached_property
    def _log(self) -> tuple[DataFrame, SourceVersion]:
        actions = read_actions(self.spark, self.data_dir)
        return actions, SourceVersion.of(actions)
