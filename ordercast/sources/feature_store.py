"""Feature sets partitioned by cutoff and reused across training, backtests and restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordercast.config import FeatureSpec
from ordercast.operators.counts import daily_counts_around_cutoffs
from ordercast.operators.feature_sets import (
    FeatureParts,
    feature_schema,
    halved_set_from_parts,
    halved_sets,
    scoring_sets,
)
from ordercast.operators.sampling import Half
from ordercast.schemas import ShopTables
from ordercast.session import resolve_output_dir
from ordercast.sources.loaders import DailyCountTable
from ordercast.sources.parquet import write_and_read
from ordercast.sources.tables import read_shop
from ordercast.sources.versions import SourceVersion, get_or_build_cutoffs

FeatureBuilder = Callable[[list[date]], DataFrame]


def load_current_shop(
    spark: SparkSession, data_dir: str, output_dir: str
) -> ShopTables:
    """Load the tables in ``data_dir``, including late-arriving actions from ``output_dir``.

    If ``output_dir`` has daily counts built from this action log, they replace the raw log.
    """
    shop = read_shop(spark, data_dir)
    counts = DailyCountTable.within(spark, output_dir)
    return (
        shop._replace(actions=counts.as_actions())
        if counts.covers(shop.actions)
        else shop
    )


@dataclass(frozen=True)
class FeatureStore:
    """A cache of a shop's feature sets that builds only missing or stale cutoffs.

    Sets are stored as Parquet under ``labelled/cutoff=...`` and ``scoring/<category>/cutoff=...``.
    A partition is up to date if its marker file matches the spec and the source file version.
    For changes that do not affect the files, such as a new filter, pass the cutoff in ``rebuild``.
    """

    shop: ShopTables
    path: str
    spec: FeatureSpec = FeatureSpec()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        spec: FeatureSpec = FeatureSpec(),
    ) -> "FeatureStore":
        """Open the store under ``output_dir``, using the source tables in ``data_dir``."""
        return cls(
            load_current_shop(spark, data_dir, output_dir),
            f"{output_dir}/features",
            spec,
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the shop's tables belong to."""
        return self.shop.actions.sparkSession

    def labelled(
        self,
        cutoffs: Sequence[date],
        rebuild: Sequence[date] = (),
        *,
        by_day: bool = False,
    ) -> DataFrame:
        """Return the labelled feature sets for the cutoffs, across all categories.

        With ``by_day``, windows and labels share one log scan through a staging table of daily
        counts. This suits a series of cutoffs, whose windows are aggregated by day anyway.
        """
        return self._halved(
            cutoffs, rebuild, self._build_by_day if by_day else None
        ).drop("half")

    def half(self, cutoffs: Sequence[date], half: Half) -> DataFrame:
        """Return one split of the labelled sets by filtering on the stored ``half`` column."""
        return self._halved(cutoffs).filter(col("half") == half).drop("half")

    def labelled_from(self, parts: FeatureParts, cutoff: date) -> DataFrame:
        """Return the labelled set for a cutoff, building it from stored ``parts`` if needed."""

        def build(_: list[date]) -> DataFrame:
            return halved_set_from_parts(parts, self.shop, cutoff, self.spec)

        return self._halved([cutoff], build=build).drop("half")

    def scoring(
        self, cutoffs: Sequence[date], category: int, rebuild: Sequence[date] = ()
    ) -> DataFrame:
        """Return one category's unlabelled feature sets for the cutoffs."""
        schema = feature_schema(self.spec, labelled=False)
        build = partial(scoring_sets, self.shop, spec=self.spec, category=category)
        return self._provide(
            f"scoring/category_{category}", schema, build, cutoffs, rebuild
        )

    @cached_property
    def _version(self) -> SourceVersion:
        return SourceVersion.of(*self.shop)

    def _build_by_day(self, cutoffs: list[date]) -> DataFrame:
        lookback = max(self.spec.windows)
        horizon = self.spec.horizon_days
        daily_df = daily_counts_around_cutoffs(
            self.shop.actions, cutoffs, before=lookback, after=horizon
        )
        # Unlike a checkpoint, Parquet is compact and supports column pruning.
        staged_df = write_and_read(daily_df, f"{resolve_output_dir(self.spark)}/days")
        return halved_sets(self.shop, cutoffs, self.spec, staged_df)

    def _halved(
        self,
        cutoffs: Sequence[date],
        rebuild: Sequence[date] = (),
        build: FeatureBuilder | None = None,
    ) -> DataFrame:
        schema = f"{feature_schema(self.spec, labelled=True)}, half STRING"
        build = build or partial(halved_sets, self.shop, spec=self.spec)
        return self._provide("labelled", schema, build, cutoffs, rebuild)

    def _provide(
        self,
        name: str,
        schema: str,
        build: FeatureBuilder,
        cutoffs: Sequence[date],
        rebuild: Sequence[date],
    ) -> DataFrame:
        horizon = timedelta(self.spec.horizon_days)
        cache_keys = {
            cutoff: repr((self._version.through(cutoff + horizon), self.spec))
            for cutoff in (*cutoffs, *rebuild)
        }
        features = get_or_build_cutoffs(
            self.spark, f"{self.path}/{name}", schema, cache_keys, build, rebuild
        )
        return features.filter(col("cutoff").isin(*cutoffs))
