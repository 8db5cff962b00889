"""Approximate aggregation jobs that accept a small, known error to bound memory and reduce shuffle."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordercast import config
from ordercast.operators import sketches
from ordercast.session import resolve_output_dir
from ordercast.sources.parquet import write_and_read
from ordercast.sources.tables import read_actions

WINDOW_DAYS = max(config.WINDOWS)


def approx_ratio_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    end: date = config.PREDICTION_CUTOFF,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the ten medians used to impute user and product conversion ratios.

    Returns one row per entity and action type. ``pool_size`` is exact, and each median has a
    relative rank error of at most ``1 / accuracy``.
    """
    return sketches.estimate_ratio_medians(
        read_actions(spark, data_dir), start, end, accuracy
    )


def approx_rolling_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    first_cutoff: date = config.HISTORY_START + timedelta(WINDOW_DAYS),
    last_cutoff: date = config.PREDICTION_CUTOFF,
    days: int = WINDOW_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct candidates and users in the lookback window of every cutoff in the range.

    Writes one small sketch per day and category, then merges the sketches for each window.
    """
    daily_sketches = sketches.build_daily_sketches(read_actions(spark, data_dir))
    stored_sketches = write_and_read(
        daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    )
    return sketches.estimate_window_cardinalities(
        stored_sketches, first_cutoff, last_cutoff, days
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers and buyers per product, which are robust to duplicates and crawlers.

    Row counts are exact. The distinct counts have a standard error below 1%.
    """
    return sketches.estimate_reach(read_actions(spark, data_dir))


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter products and users that skew conversion ratios and training sets.

    Includes every ID with at least ``share`` of all rows, and none with less than ``share / 2``.
    """
    return sketches.estimate_heavy_hitters(read_actions(spark, data_dir), share)
