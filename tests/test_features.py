"""Tests for invariants of features, sampling and the feature store that must hold on any input."""

from datetime import date, timedelta
from functools import reduce
from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from ordercast.config import PREDICTION_CUTOFF, WINDOWS, FeatureSpec
from ordercast.operators.counts import (
    select_candidates,
    daily_counts,
    range_counts,
    window_counts,
)
from ordercast.operators.feature_sets import build_labelled_sets, scoring_sets
from ordercast.operators.ratios import compute_conversion_ratios
from ordercast.operators.sampling import (
    with_stratified_halves,
    with_train_validation_split,
)
from ordercast.plans import features_sql
from ordercast.plans.features import train_validation_split
from ordercast.schemas import CANDIDATE_KEY, window_columns
from ordercast.sources import versions
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.tables import read_shop
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    fail_after,
    get_file_mtimes,
)

EARLY = date(2016, 3, 21)
CUTOFF = date(2016, 3, 26)
LATE = date(2016, 3, 31)


@pytest.fixture(scope="module")
def shop(spark, awkward_dir):
    return read_shop(spark, awkward_dir)


def test_features_do_not_leak_data_on_or_after_cutoff(shop):
    pre_cutoff_shop = shop._replace(
        actions=shop.actions.filter(to_date("action_time") < CUTOFF),
        reviews=shop.reviews.filter(col("dt") < CUTOFF),
    )
    full_history_df = scoring_sets(shop, [CUTOFF, LATE]).filter(col("cutoff") == CUTOFF)
    assert_rows_equal(full_history_df, scoring_sets(pre_cutoff_shop, [CUTOFF]))


@pytest.mark.parametrize("cutoff", [date(2016, 2, 1), date(2016, 2, 3)])
def test_window_can_start_before_available_history(shop, awkward_dir, cutoff):
    query = f"FROM {features_sql.features(features_sql.cutoffs(str(cutoff)))}"
    assert_matches_sql(scoring_sets(shop, [cutoff]), awkward_dir, query)


def test_daily_counts_give_same_labelled_sets_as_raw_actions(shop):
    from_counts_df = build_labelled_sets(
        shop._replace(actions=daily_counts(shop.actions)), [CUTOFF, LATE]
    )
    assert_rows_equal(from_counts_df, build_labelled_sets(shop, [CUTOFF, LATE]))


def test_single_aggregation_matches_joined_per_window_counts(shop):
    window_dfs = [
        range_counts(shop.actions, CUTOFF - timedelta(days), CUTOFF).toDF(
            *CANDIDATE_KEY, *window_columns([days])
        )
        for days in WINDOWS
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, CANDIDATE_KEY, "full"), window_dfs
    ).fillna(0)
    assert_rows_equal(window_counts(shop.actions, [CUTOFF]).drop("cutoff"), joined_df)


@pytest.mark.parametrize("windows", [(), (3, 0), (2, 2)])
def test_rejects_invalid_windows(shop, windows):
    with pytest.raises(ValueError, match="windows"):
        window_counts(shop.actions, [CUTOFF], windows)


def test_duplicating_actions_does_not_change_conversion_ratios(shop):
    doubled_df = compute_conversion_ratios(
        shop.actions.union(shop.actions), "user", [CUTOFF]
    )
    assert_rows_equal(
        doubled_df, compute_conversion_ratios(shop.actions, "user", [CUTOFF])
    )


def test_stratified_split_rejects_unlabelled_candidates(shop):
    with pytest.raises(ValueError, match="label"):
        with_stratified_halves(select_candidates(shop.actions, [CUTOFF]))


def test_validation_split_is_unbiased_and_deterministic(spark, sample_dir):
    split_df = train_validation_split(spark, sample_dir)
    assert_matches_sql(
        split_df.drop("side"), sample_dir, features_sql.LABELLED_STACKED_CANDIDATES
    )

    validation_count_expr = count_if(col("side") == "validation")
    for *_, num_rows, num_validation in (
        split_df.cube("cutoff", "label")
        .agg(count("*"), validation_count_expr)
        .collect()
    ):
        assert abs(num_validation - 0.2 * num_rows) <= 2 * sqrt(num_rows) + 1
    assert_rows_equal(
        with_train_validation_split(split_df.repartition(3), 0.2, seed=0), split_df
    )
    assert (
        not with_train_validation_split(split_df, 0.2, seed=1)
        .exceptAll(split_df)
        .isEmpty()
    )


def test_store_builds_only_missing_partitions_and_requested_rebuilds(shop, tmp_path):
    store = FeatureStore(shop, str(tmp_path))
    early_partition, later_partition = (
        tmp_path / f"labelled/cutoff={cutoff}" for cutoff in (EARLY, CUTOFF)
    )
    store.labelled([EARLY])
    early_mtimes = get_file_mtimes(early_partition)

    assert_rows_equal(
        store.labelled([EARLY, CUTOFF]), build_labelled_sets(shop, [EARLY, CUTOFF])
    )
    later_mtimes = get_file_mtimes(later_partition)
    store.labelled([EARLY, CUTOFF])
    assert (get_file_mtimes(early_partition), get_file_mtimes(later_partition)) == (
        early_mtimes,
        later_mtimes,
    )

    store.labelled([EARLY, CUTOFF], rebuild=[CUTOFF])
    assert get_file_mtimes(early_partition) == early_mtimes
    assert get_file_mtimes(later_partition) != later_mtimes


def test_store_rebuilds_partially_written_partition(shop, tmp_path, monkeypatch):
    store = FeatureStore(shop, str(tmp_path))
    original_write = versions.write_cutoffs
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        partial_write = fail_after(lambda df, *args: original_write(df.limit(3), *args))
        patch.setattr(versions, "write_cutoffs", partial_write)
        store.labelled([CUTOFF])
    assert list(Path(store.path).rglob("*.parquet"))
    assert (
        store.labelled([CUTOFF]).count()
        == select_candidates(shop.actions, [CUTOFF]).count()
    )


def test_store_drops_stale_rows_on_spec_change_or_empty_rebuild(shop, tmp_path):
    FeatureStore(shop, str(tmp_path)).scoring([CUTOFF], 8)
    one_week_spec = FeatureSpec(windows=(7,))
    rebuilt_df = FeatureStore(shop, str(tmp_path), one_week_spec).scoring([CUTOFF], 8)
    assert rebuilt_df.agg(F.sum("action_1_7")).first()[0] > 0

    empty_input_store = FeatureStore(
        shop._replace(actions=shop.actions.limit(0)), str(tmp_path), one_week_spec
    )
    assert empty_input_store.scoring([CUTOFF], 8, rebuild=[CUTOFF]).isEmpty()
