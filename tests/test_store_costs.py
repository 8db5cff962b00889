"""Test that stored tables share action log scans and match the results of separate scans."""

from datetime import timedelta

import pytest

from ordercast.config import TRAINING_CUTOFF as CUTOFF
from ordercast.config import FeatureSpec, generate_cutoffs
from ordercast.operators import task_sizes
from ordercast.operators.counts import (
    daily_counts,
    range_counts,
    window_counts,
    estimate_window_tasks,
)
from ordercast.operators.feature_sets import halved_sets
from ordercast.operators.labels import get_ordered_pairs
from ordercast.plans import features
from ordercast.session import materialize
from ordercast.sources import feature_store, part_store
from ordercast.sources.part_store import DerivedTableStore
from ordercast.sources.tables import read_actions, read_shop
from ordercast.sources.versions import SourceVersion
from tests.datasets import make_action, write_tables
from tests.support import assert_rows_equal, get_physical_plan, track_scanned_rows

CUTOFFS = generate_cutoffs(CUTOFF, 3)

# Synthetic data covering duplicates, null keys, unknown types, and window and horizon boundaries.
EDGE_CASE_ACTIONS = [
    *[make_action(1, 1, "2016-03-25 23:59:59", 1)] * 2,
    *[make_action(1, 1, "2016-03-26 00:00:00", 4)] * 2,
    make_action(1, 1, "2016-03-27", 4, brand=0),
    make_action(1, 1, "2016-03-20", 4),
    make_action(2, 1, "2016-03-23 00:00:00", 9),
    make_action(2, 1, "2016-03-26", 2),
    make_action(2, 1, "2016-03-31 00:00:00", 4),
    make_action(2, 2, "2016-03-22 23:59:59", 2),
    make_action(2, 2, "2016-03-30 23:59:59", 4, cate=None, brand=None),
    make_action(3, 2, "2016-03-11 00:00:00", None),
    make_action(3, 3, "2016-03-10 23:59:59", 4),
    make_action(3, 3, "2016-03-06 00:00:00", 1),
    make_action(None, 1, "2016-03-24", 1),
    make_action(None, 1, "2016-03-28", 4),
    make_action(4, None, "2016-03-24", 4, cate=None),
    (5, 1, None, None, 4, 8, 1),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), user_actions=EDGE_CASE_ACTIONS)


def test_refresh_shares_action_log_scans(spark, odd_dir, tmp_path, monkeypatch):
    source_tables = read_shop(spark, odd_dir)
    actions_df, rows_read = track_scanned_rows(source_tables.actions)
    monkeypatch.setattr(part_store, "read_actions", lambda *_: actions_df)
    monkeypatch.setattr(
        features, "read_shop", lambda *_: source_tables._replace(actions=actions_df)
    )
    for _ in ("into an empty store", "with nothing to rebuild"):
        features.refresh_stored_tables(spark, odd_dir, output_dir=str(tmp_path))
        assert rows_read.value == 4 * len(EDGE_CASE_ACTIONS)


@pytest.mark.parametrize("windows", [(15, 3, 2, 1), (2,), (1, 16, 4)])
def test_derived_tables_match_separate_scans_on_edge_cases(
    spark, odd_dir, tmp_path, windows
):
    actions_df = read_actions(spark, odd_dir)
    derived_tables = DerivedTableStore(
        spark, odd_dir, str(tmp_path), FeatureSpec(windows=windows)
    ).parts(CUTOFF)
    assert_rows_equal(derived_tables.labels, get_ordered_pairs(actions_df, [CUTOFF]))
    for days in windows:
        stored_df = derived_tables.range_counts.filter(f"window_days = {days}").drop(
            "window_days"
        )
        assert_rows_equal(
            stored_df, range_counts(actions_df, CUTOFF - timedelta(days), CUTOFF)
        )


def test_derived_table_store_lists_files_once_per_source(
    spark, empty_dir, tmp_path, monkeypatch
):
    listed_sources, get_version = [], SourceVersion.of
    monkeypatch.setattr(
        SourceVersion, "of", lambda df: listed_sources.append(df) or get_version(df)
    )
    derived_tables = DerivedTableStore(spark, empty_dir, str(tmp_path)).parts(CUTOFF)
    assert len(listed_sources) == 3 and all(table.isEmpty() for table in derived_tables)


def test_task_estimate_from_counts_matches_raw_actions(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 1)
    actions_df = read_actions(spark, odd_dir)
    counts_df = range_counts(actions_df, CUTOFF - timedelta(15), CUTOFF)
    assert (
        estimate_window_tasks(actions_df, [CUTOFF], [15], counts_df)
        == estimate_window_tasks(actions_df, [CUTOFF], [15])
        > 0
    )


def test_backfill_shares_action_log_scans_on_edge_cases(
    spark, odd_dir, tmp_path, monkeypatch
):
    source_tables = read_shop(spark, odd_dir)
    actions_df, rows_read = track_scanned_rows(source_tables.actions)
    monkeypatch.setattr(
        feature_store,
        "read_shop",
        lambda *_: source_tables._replace(actions=actions_df),
    )
    options = {"cutoffs": CUTOFFS, "first_run": 0, "output_dir": str(tmp_path)}
    for _ in ("into an empty store", "with nothing to rebuild"):
        features.feature_store_backfill(spark, odd_dir, **options)
        assert rows_read.value == 3 * len(EDGE_CASE_ACTIONS)
    expected_df = halved_sets(source_tables, CUTOFFS, FeatureSpec())
    stored_df = spark.read.parquet(f"{tmp_path}/features/labelled")
    assert_rows_equal(stored_df.select(*expected_df.columns), expected_df)


def test_window_counts_from_daily_counts_use_single_shuffle(spark, odd_dir):
    actions_df = read_actions(spark, odd_dir)
    daily_counts_df = materialize(daily_counts(actions_df))
    counts_df = window_counts(daily_counts_df.union(daily_counts_df), CUTOFFS)
    assert get_physical_plan(counts_df).count(") Exchange") == 1
    assert_rows_equal(counts_df, window_counts(actions_df.union(actions_df), CUTOFFS))
