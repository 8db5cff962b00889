"""Test that stored tables are reused until their source files change, then rebuilt."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordercast.config import TRAINING_CUTOFF, BoostingConfig
from ordercast.plans import features, features_sql
from ordercast.schemas import TABLES
from ordercast.sources import versions
from ordercast.sources.tables import read_actions
from ordercast.sources.versions import SourceVersion
from tests.datasets import (
    make_action,
    write_action_file,
    make_arrow_table,
    write_tables,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    fail_after,
    get_file_mtimes,
)

FAST_TRAINING_PARAMS = {
    "boosting": BoostingConfig(rounds=1, depth=1),
    "cutoff_count": 1,
}


@pytest.fixture
def data_dir(awkward_dir, tmp_path):
    """Return the path to a copy of the edge-case dataset that a test can safely modify."""
    return str(shutil.copytree(awkward_dir, tmp_path / "data 100%"))


def replace_table(data_dir: str, table_name: str, rows: list[tuple]) -> None:
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        Path(data_dir, f"{table_name}.parquet"),
    )


def test_refresh_rebuilds_only_tables_with_changed_sources(spark, data_dir, tmp_path):
    store_dir = tmp_path / "store"

    def refresh_and_get_rebuilt() -> set[str]:
        report_df = features.refresh_stored_tables(
            spark, data_dir, output_dir=str(store_dir)
        )
        stored_df = spark.read.parquet(f"{store_dir}/features/labelled").drop(
            "cutoff", "half"
        )
        assert_matches_sql(stored_df, data_dir, features_sql.TRAINING_FEATURE_SET)
        return {row.table_name for row in report_df.collect() if row.rebuilt}

    assert refresh_and_get_rebuilt() == set(features.CHECKSUMS)
    mtimes_before = get_file_mtimes(store_dir)
    features.training_feature_set(spark, data_dir, output_dir=str(store_dir))
    features.user_basic_features(spark, data_dir, output_dir=str(store_dir))
    assert (
        refresh_and_get_rebuilt() == set()
        and get_file_mtimes(store_dir) == mtimes_before
    )

    replace_table(data_dir, "user_profiles", [(1, None, 0, 4, None)])
    replace_table(data_dir, "comment_snapshots", [])
    assert refresh_and_get_rebuilt() == {
        "user_features",
        "review_states",
        "feature_set",
    }
    replace_table(data_dir, "user_actions", [make_action(1, 1, "2016-03-25", 1)])
    assert refresh_and_get_rebuilt() == {"range_counts", "labels", "feature_set"}


def test_partially_written_table_is_rebuilt(spark, data_dir, tmp_path, monkeypatch):
    original_write = versions.write_table
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            versions,
            "write_table",
            fail_after(lambda df, path: original_write(df.limit(1), path)),
        )
        features.user_basic_features(spark, data_dir, output_dir=str(tmp_path))
    user_features_df = features.user_basic_features(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(user_features_df, data_dir, features_sql.USER_BASIC_FEATURES)


def test_new_month_partition_preserves_source_version_of_earlier_months(
    spark, tmp_path
):
    write_action_file(
        tmp_path, "action_month=2016-03/1", [make_action(1, 1, "2016-03-01", 1)]
    )
    old_version = SourceVersion.of(read_actions(spark, str(tmp_path)))
    write_action_file(
        tmp_path, "action_month=2016-04/1", [make_action(1, 1, "2016-04-01", 1)]
    )
    new_version = SourceVersion.of(read_actions(spark, str(tmp_path)))
    assert old_version.through(date(2016, 3, 31)) == new_version.through(
        date(2016, 3, 31)
    )
    assert old_version.through(date(2016, 4, 1)) != new_version.through(
        date(2016, 4, 1)
    )
