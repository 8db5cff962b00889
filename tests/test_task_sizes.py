"""Wide DataFrames are repartitioned based on row count, regardless of session shuffle settings."""

import re

import pytest

from ordercast.config import TRAINING_CUTOFF, generate_cutoffs
from ordercast.operators import task_sizes
from ordercast.operators.joins import LookupTable
from ordercast.plans import features, features_sql
from ordercast.session import session_settings
from ordercast.sources.tables import SHOP_TABLES, read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    largest_partition_share,
    get_physical_plan,
)

CUTOFFS = generate_cutoffs(TRAINING_CUTOFF, 3)


@pytest.fixture(scope="module")
def busy_dir(spark, empty_dir, tmp_path_factory):
    """Write a synthetic log for 3,000 users, large enough that its counts may not fit in one task."""
    data_dir = str(tmp_path_factory.mktemp("busy"))
    tables = {name: read_table(spark, empty_dir, name) for name in SHOP_TABLES}
    tables["user_actions"] = spark.range(1_200_000).selectExpr(
        "id % 3000 AS user_id",
        "id % 6000 AS sku_id",
        f"TIMESTAMP_NTZ'{CUTOFFS[0]}' - INTERVAL 1 HOUR AS action_time",
        "1 AS action_type",
        "8 AS cate",
        "1 AS brand",
    )
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture
def one_shuffle_task(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 2**19)


def test_partition_count_scales_with_row_count(spark):
    assert task_sizes.estimate_num_partitions(spark, 1000, 50) == 0
    for row_count in (10**7, 10**9, 10**11):
        rows_per_partition = row_count / task_sizes.estimate_num_partitions(
            spark, row_count, 50
        )
        assert rows_per_partition * 50 * task_sizes.VALUE_BYTES <= task_sizes.TASK_BYTES


@pytest.mark.parametrize("partitions", ["1", "200"])
def test_shuffle_lookup_join_uses_requested_partition_count(spark, partitions):
    facts_df = spark.range(1000).selectExpr("id", "if(id < 500, 0, id) AS key")
    lookup = LookupTable(facts_df.groupBy("key").count(), ["key"], weight="count")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": partitions,
    }
    with session_settings(spark, settings):
        joined_df = lookup.attach(facts_df, spread_by=["id"], tasks=5)
        assert joined_df.rdd.getNumPartitions() == 5
        assert_rows_equal(joined_df, facts_df.join(lookup.rows, "key"))


def test_large_stacked_training_set_spans_multiple_partitions(
    spark, busy_dir, one_shuffle_task
):
    stacked_df = features.stacked_training_set(
        spark, busy_dir, cutoff_count=len(CUTOFFS)
    )
    assert largest_partition_share(stacked_df) < 0.7


def test_stacked_training_set_is_unchanged_by_repartitioning(
    spark, tiny_dir, as_if_large, small_tasks
):
    stacked_df = features.stacked_training_set(spark, tiny_dir)
    assert_matches_sql(stacked_df, tiny_dir, features_sql.STACKED_TRAINING_SET)


def test_backfill_writes_from_multiple_tasks_and_avoids_per_user_sums(
    spark, busy_dir, one_shuffle_task, tmp_path
):
    summary_df = features.feature_store_backfill(
        spark, busy_dir, cutoffs=CUTOFFS, first_run=0, output_dir=str(tmp_path)
    )
    writer_task_ids = {
        path.name.split("-")[1] for path in tmp_path.rglob("part-*.parquet")
    }
    assert len(writer_task_ids) > 1
    per_user_aggregates = re.findall(
        r"Keys \[2\]: .*user_id.*\nFunctions(.*)", get_physical_plan(summary_df)
    )
    assert set(per_user_aggregates) == {": []"}
    counts_df = summary_df["cutoff", "candidates", "user_count", "actions_15"]
    assert_rows_equal(
        counts_df, [(cutoff, 6000, 3000, 1_200_000) for cutoff in CUTOFFS]
    )


def test_large_nine_window_counts_expand_columns_after_last_shuffle(
    spark, busy_dir, one_shuffle_task
):
    counts_df = features.nine_window_counts(spark, busy_dir, cutoff=TRAINING_CUTOFF)
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(counts_df)
    )
    assert max(map(int, shuffle_column_counts)) == 11
    assert largest_partition_share(counts_df) < 0.7


def test_nine_window_counts_are_unchanged_by_repartitioning(
    spark, tiny_dir, small_tasks
):
    counts_df = features.nine_window_counts(spark, tiny_dir)
    assert "REPARTITION_BY_NUM" in get_physical_plan(counts_df)
    assert_matches_sql(counts_df, tiny_dir, features_sql.NINE_WINDOW_COUNTS)
