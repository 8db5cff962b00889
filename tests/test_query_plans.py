"""Test physical plans for predicate pushdown, pruning, shuffle cost and skew handling."""

import re
from datetime import date

import pytest

from ordercast.config import LABELLED_CUTOFFS
from ordercast.functions.dates import year_month
from ordercast.operators.counts import window_counts
from ordercast.operators.labels import build_ground_truth, get_ordered_pairs
from ordercast.operators.periods import filter_date_range
from ordercast.operators.ratios import aggregate_history
from ordercast.operators.switches import rank_next_products
from ordercast.session import session_settings
from ordercast.sources.tables import read_actions
from tests.support import get_physical_plan

CUTOFF = date(2016, 3, 26)


@pytest.fixture(scope="module")
def log(spark, tiny_dir):
    return read_actions(spark, tiny_dir)


def get_plan_detail(df, field_name: str) -> str:
    return " ".join(re.findall(rf"{field_name}: (.*)", get_physical_plan(df)))


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def test_window_counts_use_pruned_scan_and_single_shuffle(log):
    counts_df = window_counts(log, [CUTOFF])
    assert "GreaterThanOrEqual(action_time,2016-03-11T00:00)" in get_plan_detail(
        counts_df, "PushedFilters"
    )
    assert "LessThan(action_time,2016-03-26T00:00)" in get_plan_detail(
        counts_df, "PushedFilters"
    )
    assert "model_id" not in get_plan_detail(counts_df, "ReadSchema")
    assert len(get_shuffle_columns(counts_df)) == 1


def test_overlapping_cutoffs_are_exploded_after_last_shuffle(log):
    counts_df = window_counts(log, LABELLED_CUTOFFS)
    assert get_physical_plan(counts_df).count("ReadSchema") == 1
    assert get_shuffle_columns(counts_df) and not any(
        "cutoff" in columns for columns in get_shuffle_columns(counts_df)
    )


def test_labels_push_down_order_filter_and_history_prunes_columns(log):
    assert "EqualTo(action_type,4)" in get_plan_detail(
        get_ordered_pairs(log, [CUTOFF]), "PushedFilters"
    )
    read_schema = get_plan_detail(
        aggregate_history(log, "user", LABELLED_CUTOFFS), "ReadSchema"
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "user_id",
        "action_time",
        "action_type",
    ]


def test_date_range_filter_prunes_month_partitions(spark, log, tmp_path):
    with_month_df = log.withColumn("action_month", year_month("action_time"))
    with_month_df.write.partitionBy("action_month").parquet(
        str(tmp_path / "user_actions.parquet")
    )
    march_df = filter_date_range(
        read_actions(spark, str(tmp_path)), date(2016, 3, 1), date(2016, 4, 1)
    )
    assert re.findall(
        r"[<>]= (\S+)\)", get_plan_detail(march_df, "PartitionFilters")
    ) == ["2016-03", "2016-03"]


def test_top_products_limit_is_applied_before_shuffle(log):
    assert re.search(
        r"row_number\(\), 5, Partial", get_physical_plan(rank_next_products(log, 5))
    )


def test_hot_product_uses_skew_join_when_catalogue_is_too_large_to_broadcast(
    spark, as_if_large
):
    orders_df = spark.range(20_000).selectExpr(
        "id AS user_id",
        "if(id < 18000, 0, id) AS sku_id",
        f"TIMESTAMP_NTZ'{CUTOFF}' AS action_time",
        "4 AS action_type",
        "8 AS cate",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        ground_truth_df = build_ground_truth(
            orders_df, spark.range(20_000).toDF("sku_id"), [CUTOFF]
        )
        assert len(ground_truth_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(ground_truth_df)
