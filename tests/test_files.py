"""Tests for CSV input and output, persisted results and scans with user-defined transforms."""

import re
import time
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from ordercast.config import BACKTEST_CUTOFFS
from ordercast.operators.periods import filter_date_range
from ordercast.plans.evaluation import decision_store
from ordercast.plans.exploration import crawler_users, explore_unknown_segments
from ordercast.plans.ingestion import catalogue_upsert, import_csv_exports
from ordercast.schemas import get_column_names
from ordercast.session import session_settings
from ordercast.sources.csv_files import (
    read_csv,
    read_lines,
    read_monthly_actions,
    write_monthly_actions,
)
from ordercast.sources.feeds import FEEDS, PRODUCT_FEED
from ordercast.sources.scan import map_batches
from ordercast.sources.tables import SHOP_TABLES, read_actions, read_table
from tests.datasets import write_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)

PAIR_SCHEMA = "user_id BIGINT, sku_id BIGINT"


def test_csv_exports_round_trip_into_data_dir(spark, tiny_dir, tmp_path):
    originals = {
        table: collect_sorted_rows(read_table(spark, tiny_dir, table))
        for table in SHOP_TABLES
    }
    for table, name in zip(
        SHOP_TABLES, ["actions_1", "users_2", "products_3", "comments_4"]
    ):
        _, feed = FEEDS[table]
        lines = [
            ",".join("" if v is None else str(v) for v in row)
            for row in originals[table]
        ]
        text = "\n".join([feed.header, *lines])
        (tmp_path / f"{name}.csv").write_text(text, encoding=feed.encoding or "utf-8")

    output_dir = tmp_path / "out"
    imported_df = import_csv_exports(
        spark, "", csv_path=str(tmp_path), output_dir=str(output_dir)
    )
    for table, rows in originals.items():
        assert_rows_equal(
            imported_df.where(f"table_name = '{table}'").select(
                *get_column_names(table)
            ),
            rows,
        )
        stored_df = read_table(spark, (output_dir / "DATA_DIR").read_text(), table)
        assert_rows_equal(stored_df.select(*get_column_names(table)), rows)


def test_csv_import_gives_same_result_from_table_and_directory(spark, tmp_path):
    # Synthetic files with deliberately malformed records.
    view_line = b"1,2,2016-03-01 10:00:00,,1,8,5"
    exports = [
        (
            1,
            "actions_201603_1.csv",
            b"\xef\xbb\xbf"
            + view_line
            + b"\r"
            + view_line
            + b"\r\n\xff\n\n"
            + view_line,
        ),
        (
            2,
            "users_2.csv",
            b"1,-1,0,1,\n2,\x81,0,1,\n" + "3,56岁以上,1,2,\n".encode("gbk"),
        ),
        (
            10,
            "users_10.csv",
            b"1,-1,0,2,\r\nuser_id,age,sex,user_lv_cd,user_reg_tm\r\n1,,,3,\r\n",
        ),
        (11, "old_users_11.csv", b"1,-1,0,4,"),
        (12, "products_12.csv", b""),
    ]
    for _, name, content in exports:
        (tmp_path / name).write_bytes(content)
    data_dir = write_tables(tmp_path / "data", csv_exports=exports)
    expected = [(1, None, None, 2)] * 3 + [(1, None, 3, None), (3, "56岁以上", 2, None)]
    for output_dir, csv_path in [
        (tmp_path / "a", None),
        (tmp_path / "b", str(tmp_path)),
    ]:
        imported_df = import_csv_exports(
            spark, data_dir, csv_path=csv_path, output_dir=str(output_dir)
        )
        assert_rows_equal(
            imported_df.select("user_id", "age", "user_lv_cd", "sku_id"), expected
        )
        reasons_df = spark.read.schema("reason STRING").parquet(
            f"{output_dir}/*/tables/quarantine/*"
        )
        assert_rows_equal(
            reasons_df, [("bad_shape",), ("blank",), ("bad_encoding",), ("header",)]
        )
        original_mtimes = get_file_mtimes(output_dir)
        import_csv_exports(
            spark, data_dir, csv_path=csv_path, output_dir=str(output_dir)
        )
        assert get_file_mtimes(output_dir) == original_mtimes


def test_upsert_applies_files_in_numeric_order(spark, empty_dir, tmp_path):
    for file_number in (2, 10):
        (tmp_path / f"products_{file_number}.csv").write_text(
            f"1,1,1,1,8,{file_number}"
        )
    assert (
        catalogue_upsert(spark, empty_dir, csv_path=str(tmp_path)).first().brand == 10
    )


def test_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:1000]))
    (tmp_path / "b.csv").write_text("\n".join(lines[1000:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = read_lines(spark, str(tmp_path), PRODUCT_FEED, after_line_id=10)
    assert_rows_equal(numbered_df.drop("file_name"), list(enumerate(lines, start=11)))


def test_date_range_scan_prunes_month_partitions(spark, awkward_dir, tmp_path):
    actions_df = read_actions(spark, awkward_dir)
    export_dir = tmp_path / "months"
    write_monthly_actions(actions_df, str(export_dir))
    # Add a corrupt file so that the scan fails if it reads this partition.
    (export_dir / "action_month=2016-04/damaged.csv").write_text("header\nnot,a,row")

    start, end = date(2016, 2, 21), date(2016, 4, 1)
    scanned_df = read_monthly_actions(spark, str(export_dir), start, end)
    assert_rows_equal(
        scanned_df, filter_date_range(actions_df, start, end).drop("model_id")
    )
    empty_df = read_monthly_actions(
        spark, str(export_dir), date(2015, 1, 1), date(2015, 3, 1)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == scanned_df.dtypes


def make_synthetic_actions(spark, num_rows: int, months: int):
    """Create a single partition of actions whose rows cycle through ``months`` months."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS user_id",
        "id AS sku_id",
        f"TIMESTAMP_NTZ'2000-01-01' + make_ym_interval(0, int(id % {months})) AS action_time",
        *[f"1 AS {name}" for name in ("model_id", "action_type", "cate", "brand")],
    )


def test_export_streams_rows_without_buffering_entire_input(spark, tmp_path):
    actions_df = make_synthetic_actions(spark, 100_000, months=3)
    export_dir = tmp_path / "months"

    def wait_for_monthly_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(export_dir.rglob("*.csv"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the export holds its rows back")
            time.sleep(0.05)

    original_conf = spark.conf.getAll
    write_monthly_actions(
        actions_df.mapInArrow(wait_for_monthly_files, actions_df.schema),
        str(export_dir),
    )
    assert spark.conf.getAll == original_conf
    assert spark.read.csv(str(export_dir), header=True).count() == 100_000


def test_export_preserves_rows_when_months_exceed_open_file_limit(spark, tmp_path):
    actions_df = make_synthetic_actions(spark, 500, months=125)
    export_dir = str(tmp_path / "months")
    write_monthly_actions(actions_df, export_dir)
    scanned_df = read_monthly_actions(
        spark, export_dir, date(2000, 1, 1), date(2011, 1, 1)
    )
    assert_rows_equal(scanned_df, actions_df.drop("model_id"))


def test_read_csv_raises_on_malformed_value(spark, tmp_path):
    (tmp_path / "products.csv").write_text(f"{PRODUCT_FEED.header}\n1,1,1,1,8,none")
    with pytest.raises(Exception, match="none"):
        read_csv(spark, str(tmp_path), PRODUCT_FEED).collect()


def read_submission_parts(path: str) -> list[str]:
    return [part.read_text() for part in sorted(Path(path).glob("*.csv"))]


def test_decision_store_overwrites_only_requested_partition(
    spark, tiny_dir, empty_dir, tmp_path
):
    first_cutoff, second_cutoff = BACKTEST_CUTOFFS[:2]
    original_rows = collect_sorted_rows(
        decision_store(spark, tiny_dir, output_dir=str(tmp_path))
    )
    original_mtimes = get_file_mtimes(tmp_path / f"decisions/cutoff={second_cutoff}")
    other_cutoff_rows = [row for row in original_rows if row[0] != first_cutoff]
    for scores_dir, expected in [
        (tiny_dir, original_rows),
        (empty_dir, other_cutoff_rows),
    ]:
        rewritten_df = decision_store(
            spark, scores_dir, cutoffs=(first_cutoff,), output_dir=str(tmp_path)
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "decisions"))[rewritten_df.columns],
            expected,
        )
    assert original_mtimes == get_file_mtimes(
        tmp_path / f"decisions/cutoff={second_cutoff}"
    )


def test_clean_log_excludes_only_crawler_users(spark, awkward_dir, tmp_path):
    crawlers_df = crawler_users(spark, awkward_dir, output_dir=str(tmp_path))
    crawler_ids = {row.user_id for row in crawlers_df.collect()}
    expected = [
        row
        for row in collect_sorted_rows(read_actions(spark, awkward_dir))
        if row[0] not in crawler_ids
    ]
    assert crawler_ids
    assert_rows_equal(spark.read.parquet(str(tmp_path / "clean_log")), expected)


def test_stored_segments_match_reported_sizes(spark, tiny_dir, tmp_path):
    reported_sizes = set(
        collect_sorted_rows(
            explore_unknown_segments(spark, tiny_dir, output_dir=str(tmp_path))
        )
    )
    for table in ("user_segments", "product_segments"):
        stored_sizes = collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table)).groupBy("segment").count()
        )
        assert len(stored_sizes) > 2 and set(stored_sizes) <= reported_sizes


def test_map_batches_preserves_id_precision_across_batches(spark):
    def filter_by_min_sku_id(batch: pd.DataFrame, least: int) -> pd.DataFrame:
        return batch[batch["sku_id"] >= least]

    rows = [(None, 9), (2**53 + 1, 9), (1, 1), (2, 1), (3, 1), (4, 9)]
    pairs_df = make_df(spark, PAIR_SCHEMA, rows).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows_equal(
            map_batches(pairs_df, filter_by_min_sku_id, {"least": 5}),
            [*rows[:2], rows[-1]],
        )
    assert map_batches(pairs_df) is pairs_df
