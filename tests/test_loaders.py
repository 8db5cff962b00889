"""Test loader idempotency and failure recovery. All input lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from ordercast.sources import loaders
from ordercast.sources.loaders import (
    ActionTable,
    DailyCountTable,
    DimensionTable,
    ReviewTable,
)
from ordercast.sources.parquet import BatchTable, write_partitions
from tests.datasets import make_action, make_line_rows
from tests.support import (
    Stopped,
    assert_rows_equal,
    fail_after,
    get_file_mtimes,
    make_df,
)

VIEW_IN_MARCH = "1,2,2016-03-01 10:00:00,,1,8,100"
ORDER_IN_APRIL = "1.0,2,2016-04-01 00:00:00,,4,8,100"
ACTION_LINES = [VIEW_IN_MARCH, VIEW_IN_MARCH, "broken", ORDER_IN_APRIL]


def action_lines(spark, line_count=len(ACTION_LINES)):
    return make_df(spark, "action_lines", make_line_rows(ACTION_LINES[:line_count]))


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    table.write(1, spark.range(2))
    table.write(2, spark.range(5))
    (tmp_path / "batch=2/_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])


def test_replayed_and_overlapping_batches_load_each_line_once(spark, tmp_path):
    table = ActionTable(spark, str(tmp_path))
    for line_count in (3, 3, 4):
        table.load(action_lines(spark, line_count))
    assert_rows_equal(
        table.read().select("line_id", "action_month"),
        [(1, "2016-03"), (2, "2016-03"), (4, "2016-04")],
    )
    assert_rows_equal(
        table.quarantine.read().drop("batch"),
        [(3, "delivery.csv", "broken", "bad_shape")],
    )
    assert list(tmp_path.glob("rows/*/action_month=2016-04/*.parquet"))


@pytest.mark.parametrize("finished_writes", [1, 2, 3])
def test_retry_after_interrupted_merge_does_not_double_count(
    spark, tmp_path, monkeypatch, finished_writes
):
    table = DailyCountTable(spark, str(tmp_path))
    table.start_from(
        make_df(spark, "user_actions", [make_action(1, 2, "2016-03-01 10:00:00", 1)])
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            BatchTable, "write", fail_after(BatchTable.write, finished_writes)
        )
        table.load(action_lines(spark, 3))

    table.start_from(spark.range(1).select(raise_error("the log was read again")))
    table.load(action_lines(spark))
    assert_rows_equal(
        table.read().select("action_day", "action_1", "action_4", "late_actions"),
        [(date(2016, 3, 1), 3, 0, 2), (date(2016, 4, 1), 0, 1, 1)],
    )
    assert table.quarantine.read().count() == 1


def test_load_files_ingests_only_new_files(spark, tmp_path):
    header = "user_id,sku_id,time,model_id,type,cate,brand"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    table = ActionTable(spark, str(tmp_path / "table"))
    (input_dir / "actions 201604 (1%).csv").write_text(
        f"{header}\r\n{ORDER_IN_APRIL}\r\n"
    )
    table.load_files(str(input_dir))
    (input_dir / "actions 201603 [2].csv").write_text(
        f"{header}\n{VIEW_IN_MARCH}\n{VIEW_IN_MARCH}"
    )
    table.load_files(str(input_dir))
    table.load_files(str(input_dir))
    assert_rows_equal(
        table.read().select("line_id", "action_type"), [(2, 4), (4, 1), (5, 1)]
    )


def test_same_named_files_in_different_directories_are_each_loaded_once(
    spark, tmp_path
):
    table = DailyCountTable(spark, str(tmp_path / "table"))
    for month_dir, line in [
        ("action_month=2016-03", VIEW_IN_MARCH),
        ("2016/april", ORDER_IN_APRIL),
    ]:
        (tmp_path / "inbox" / month_dir).mkdir(parents=True)
        (tmp_path / "inbox" / month_dir / "actions.csv").write_text(line)
        for _ in range(3):
            table.load_files(str(tmp_path / "inbox"))
    assert_rows_equal(table.read().select("action_1", "action_4"), [(1, 0), (0, 1)])


def test_load_files_ingests_appended_lines_and_rejects_rewritten_files(spark, tmp_path):
    table = ActionTable(spark, str(tmp_path / "table"))
    csv_path = tmp_path / "inbox/actions.csv"
    csv_path.parent.mkdir()
    for line_count in (1, 4, 4):
        csv_path.write_text("\n".join(ACTION_LINES[:line_count]))
        table.load_files(str(csv_path.parent))
    for modified_lines in (ACTION_LINES[::-1] + [VIEW_IN_MARCH], ACTION_LINES[:2]):
        csv_path.write_text("\n".join(modified_lines))
        with pytest.raises(ValueError, match="actions.csv have changed"):
            table.load_files(str(csv_path.parent))
    assert_rows_equal(table.read().select("action_type"), [(1,), (1,), (4,)])
    assert table.quarantine.read().count() == 1


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path, monkeypatch):
    initial_rows = [(1, 1, 1, 1, 8, 5), (2, 1, 1, 1, 8, 5)]
    lines_df = make_df(
        spark,
        "product_lines",
        make_line_rows(["2,3,1,1,8,5", "2,-1,1,1,8,5", "3,1,1,1,8,5"]),
    )
    table = DimensionTable(spark, str(tmp_path), "products")
    table.start_from(make_df(spark, "products", initial_rows))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(BatchTable, "write", fail_after(BatchTable.write, 2))
        table.merge(lines_df)
    (tmp_path / "versions/batch=1/_SUCCESS").unlink()
    assert_rows_equal(table.read().drop("outcome"), initial_rows)

    table.merge(lines_df)
    columns = ["sku_id", "a1", "outcome"]
    assert_rows_equal(
        table.read()[columns], [(1, 1, "kept"), (2, -1, "updated"), (3, 1, "inserted")]
    )
    table.merge(lines_df)
    assert_rows_equal(
        table.read()[columns],
        [(1, 1, "kept"), (2, -1, "confirmed"), (3, 1, "confirmed")],
    )


def test_review_merge_rewrites_only_affected_partitions(spark, tmp_path):
    old_date = date(2016, 4, 4)
    updated_date = date(2016, 4, 11)
    new_date = date(2016, 4, 18)
    initial_rows = [
        (old_date, 1, 1, 0, 0.0),
        (updated_date, 1, 1, 0, 0.0),
        (updated_date, 2, 1, 0, 0.0),
    ]
    table = ReviewTable(spark, str(tmp_path))
    table.start_from(make_df(spark, "comment_snapshots", initial_rows))
    mtimes_before = get_file_mtimes(tmp_path / f"rows/dt={old_date}")

    lines = make_line_rows(
        [f"{updated_date},1,2,1,0.5", f"{new_date},1,3,1,0.25", f"{old_date},1,9,0,0"]
    )
    assert_rows_equal(
        table.merge(make_df(spark, "comment_lines", lines)),
        [
            (*initial_rows[0], "kept"),
            (updated_date, 1, 2, 1, 0.5, "updated"),
            (*initial_rows[2], "kept"),
            (new_date, 1, 3, 1, 0.25, "inserted"),
        ],
    )
    assert mtimes_before == get_file_mtimes(tmp_path / f"rows/dt={old_date}")

    table.start_from(make_df(spark, "comment_snapshots", initial_rows))
    after_empty_merge_df = table.merge(make_df(spark, "comment_lines", []))
    assert_rows_equal(after_empty_merge_df.select("outcome"), [("kept",)] * 4)


def test_review_merge_recovers_from_partial_partition_write(
    spark, tmp_path, monkeypatch
):
    day = date(2016, 4, 11)
    table = ReviewTable(spark, str(tmp_path))
    table.start_from(
        make_df(spark, "comment_snapshots", [(day, 1, 1, 0, 0.0), (day, 2, 1, 0, 0.0)])
    )
    lines_df = make_df(spark, "comment_lines", make_line_rows([f"{day},1,2,0,0"]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        write_partial_then_fail = fail_after(
            lambda df, *args: write_partitions(df.filter("sku_id = 1"), *args)
        )
        patch.setattr(loaders, "write_partitions", write_partial_then_fail)
        table.merge(lines_df)
    assert table.read().count() == 1
    assert_rows_equal(table.merge(lines_df)["sku_id", "comment_num"], [(1, 2), (2, 1)])
