"""Streaming jobs process each row exactly once, despite late data and restarts."""

import os
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from ordercast.plans import live, live_sql
from ordercast.schemas import PAIR_KEY, TABLES
from ordercast.sources.parquet import BatchTable
from ordercast.sources.tables import read_actions, read_shop
from ordercast.streaming.aggregates import OpenCarts
from ordercast.streaming.alerts import AlertRule, BuyerAlerts
from ordercast.streaming.cart_labels import CartOrderLabels
from ordercast.streaming.job import StreamJob
from ordercast.streaming.live_table import LiveTable
from ordercast.streaming.replay import replay_by_arrival, replay_in_order
from ordercast.streaming.sessions import UserSessions
from tests.datasets import make_action, write_action_file, write_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    fail_after,
    make_df,
)


def replay_batches(job, *batches):
    return replay_in_order(
        job, [make_df(job.spark, "user_actions", rows) for rows in batches]
    )


def at(time_str: str, day: int = 1) -> datetime:
    return datetime.fromisoformat(f"2016-03-{day:02} {time_str}")


def make_user_action(
    action_type: int, time_str: str, day: int = 1, product: int = 1
) -> tuple:
    return make_action(1, product, str(at(time_str, day)), action_type)


@pytest.mark.parametrize(
    "job",
    [
        live.stream_action_ingest,
        live.stream_window_counts,
        live.stream_product_conversion,
        live.stream_cart_order_labels,
        live.stream_open_carts,
        live.stream_user_sessions,
        live.stream_trailing_brand_demand,
    ],
)
def test_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        # The input chunks and their manifest are written first, so the stream fails at its second write.
        patch.setattr(BatchTable, "write", fail_after(BatchTable.write, 4))
        job(spark, awkward_dir, output_dir=str(tmp_path))
    resumed_df = job(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, getattr(live_sql, job.__name__.upper()))
    assert len(list(tmp_path.rglob("rows/batch=*"))) >= live.BATCHES


def test_chunks_staged_before_failure_are_not_streamed_twice(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(BatchTable, "write", fail_after(BatchTable.write))
        live.stream_window_counts(
            spark, awkward_dir, output_dir=str(tmp_path), batches=1
        )
    resumed_df = live.stream_window_counts(
        spark, awkward_dir, output_dir=str(tmp_path), batches=1
    )
    assert_matches_sql(resumed_df, awkward_dir, live_sql.STREAM_WINDOW_COUNTS)


def test_table_with_many_files_is_streamed_without_staging(
    spark, awkward_dir, tmp_path
):
    actions_df = read_actions(spark, awkward_dir)
    with_month_df = actions_df.withColumn(
        "action_month", col("action_time").cast("string").substr(1, 7)
    )
    with_month_df.write.partitionBy("action_month").parquet(
        str(tmp_path / "user_actions.parquet")
    )
    carts_df = live.stream_open_carts(
        spark, str(tmp_path), output_dir=str(tmp_path / "out")
    )
    assert_matches_sql(carts_df, awkward_dir, live_sql.STREAM_OPEN_CARTS)
    assert not list(tmp_path.rglob("pieces"))


@pytest.mark.parametrize("first_files", [1, 3, 4])
def test_rerun_ingests_new_files_regardless_of_initial_file_count(
    spark, tmp_path, first_files
):
    def run_and_count_views() -> int:
        conversion_df = live.stream_product_conversion(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return conversion_df.first().action_1

    for file_index in range(first_files):
        write_action_file(
            tmp_path, f"part {file_index}", [make_user_action(1, "10:00")] * 3
        )
    assert run_and_count_views() == 3 * first_files
    write_action_file(tmp_path, "later", [make_user_action(1, "10:00")])
    assert run_and_count_views() == run_and_count_views() == 3 * first_files + 1
    write_action_file(
        tmp_path, "later", [make_user_action(1, "10:00"), make_user_action(2, "11:00")]
    )
    with pytest.raises(ValueError, match="later.parquet has changed"):
        run_and_count_views()


def test_late_action_resessionizes_only_its_own_user(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path), gap_minutes=30)
    replay_batches(
        job,
        [
            make_action(user_id, 1, str(at("10:00", day)), 1)
            for user_id in (1, 2)
            for day in (1, 5, 9)
        ],
    )
    schema = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"
    spans_df = make_df(
        spark, schema, [(1, *[at("09:30")] * 2), (2, *[at("10:30", 9)] * 2)]
    )
    affected_df = job.within_reach(spans_df, number=1).select(
        "user_id", "session_start"
    )
    assert_rows_equal(affected_df, [(1, at("10:00")), (2, at("10:00", 9))])


def test_merge_on_read_table_skips_batches_before_latest_snapshot(spark, tmp_path):
    table = LiveTable(
        spark, str(tmp_path), "id INT, value INT", ["id"], snapshot_every=2
    )
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 1)], [(2, None)], [(3, 3)], [(1, 4)]]
    ):
        table.update(make_df(spark, "id INT, value INT", rows), batch_id)
    assert_rows_equal(table.read(), [(1, 4), (2, None), (3, 3)])
    assert_rows_equal(table.read(before=2), [(1, 1), (2, None)])
    assert not any("batch=1" in path for path in table.read().inputFiles())


def test_late_actions_extend_and_merge_sessions(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path), gap_minutes=30)
    first_batch = [
        make_user_action(1, "10:00"),
        make_user_action(2, "11:00"),
        make_user_action(4, "11:30:01"),
    ]
    assert replay_batches(job, first_batch).count() == 3
    assert_rows_equal(
        replay_batches(
            job,
            first_batch,
            [make_user_action(6, "10:30")],
            [make_user_action(1, "09:30"), make_user_action(2, "11:00")],
        ),
        [
            (1, at("09:30"), at("11:00"), 5, 2, 2, 0),
            (1, at("11:30:01"), at("11:30:01"), 1, 0, 0, 1),
        ],
    )


def test_late_cart_add_does_not_reopen_cart(spark, tmp_path):
    job = OpenCarts(spark, str(tmp_path))
    cart_removals = [
        make_user_action(3, "10:00", product=product) for product in (1, 2, 3)
    ]
    cart_adds = [
        make_user_action(2, "09:00"),
        make_user_action(2, "10:00", product=2),
        make_user_action(2, "10:00:01", product=3),
    ]
    assert_rows_equal(
        replay_batches(job, cart_removals, cart_adds),
        [(1, 3, at("10:00:01"), at("10:00"))],
    )


def test_running_job_is_readable_after_each_batch(spark, tmp_path):
    job = OpenCarts(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        spark.readStream.schema(TABLES["user_actions"]).parquet(str(input_dir))
    )
    try:
        for action, expected_count in [
            (make_user_action(2, "10:00"), 1),
            (make_user_action(4, "11:00"), 0),
        ]:
            make_df(spark, "user_actions", [action]).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert job.read().count() == expected_count
    finally:
        query.stop()


def test_cart_add_matches_earliest_order_despite_out_of_order_arrival(spark, tmp_path):
    job = CartOrderLabels(spark, str(tmp_path), horizon_days=5)
    cart_adds = [
        make_user_action(2, "10:00"),
        make_user_action(2, "10:00:01"),
        make_user_action(2, "10:00", day=6),
        make_user_action(2, "10:00", day=7),
    ]
    assert_rows_equal(
        replay_batches(
            job,
            [make_user_action(4, "10:00", day=8)],
            cart_adds,
            [make_user_action(4, "10:00", day=6)],
        ).drop(*PAIR_KEY),
        [
            (at("10:00"), None, 0),
            (at("10:00:01"), at("10:00", 6), 1),
            (at("10:00", 6), at("10:00", 6), 1),
            (at("10:00", 7), at("10:00", 8), 1),
        ],
    )


LIVE_DAYS = [date(2016, 4, day) for day in range(12, 17)]


@pytest.fixture(scope="module")
def shop(spark, sample_dir):
    return read_shop(spark, sample_dir)


def test_replay_by_arrival_preserves_order_across_files_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    sink = BatchTable(spark, str(tmp_path / "seen"), "sku_id BIGINT")

    class Recorder(StreamJob):
        def write_batch(self, batch_df, batch_id):
            sink.write(batch_id, batch_df)

        def read(self):
            return sink.read()

    def replay(num_batches: int):
        job = Recorder(spark, str(tmp_path / "job"))
        return replay_by_arrival(job, str(tmp_path), "user_actions", num_batches)

    def write_input_file(name: str, product_ids: range, mtime: int) -> None:
        write_action_file(
            tmp_path,
            name,
            [make_user_action(1, "10:00", product=product) for product in product_ids],
        )
        os.utime(tmp_path / "user_actions.parquet" / f"{name}.parquet", (mtime, mtime))

    write_input_file("part 0", range(0), mtime=4000)
    assert replay(3).isEmpty()
    write_input_file("part 1", range(4), mtime=3000)
    write_input_file("part 2", range(4, 5), mtime=2000)
    write_input_file("part 10", range(5, 9), mtime=1000)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Recorder, "write_batch", fail_after(Recorder.write_batch, 2))
        replay(3)
    write_input_file("later", range(9, 12), mtime=500)
    assert_rows_equal(replay(1), [(product, product // 3) for product in range(12)])
    write_input_file("later", range(9, 13), mtime=500)
    with pytest.raises(ValueError, match="later.parquet has changed"):
        replay(1)


def test_late_action_is_counted_and_alerts_as_of_latest_user_action(
    spark, empty_dir, tmp_path
):
    class ViewCountModel:
        def score(self, df):
            return df.withColumn("score", col("action_1_15") / 10)

    job = BuyerAlerts(
        spark,
        str(tmp_path),
        AlertRule(ViewCountModel(), date(2016, 3, 1), threshold=0.2),
    )
    job.start_from(read_shop(spark, empty_dir))
    latest = [make_user_action(1, "10:00", 20)]
    before_window = [make_user_action(1, "23:59", 5)]
    in_window = [make_user_action(1, "00:00", 6)]
    assert replay_batches(job, latest, before_window).isEmpty()
    assert_rows_equal(
        replay_batches(job, latest, before_window, [], in_window),
        [(1, 1, at("10:00", 20), 0.2)],
    )
