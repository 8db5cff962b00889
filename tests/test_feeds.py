"""Tests for parsing raw feed lines. The malformed lines and bytes are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest

from ordercast.plans.ingestion import (
    feed_rejection_report,
    load_user_file_gbk,
    user_profile_upsert,
)
from ordercast.sources.feeds import ACTION_FEED, FEEDS, REVIEW_FEED, USER_FEED
from ordercast.sources.tables import read_table
from tests.datasets import make_line_rows
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def parse_user(raw: bytes | None) -> tuple | None:
    """Parse a user line in plain Python, returning ``None`` if it is invalid."""

    def parse_int(text: str, max_digits: int) -> int:
        if not re.fullmatch(rf"-?[0-9]{{1,{max_digits}}}(\.[0-9]+)?", text):
            raise ValueError(text)
        return int(text.split(".")[0])

    try:
        user_id, age, sex, level, date_str = (raw or b"").decode("gbk").split(",")
        registration_date = date.fromisoformat(date_str) if date_str else None
        codes = [parse_int(code, 9) if code else None for code in (sex, level)]
        return (
            (parse_int(user_id, 18), age or None, *codes, registration_date)
            if len(date_str) in (0, 10)
            else None
        )
    except ValueError:
        return None


def read_parsed_users(data_dir: str) -> list[tuple]:
    lines = sorted(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT line_id, raw_bytes FROM user_lines")
        )
    )
    return [(line_id, *user) for line_id, raw in lines if (user := parse_user(raw))]


@parametrize_datasets
def test_user_loader_matches_python_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(load_user_file_gbk(spark, data_dir), read_parsed_users(data_dir))


@parametrize_datasets
def test_upsert_replaces_entire_profile_with_latest_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    existing = {
        row[0]: row
        for row in collect_sorted_rows(run_sql(data_dir, "FROM user_profiles"))
    }
    merged = existing | {row[1]: row[1:] for row in read_parsed_users(data_dir)}

    def get_change_type(user_id: int) -> str:
        if user_id not in existing:
            return "inserted"
        return "unchanged" if merged[user_id] == existing[user_id] else "updated"

    expected = [(*row, get_change_type(user_id)) for user_id, row in merged.items()]
    assert_rows_equal(user_profile_upsert(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("table", "feed", "reasons"),
    [
        (
            "action_lines",
            ACTION_FEED,
            {
                None: "blank",
                "": "blank",
                "user_id,sku_id,time,model_id,type,cate,brand": "header",
                "1;2;2016-03-01 10:00:00;;1;8;5": "bad_shape",
                "x,2,2016-02-30 10:00:00,,1,8,5": "bad_time",
                "1,2,,,1,8,5": "bad_time",
                "1,2,2016-03-01 10:00:00,,1,8,1234567890": "bad_number",
                "1,2,2016-03-01 10:00:00,,1,8,5\n": "bad_number",
                "1,2,2016-03-01 10:00:00,,1,8," + "5" * 100_000: "bad_number",
                "1.9,2,2016-03-13 02:30:00,,99,8,5": None,
            },
        ),
        (
            "comment_lines",
            REVIEW_FEED,
            {
                "2016-04-18,1,5,0,0.0": "out_of_range",
                "2016-04-18,1,4,0,1.01": "out_of_range",
                "2016-04-18,1,4,0,NaN": "bad_number",
                "2016-04-18,1,4.9,1.0,1": None,
            },
        ),
        (
            "user_lines",
            USER_FEED,
            {
                b"1,\xff26,0,1,": "bad_encoding",
                b",-1,0,1,": "bad_number",
                b"1,,,,": None,
            },
        ),
    ],
)
def test_rejected_lines_include_raw_content_and_reason(spark, table, feed, reasons):
    rejected_df = feed.rejected(make_df(spark, table, make_line_rows(reasons)))
    expected = [(line, reason) for line, reason in reasons.items() if reason]
    assert_rows_equal(rejected_df.select(feed.raw_column, "reason"), expected)


def test_rejection_report_counts_every_line_exactly_once(spark, awkward_dir):
    expected = []
    for table, feed in FEEDS.values():
        lines_df = read_table(spark, awkward_dir, table)
        reasons = dict(
            collect_sorted_rows(feed.rejected(lines_df).select("line_id", "reason"))
        )
        assert feed.accepted(lines_df).count() + len(reasons) == lines_df.count()
        line_files = collect_sorted_rows(lines_df.select("line_id", "file_name"))
        outcomes = {
            line_id: (file_name, reasons.get(line_id, "accepted"))
            for line_id, file_name in line_files
        }
        for outcome, count in Counter(outcomes.values()).items():
            first_line_id = min(
                line_id for line_id in outcomes if outcomes[line_id] == outcome
            )
            expected.append((table, *outcome, count, first_line_id))
    assert_rows_equal(feed_rejection_report(spark, awkward_dir), expected)
