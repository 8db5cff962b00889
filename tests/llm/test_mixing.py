"""Test source mixing: per-source targets, upsampling and training order."""

import re

import numpy as np
import pytest

from ordercast.llm import jobs, jobs_sql
from ordercast.llm.mixing import SourceMixer, assign_schedules_round_robin
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "￿", "😀", None]
    docs = make_df(
        spark, SCHEMA, [(i, "x", source) for i, source in enumerate(sources * 2)]
    )
    expected = [
        (source, [float(weight)]) for source, weight in zip(sources, [5, 2, 1] * 2)
    ]
    assert_rows_equal(assign_schedules_round_robin(docs, [[5], [2], [1]]), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    """Of 130 words, source a gets 50 (capped at 6), then b 31 (capped at 30); c and d split 94 at 1:5."""
    sizes = {"a": 2, "b": 10, "c": 78, "d": 40}
    rows = [
        (f"{source}{i}", "word", source)
        for source, size in sizes.items()
        for i in range(size)
    ]
    docs = make_df(spark, "doc_id STRING, text STRING, source STRING", rows)
    report = (
        SourceMixer(docs, assign_schedules_round_robin(docs, jobs.CURRICULUM))
        .report()
        .toPandas()
    )
    by_source = report.groupby(report.doc_id.str[0])
    assert by_source.target.max().tolist() == pytest.approx([6, 30, 94 / 6, 470 / 6])
    assert by_source.taken.sum().tolist() == [6, 30, 16, 78]
    assert by_source.taken.max().tolist() == [3, 3, 1, 2]


def test_source_proportions_follow_schedule_throughout_training(spark, as_if_large):
    docs = make_df(spark, SCHEMA, [(i, "x y", "ab"[i % 2]) for i in range(2000)])
    schedules = assign_schedules_round_robin(docs, [[2, 0], [0, 1, 2]])
    mixer = SourceMixer(docs, schedules)
    order = mixer.order().toPandas().sort_values("step")
    assert (
        order.step.tolist() == list(range(2000))
        and order.position.is_monotonic_increasing
    )
    source_b_share = (order.doc_id % 2).to_numpy().reshape(10, 200).mean(1)
    assert source_b_share == pytest.approx(np.arange(0.05, 1, 0.1), abs=0.01)

    ordered_df = SourceMixer(docs.repartition(5), schedules).documents()
    assert [row.doc_id for row in ordered_df.collect()] == order.doc_id.tolist()
    plan = get_physical_plan(ordered_df)
    assert "rangepartitioning" in plan and not re.search(
        "Python|Pandas|Arrow|SinglePartition", plan
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, " \n", "a"), (3, "x\x0by", "a"), (3, "x\x0by", "a")]
    rows += [(None, "x y", None), (4, "x " * 300_000, "unscheduled"), (5, "", "empty")]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    mixer = SourceMixer(
        docs,
        assign_schedules_round_robin(docs.where("NOT doc_id <=> 4"), [[0, 0, 1, -1]]),
    )
    assert_rows_equal(
        mixer.report().drop("steps"),
        [
            (1, 0, 4, 12.0, 0),
            (2, 0, 4, 12.0, 0),
            (3, 4, 4, 12.0, 12),
            (None, 1, 1, 3.0, 3),
            (4, 300_000, 300_000, 0.0, 0),
            (5, 0, 0, 0.0, 0),
        ],
    )
    mixed_df = mixer.documents()
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source"), [rows[2]] * 6 + [rows[4]] * 3
    )


def test_job_meets_reference_sql_targets(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir).toArrow()
    assert_rows_equal(
        report.select(range(4)), run_sql(sample_dir, jobs_sql.SOURCE_TARGETS)
    )
    report_pdf = report.to_pandas().merge(
        run_sql(sample_dir, "SELECT doc_id, source FROM documents").to_pandas()
    )
    assert (report_pdf.taken <= 3 * report_pdf["size"]).all()
    for _, group in report_pdf.groupby("source"):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
    steps = [
        step for *_, doc_steps in collect_sorted_rows(report) for step in doc_steps
    ]
    assert sorted(steps) == list(range(len(steps)))
