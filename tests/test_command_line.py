"""Tests for the CLI and the Spark session helpers."""

from datetime import date
from unittest.mock import Mock

import pytest

from ordercast.cli import build_parser, build_job_kwargs, discover_jobs, main
from ordercast.config import BoostingConfig, FeatureSpec
from ordercast.plans.exploration_sql import CLEAN_USER_PROFILES
from ordercast.session import resolve_output_dir, session_settings, get_shared_dir
from ordercast.plans.ingestion import scan_with_caller_transform
from ordercast.sources.tables import read_actions
from tests.support import Stopped, assert_matches_sql, assert_rows_equal


def test_parses_options_into_dates_tuples_and_configs():
    command = "rolling_backtest_and_submit in --backtest-cutoffs 2016-04-05 --rounds 9 --windows 7 1"
    args = build_parser().parse_args(command.split())
    job_kwargs = build_job_kwargs(discover_jobs()[args.job], args)
    assert job_kwargs["backtest_cutoffs"] == (date(2016, 4, 5),)
    assert job_kwargs["boosting"] == BoostingConfig(rounds=9)
    assert job_kwargs["spec"] == FeatureSpec(windows=(7, 1))


def test_job_runs_and_writes_result(spark, tiny_dir, tmp_path):
    main(["clean_user_profiles", tiny_dir, "--result", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), tiny_dir, CLEAN_USER_PROFILES
    )


def test_scan_accepts_transform_import_path_and_json_arguments(
    spark, tiny_dir, tmp_path
):
    transform_args = [
        "--transform",
        "pandas:DataFrame.query",
        "--arguments",
        '{"expr": "action_type == 4"}',
    ]
    main(
        [
            "scan_with_caller_transform",
            tiny_dir,
            *transform_args,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    actions_df = read_actions(spark, tiny_dir)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        actions_df.where("action_type = 4"),
    )
    assert_rows_equal(
        scan_with_caller_transform(spark, tiny_dir, transform=None), actions_df
    )


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = mock_cluster_session("hdfs:///scratch")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_each_run_gets_unique_output_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_session_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.legacy.javaCharsets": "true",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(Stopped), session_settings(spark, overrides):
        raise Stopped
    assert [spark.conf.get(key, None) for key in overrides] == original_values
