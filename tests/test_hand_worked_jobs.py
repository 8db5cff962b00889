"""Test report jobs on small synthetic boundary cases against manually computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log, sqrt
from typing import NamedTuple

import pytest

from ordercast.cli import discover_jobs
from ordercast.config import REVIEW_CALENDAR
from tests.datasets import NAN, make_action, make_line_rows, write_tables
from tests.support import assert_rows_equal

VIEW, ADD, REMOVE, ORDER = 1, 2, 3, 4
MARCH_31 = date(2016, 3, 31)
MARCH_31_FILTER = "cutoff = '2016-03-31'"
CATALOGUE = [(product, 1, 1, 1, 8, 100) for product in (1, 2)]


class JobCase(NamedTuple):
    """A job's input tables and its expected rows after filtering and column selection."""

    tables: dict
    expected: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)


SCORED_TABLES = {
    "pair_scores": [
        (MARCH_31, user, 1, score)
        for user, score in [
            (1, 0.5),
            (1, 0.2),
            (2, 0.5),
            (3, 0.04),
            (3, 1.5),
            (4, 0.0),
            (5, NAN),
        ]
    ],
    "user_actions": [
        make_action(1, 1, "2016-03-31", ORDER),
        make_action(2, 1, "2016-04-05", ORDER),  # Just past the prediction horizon
        make_action(3, 1, "2016-04-04 23:59:59", ORDER, cate=4),
    ],
}
# Three candidates with 0, 1 and 5 views at the training cutoff, and one with 6 at the live cutoff.
TRAINING_AND_LIVE_TABLES = {
    "user_actions": [
        make_action(1, 1, "2016-03-11", ADD),
        make_action(2, 1, "2016-03-11", VIEW),
        *[make_action(3, 1, "2016-03-11", VIEW)] * 5,
        make_action(3, 1, "2016-03-26", ORDER),
        *[make_action(4, 1, "2016-04-01", VIEW)] * 6,
    ]
}

CASES = {
    "column_profile": JobCase(
        {
            "comment_snapshots": [
                (MARCH_31, n, 1, 0, rate) for n, rate in enumerate([NAN, 0.5, 0.0])
            ],
            "user_profiles": [(1, "", None, 1, None), (2, None, None, 1, None)],
        },
        [
            ("comment_snapshots", "bad_comment_rate", 3, 1, 2, 0.0, 0.5, None, None),
            (
                "comment_snapshots",
                "dt",
                3,
                0,
                1,
                None,
                None,
                *[datetime(2016, 3, 31)] * 2,
            ),
            ("user_profiles", "age", 2, 1, 1, None, None, None, None),
            ("user_profiles", "sex", 2, 2, 0, None, None, None, None),
        ],
        "column_name IN ('bad_comment_rate', 'dt', 'age', 'sex')",
    ),
    "value_frequencies": JobCase(
        {
            "user_profiles": [
                (n, age, None, None, None) for n, age in enumerate([*"aaAA", "", None])
            ]
        },
        [("a", 2, 0.4, 1), ("A", 2, 0.4, 1), ("", 1, 0.2, 3)],
        columns=("value_text", "row_count", "row_share", "frequency_rank"),
    ),
    "source_integrity_audit": JobCase(
        {
            "user_actions": [
                make_action(1, 1, "2016-01-31 23:59:59", VIEW),
                make_action(1, 1, "2016-02-01", 7, brand=101),
                make_action(2, 3, "2016-04-16", VIEW),
                make_action(2, 4, "2016-04-15 23:59:59", VIEW, cate=4),
            ],
            "user_profiles": [(1, None, None, None, date(2016, 2, 1))],
            "products": CATALOGUE,
            "comment_snapshots": [(MARCH_31, 3, 1, 0, 0.0)],
        },
        [
            ("no_profile", 2, 1, 2),
            ("before_registration", 1, 1, 1),
            ("not_in_catalogue", 1, 1, 1),
            ("catalogue_mismatch", 1, 1, 1),
            ("several_codes", 2, 1, 1),
            ("no_reviews", 3, 2, 2),
            ("unknown_type", 1, 1, 1),
            ("outside_period", 2, 2, 2),
        ],
    ),
    "duplicate_action_audit": JobCase(
        {
            "user_actions": [
                make_action(1, 1, "2016-03-31", 0, model=model)
                for model in [None] * 3 + [7]
            ]
        },
        [(MARCH_31, 0, 4, 2, 1, 3, 0.5)],
    ),
    "comment_snapshot_audit": JobCase(
        {
            "comment_snapshots": [
                *[(day, 1, 1, 0, NAN) for day in REVIEW_CALENDAR],
                (date(2016, 3, 28), 2, 3, 1, 0.0),
                (MARCH_31, 2, 2, 0, 0.5),
                (date(2016, 4, 4), 2, 2, 1, 0.5),
            ]
        },
        [(2, 3, 10, 1, 1, 2)],
    ),
    "action_file_validation": JobCase(
        {
            "action_lines": make_line_rows(
                [
                    None,
                    "",
                    "user_id,sku_id,time,model_id,type,cate,brand",
                    "1,2,3",
                    "x,2,2016-02-30 10:00:00,,1,8,1",
                    "1,2,2016-03-01 10:00:00,,1,8,1234567890",
                    *["1.0,2,2016-04-01 00:00:00,,1,8,1"] * 2,
                    "1,2,2016-03-31 23:59:59,,1,8,123456789",
                ],
                "actions_201603_1.csv",
            )
        },
        [("actions_201603_1.csv", 9, 2, 1, 1, 1, 1, 3, 2, 1)],
    ),
    "late_action_cutoff_impact": JobCase(
        {
            "user_actions": [
                make_action(user, 1, "2016-03-30", VIEW) for user in (1, 2)
            ],
            "action_lines": make_line_rows(
                [
                    "1,1,2016-03-16 00:00:00,,2,8,100",
                    "2,1,2016-03-20 00:00:00,,7,8,100",
                    "2,1,2016-03-31 00:00:00,,4,8,101",
                    "3,1,2016-03-30 23:59:59,,7,8,100",
                    "4,1,2016-03-15 23:59:59,,1,8,100",
                ]
            ),
        },
        [(MARCH_31, 1, 1, 1, 4, True), (date(2016, 3, 11), 0, 0, 0, 0, False)],
        "cutoff IN ('2016-03-11', '2016-03-31')",
    ),
    "conversion_funnel": JobCase(
        {
            "user_actions": [
                *[
                    make_action(1, 1, "2016-03-01", action_type)
                    for action_type in (ORDER, ADD, VIEW)
                ],
                *[
                    make_action(2, 1, f"2016-03-0{day}", action_type)
                    for day, action_type in enumerate([ADD, VIEW, ORDER], 1)
                ],
                *[
                    make_action(3, 1, f"2016-03-0{day}", action_type)
                    for day, action_type in enumerate([VIEW, ORDER, ADD], 1)
                ],
                make_action(4, 1, "2016-03-01", ADD),
            ]
        },
        [(8, 100, 4, 3, 2, 1, 2, 2 / 3, 0.5)],
    ),
    "order_lead_time": JobCase(
        {
            "user_actions": [
                make_action(1, 1, "2016-03-01 23:59:59", VIEW),
                make_action(1, 1, "2016-03-02", ORDER),
                make_action(1, 1, "2016-03-09", ORDER),
                make_action(2, 1, "2016-03-01", VIEW),
                make_action(2, 1, "2016-03-01 23:59:59", ORDER),
                make_action(3, 1, "2016-03-05", ORDER),
                make_action(4, 1, "2016-03-05", VIEW),
            ]
        },
        [(8, 0, 2, 2 / 3), (8, 1, 1, 1.0)],
    ),
    "segment_conversion": JobCase(
        {
            "user_actions": [
                *[make_action(1, 1, "2016-03-01", ORDER)] * 2,
                make_action(2, 1, "2016-03-01", VIEW),
                make_action(3, 1, "2016-03-01", ADD),
                make_action(3, 2, "2016-03-01", ORDER, cate=4),
            ],
            "user_profiles": [
                (1, "26-35岁", 0, 5, None),
                (2, " 26-35岁", 0, None, None),
            ],
        },
        [
            ("26-35岁", "all", "all", 1, 1, 0, 2, 1.0),
            ("unknown", "all", "all", 2, 0, 1, 0, 0.0),
            ("all", "all", "all", 3, 1, 1, 2, 1 / 3),
        ],
        "sex_code = 'all' AND level_code = 'all'",
    ),
    "review_state_conversion": JobCase(
        {
            "user_actions": [
                make_action(
                    1, 1, "2016-03-28 12:00:00", ORDER
                ),  # Same-day snapshot is not available yet
                make_action(1, 1, "2016-03-31", VIEW),
                make_action(1, 1, "2016-04-04", ORDER),
                make_action(
                    1, 1, "2016-04-05", VIEW
                ),  # The product has no snapshot in the new period
            ],
            "comment_snapshots": [
                (date(2016, 3, 28), 1, 2, 0, 0.0),
                (MARCH_31, 1, 3, 1, 0.5),
            ],
        },
        [(8, -1, -1, 1, 1, 1, 1.0), (8, 2, 0, 1, 0, 1, 0.0), (8, 3, 1, 0, 1, 1, None)],
    ),
    "hour_and_holiday_weights": JobCase(
        {
            "user_actions": [
                *[
                    make_action(1, 1, "2016-02-13 23:59:59", action_type)
                    for action_type in (VIEW, ORDER)
                ],
                *[make_action(user, 1, "2016-02-14", VIEW) for user in (1, 1, 2)],
                make_action(1, 1, "2016-02-15", ORDER),
            ]
        },
        [
            ("holiday", 23, 1, 1, 1, 1.0, 2.0),
            ("weekend", 0, 3, 0, 2, 0.0, 0.0),
            ("weekday", 0, 0, 1, 1, None, None),
        ],
    ),
    "next_viewed_products": JobCase(
        {
            "user_actions": [
                *[
                    make_action(user, 1, "2016-03-01 10:00:00", VIEW)
                    for user in (1, 2, 3, 4)
                ],
                make_action(1, 2, "2016-03-01 10:00:00", VIEW),
                make_action(2, 3, "2016-03-01 10:30:00", VIEW),
                make_action(3, 3, "2016-03-01 10:00:01", VIEW),
                make_action(4, 2, "2016-03-01 10:30:01", VIEW),
            ]
        },
        [(1, 3, 2, 2 / 3, 1), (1, 2, 1, 1 / 3, 2)],
    ),
    "prediction_hits_misses": JobCase(
        {
            "pair_scores": [
                *[
                    (MARCH_31, user, 1, score)
                    for user, score in enumerate([0.04, 0.5, 0.5, 0.039, NAN])
                ],
                (MARCH_31, 1, 2, 0.5),
            ],
            "user_actions": [
                make_action(user, product, "2016-03-31", ORDER)
                for user, product in enumerate([1, 2, 3, 1, 1])
            ],
            "products": CATALOGUE,
        },
        [
            (MARCH_31, 0, 1, 1, "pair_hit"),
            (MARCH_31, 1, 1, 1, "wrong_product"),
            (MARCH_31, 2, 1, 0, "false_alarm"),
            (MARCH_31, 3, None, 1, "below_threshold"),
            (MARCH_31, 4, None, 1, "never_scored"),
        ],
    ),
    "score_auc_logloss": JobCase(
        SCORED_TABLES,
        [(MARCH_31, 4, 2, 2.5 / 4, -log(0.5 * 0.5 * 0.04 * 0.999999) / 4)],
    ),
    "score_calibration": JobCase(
        SCORED_TABLES,
        [
            (MARCH_31, 0, 1, 0, 0.0, 0.0, 0.0),
            (MARCH_31, 3, 1, 1, 0.04, 1.0, 2.0),
            (MARCH_31, 6, 2, 1, 0.5, 0.5, 1.0),
        ],
    ),
    "candidate_recall_by_window": JobCase(
        {
            "user_actions": [
                make_action(1, 1, "2016-03-29 23:59:59", VIEW),
                make_action(1, 3, "2016-03-30", VIEW),
                *[make_action(user, 1, "2016-03-31", ORDER) for user in (1, 2)],
            ],
            "products": CATALOGUE,
        },
        [
            (MARCH_31, 1, 1, 2, 2, 0, 1, 0.0, 0.5),
            (MARCH_31, 2, 2, 2, 2, 1, 1, 0.5, 0.5),
        ],
        f"{MARCH_31_FILTER} AND window_days <= 2",
    ),
    "cart_rule_backtest": JobCase(
        {
            "user_actions": [
                *[
                    make_action(user, product, "2016-03-28", ADD)
                    for user in (1, 2)
                    for product in (1, 2)
                ],
                make_action(2, 1, "2016-03-28", REMOVE),
                make_action(3, 2, "2016-03-27 23:59:59", ADD),
                *[make_action(user, 2, "2016-03-31", ORDER) for user in (1, 2, 3)],
            ],
            "products": CATALOGUE,
        },
        [(MARCH_31, 2, 3, 3, 2, 1, 12 / 13, 5 / 13, 0.6)],
        MARCH_31_FILTER,
    ),
    "time_decay_features": JobCase(
        {
            "user_actions": [
                *[
                    make_action(1, 1, f"2016-04-{day}", VIEW)
                    for day in ("09", "12 23:59:59", "15", "16")
                ],
                make_action(2, 1, "2016-02-01", 7),
                make_action(3, 1, "2016-01-31", VIEW),
            ]
        },
        [(1, 1, 8, 100, 1.75, *[0.0] * 5), (2, 1, 8, 100, *[0.0] * 6)],
    ),
    "scaled_feature_vectors": JobCase(
        TRAINING_AND_LIVE_TABLES,
        [(4, [0.0, 0.0, 1.2, 0.0])],
        columns=("user_id", "slice(features, 1, 4)"),
    ),
    "feature_label_correlation": JobCase(
        TRAINING_AND_LIVE_TABLES,
        [
            (
                "action_1_15",
                2.0,
                sqrt(14 / 3),
                1 / 3,
                5.0,
                0.5,
                1 / sqrt(14 / 3 * 2 / 9),
            ),
            ("cate", 8.0, 0.0, 0.0, 8.0, 8.0, None),
        ],
        "feature IN ('action_1_15', 'cate')",
    ),
    # Bin proportions, in units of 1/77: (21, 21, 7, 21, 7) training vs. (11, 11, 11, 11, 33) live.
    "window_count_drift": JobCase(
        TRAINING_AND_LIVE_TABLES,
        [
            (
                "action_1_15",
                2.0,
                6.0,
                (30 * log(21 / 11) + 4 * log(11 / 7) + 26 * log(33 / 7)) / 77,
            )
        ],
        "feature = 'action_1_15'",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases in a thread pool and return their futures, keyed by job name."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name: str, case: JobCase):
        result_df = discover_jobs()[name](
            spark, write_tables(base_dir / name, **case.tables)
        )
        return result_df.filter(case.where).selectExpr(*case.columns).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name].expected)
