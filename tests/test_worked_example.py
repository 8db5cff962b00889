"""Check operators against hand-computed results for a synthetic dataset of twenty actions.

The cutoff is itself a snapshot date, and its longest window crosses a leap day and a month end.
"""

from datetime import date

import pytest

from ordercast.operators.decisions import apply_threshold, select_predictions
from ordercast.operators.evaluation import evaluate_predictions
from ordercast.operators.feature_sets import build_labelled_sets
from ordercast.operators.labels import build_ground_truth
from ordercast.operators.ratios import compute_conversion_ratios
from ordercast.operators.reviews import reviews_as_of
from ordercast.operators.sampling import take_half
from ordercast.operators.segments import get_segment_rows, count_segment_rows
from ordercast.schemas import (
    ATTRIBUTE_COLUMNS,
    PAIR_KEY,
    PROFILE_COLUMNS,
    REVIEW_COLUMNS,
    window_columns,
)
from ordercast.session import materialize
from ordercast.sources.tables import ShopTables
from tests.datasets import NAN, make_action
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

CUTOFF = date(2016, 3, 7)

ACTIONS = [
    make_action(1, 10, "2016-02-10 09:00:00", 1),
    make_action(1, 10, "2016-02-20 23:59:59", 4),  # one second before the 15-day window
    make_action(
        1, 10, "2016-02-21 00:00:00", 1
    ),  # inclusive start of the 15-day window
    make_action(2, 10, "2016-02-29 10:00:00", 1),
    make_action(2, 10, "2016-03-01 10:00:00", 4),
    make_action(3, 11, "2016-03-02 10:00:00", 4, brand=101),  # an order without a view
    make_action(
        5, 20, "2016-03-03 10:00:00", 3, cate=4, brand=200
    ),  # a user without a profile
    make_action(1, 10, "2016-03-04 00:00:00", 2),
    make_action(1, 11, "2016-03-05 08:00:00", 1, brand=101),
    make_action(4, 12, "2016-03-05 10:00:00", 1, brand=102),  # not in the catalogue
    make_action(1, 10, "2016-03-06 12:00:00", 6, model=7),
    make_action(1, 10, "2016-03-06 12:00:00", 6, model=7),
    make_action(2, 10, "2016-03-06 23:59:59", 5),
    make_action(
        1, 10, "2016-03-07 00:00:00", 4
    ),  # at the cutoff: a label, never a feature
    make_action(2, 10, "2016-03-08 10:00:00", 4),
    make_action(2, 10, "2016-03-09 10:00:00", 4),  # a repeat order
    make_action(
        4, 12, "2016-03-10 10:00:00", 4, brand=102
    ),  # positive label, not in ground truth
    make_action(3, 10, "2016-03-10 11:00:00", 4),
    make_action(
        6, 11, "2016-03-11 23:59:59", 4, brand=101
    ),  # in ground truth, not a candidate
    make_action(
        3, 11, "2016-03-12 00:00:00", 4, brand=101
    ),  # just past the label horizon
]
USERS = [
    (1, "26-35岁", 0, 5, date(2014, 5, 1)),
    (2, "-1", 2, 3, date(2015, 7, 9)),
    (3, None, None, None, None),
    (4, "56岁以上", 1, 2, date(2016, 1, 20)),
    (6, "15岁以下", 2, 1, date(2016, 3, 1)),
]
PRODUCTS = [(10, 1, 2, 1, 8, 100), (11, 3, -1, 2, 8, 999), (13, -1, -1, -1, 8, 103)]
REVIEWS = [
    (date(2016, 2, 22), 10, 2, 0, 0.0),
    (date(2016, 2, 22), 11, 1, 1, 1.0),
    (date(2016, 2, 29), 10, 3, 1, 0.05),
    (date(2016, 3, 7), 10, 4, 1, 0.1),
]
SCORES = [
    (1, 10, 0.9),
    (1, 11, 0.9),
    (2, 10, 0.04),
    (2, 11, NAN),
    (3, 11, 0.5),
    (4, 12, 0.039),
]


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables(
        make_df(spark, "user_actions", ACTIONS),
        make_df(spark, "user_profiles", USERS),
        make_df(spark, "products", PRODUCTS),
        make_df(spark, "comment_snapshots", REVIEWS),
    )


@pytest.fixture(scope="module")
def features(shop):
    return materialize(build_labelled_sets(shop, [CUTOFF]))


@pytest.fixture(scope="module")
def scores(spark):
    return make_df(spark, "pair_scores", [(CUTOFF, *row) for row in SCORES])


def test_window_counts(features):
    counts_by_type_for_15_3_2_1_days = {
        (1, 10): "110002 010002 000002 000002",
        (1, 11): "100000 100000 100000 000000",
        (2, 10): "100110 000010 000010 000010",
        (3, 11): "000100 000000 000000 000000",
        (4, 12): "100000 100000 100000 000000",
        (5, 20): "001000 000000 000000 000000",
    }
    expected = [
        (*pair, *map(int, digits.replace(" ", "")))
        for pair, digits in counts_by_type_for_15_3_2_1_days.items()
    ]
    assert_rows_equal(
        features.select(*PAIR_KEY, *window_columns([15, 3, 2, 1])), expected
    )


def test_attributes_defaults_and_labels(features):
    assert_rows_equal(
        features.select(
            *PAIR_KEY, *PROFILE_COLUMNS, *ATTRIBUTE_COLUMNS, *REVIEW_COLUMNS, "label"
        ),
        [
            (1, 10, 2, -1, 5, 1, 2, 1, 3, 1, 0.05, 1),
            (1, 11, 2, -1, 5, -1, -1, -1, 0, 0, 0.0, 0),
            (2, 10, -1, 1, 3, 1, 2, 1, 3, 1, 0.05, 1),
            (3, 11, -1, -1, -1, -1, -1, -1, 0, 0, 0.0, 0),
            (4, 12, 5, 0, 2, -1, -1, -1, 0, 0, 0.0, 1),
            (5, 20, -1, -1, 1, -1, -1, -1, 0, 0, 0.0, 0),
        ],
    )


def test_ratios_fall_back_to_median_or_zero_when_denominator_is_zero(shop):
    no_order_ratios = (0.0,) * 5
    assert_rows_equal(
        compute_conversion_ratios(shop.actions, "user", [CUTOFF]).drop("cutoff"),
        [
            (1, 1 / 3, 1.0, 0.0, 1.0, 0.5),
            (2, 1.0, 1.0, 0.0, 1.0, 0.5),
            (3, 2 / 3, 1.0, 0.0, 1.0, 0.5),
            (4, *no_order_ratios),
            (5, *no_order_ratios),
        ],
    )
    assert_rows_equal(
        compute_conversion_ratios(shop.actions, "product", [CUTOFF]).drop("cutoff"),
        [
            (10, 2 / 3, 2.0, 0.0, 2.0, 1.0),
            (11, 1.0, 2.0, 0.0, 2.0, 1.0),
            (12, *no_order_ratios),
            (20, *no_order_ratios),
        ],
    )


def test_reviews_use_snapshot_period_strictly_before_cutoff(shop):
    cutoffs = [date(2016, 2, 1), date(2016, 2, 22), CUTOFF]
    assert_rows_equal(reviews_as_of(shop.reviews, cutoffs), [(CUTOFF, 10, 3, 1, 0.05)])


def test_stratified_split_alternates_rows_within_each_class(features):
    assert_rows_equal(
        take_half(features, "even").select(*PAIR_KEY),
        [(1, 10), (4, 12), (1, 11), (5, 20)],
    )
    assert_rows_equal(take_half(features, "odd").select(*PAIR_KEY), [(2, 10), (3, 11)])


def test_category_filter_is_applied_before_split(shop):
    even_half_df = build_labelled_sets(shop, [CUTOFF], category=8, half="even")
    assert_rows_equal(even_half_df.select(*PAIR_KEY), [(1, 10), (4, 12), (1, 11)])


def test_segments(shop):
    segment_counts = dict(collect_sorted_rows(count_segment_rows(shop)))
    assert [
        segment_counts[f"user_{name}"] for name in ("no_age", "no_sex", "full_info")
    ] == [1, 2, 2]
    assert [
        segment_counts[f"product_no_{name}"] for name in ("a1", "a2", "a2_a3", "all")
    ] == [1, 2, 1, 1]
    assert_rows_equal(
        get_segment_rows(shop, "user_no_sex").select("user_id"), [(2,), (6,)]
    )
    assert_rows_equal(get_segment_rows(shop, "product_full_info"), PRODUCTS[:1])


def test_apply_threshold_is_inclusive_breaks_ties_and_ignores_nan(scores):
    assert_rows_equal(
        apply_threshold(scores).drop("cutoff"),
        [(1, 10, 0.9, 1), (2, 10, 0.04, 1), (3, 11, 0.5, 1), (4, 12, 0.039, 0)],
    )


def test_evaluation_metrics(shop, scores):
    ground_truth_df = build_ground_truth(shop.actions, shop.products, [CUTOFF])
    assert_rows_equal(
        ground_truth_df.select(*PAIR_KEY), [(1, 10), (2, 10), (3, 10), (6, 11)]
    )
    metrics = evaluate_predictions(
        select_predictions(scores), ground_truth_df, [CUTOFF]
    ).first()
    assert (metrics.user_precision, metrics.user_recall) == (1, 0.75)
    assert (metrics.pair_precision, metrics.pair_recall) == (2 / 3, 0.5)
    assert [round(score, 6) for score in metrics[-3:]] == [0.947368, 0.555556, 0.712281]
