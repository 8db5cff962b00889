"""Default forecast configuration: dates, features and model hyperparameters."""

from dataclasses import dataclass
from datetime import date, timedelta

from ordercast.schemas import (
    ATTRIBUTE_COLUMNS,
    PROFILE_COLUMNS,
    REVIEW_COLUMNS,
    ratio_columns,
    window_columns,
)

# Prediction target: which users order which category 8 products in the five days from a cutoff.
TARGET_CATEGORY = 8
HORIZON_DAYS = 5
THRESHOLD = 0.04

# Trailing window sizes in days: the model defaults, and a wider set for experiments.
WINDOWS = (15, 3, 2, 1)
WIDE_WINDOWS = (30, 21, 15, 10, 7, 5, 3, 2, 1)

# Half-life of time-decayed counts.
HALF_LIFE_DAYS = 3.0

# Sessionisation timeout: a longer period of inactivity ends a visit.
VISIT_GAP_MINUTES = 30


def generate_cutoffs(
    end_date: date, count: int, step_days: int = HORIZON_DAYS
) -> tuple[date, ...]:
    """Return ``count`` evenly spaced dates up to and including ``end_date``, oldest first."""
    if count < 1:
        raise ValueError(f"at least one cutoff is needed, not {count}")
    return tuple(
        end_date - timedelta(step_days * steps) for steps in reversed(range(count))
    )


# Default dates for the jobs.
HISTORY_START = date(2016, 2, 1)
TRAINING_CUTOFF = date(2016, 3, 26)
BACKTEST_CUTOFFS = (date(2016, 3, 31), date(2016, 4, 5), date(2016, 4, 10))
RETRAINING_CUTOFF = date(2016, 4, 10)
PREDICTION_CUTOFF = date(2016, 4, 16)
NUM_STACKED_CUTOFFS = 8
LABELLED_CUTOFFS = generate_cutoffs(RETRAINING_CUTOFF, 11)

# Review snapshots are taken every Monday, and once more on the last day of the log.
REVIEW_CALENDAR = (
    date(2016, 2, 1),
    date(2016, 2, 8),
    date(2016, 2, 15),
    date(2016, 2, 22),
    date(2016, 2, 29),
    date(2016, 3, 7),
    date(2016, 3, 14),
    date(2016, 3, 21),
    date(2016, 3, 28),
    date(2016, 4, 4),
    date(2016, 4, 11),
    date(2016, 4, 15),
)

# Public holidays in the default date range: the Spring Festival week and the Qingming weekend.
HOLIDAYS = (
    *(date(2016, 2, day) for day in range(7, 14)),
    *(date(2016, 4, day) for day in range(2, 5)),
)


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters that, together with the input data, fully determine a feature set."""

    windows: tuple[int, ...] = WINDOWS
    horizon_days: int = HORIZON_DAYS
    history_start: date = HISTORY_START
    review_calendar: tuple[date, ...] = REVIEW_CALENDAR
    level_without_profile: int = 1

    @property
    def features(self) -> list[str]:
        """The model's feature columns in a fixed order (45 with the default windows)."""
        return [
            "cate",
            "brand",
            *window_columns(self.windows),
            *ratio_columns("user"),
            *ratio_columns("product"),
            *PROFILE_COLUMNS,
            *ATTRIBUTE_COLUMNS,
            *REVIEW_COLUMNS,
        ]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for the boosted-tree order classifier.

    Boosting scans the training data once per level of every tree. ``max_rows`` limits that cost by
    fitting on a seeded sample of approximately that many rows; by default all rows are used.
    """

    rounds: int = 110
    depth: int = 6
    step_size: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 3
    validation_share: float = 0.2
    seed: int = 0
    max_rows: int | None = None
