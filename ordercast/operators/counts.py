"""Action counts per candidate: daily, over a date range and over trailing windows.

A *candidate* is a user-product pair, with the category and brand under which it was logged.
All functions accept either the raw action log or the output of ``daily_counts``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordercast.config import HISTORY_START, WINDOWS
from ordercast.functions.measures import sum_columns
from ordercast.operators.periods import (
    action_day,
    join_cutoff_windows,
    filter_date_range,
)
from ordercast.operators.task_sizes import estimate_num_partitions
from ordercast.schemas import (
    ACTION_TYPES,
    CANDIDATE_KEY,
    COUNT_COLUMNS,
    ORDER,
    PAIR_KEY,
)


def with_indicators(actions: DataFrame) -> DataFrame:
    """Add ``action_day`` and a 0/1 column per action type. Count tables are returned unchanged."""
    if "action_type" not in actions.columns:
        return actions
    indicators = {
        f"action_{code}": expr(f"if(action_type = {code}, 1, 0)")
        for code in ACTION_TYPES
    }
    return actions.withColumns({"action_day": action_day(actions), **indicators})


def daily_counts(actions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the six action counts, and any ``extra_aggs``, per day and candidate."""
    by_day = with_indicators(actions).groupBy("action_day", *CANDIDATE_KEY)
    return by_day.agg(*sum_columns(COUNT_COLUMNS), *extra_aggs)


def daily_counts_around_cutoffs(
    actions: DataFrame, cutoffs: Sequence[date], *, before: int, after: int
) -> DataFrame:
    """Compute the ``daily_counts`` needed for the cutoffs' windows and labels in a single scan.

    The range starts ``before`` days before the first cutoff. For the ``after`` days starting at the
    last cutoff, only orders are counted.
    """
    last_cutoff = max(cutoffs)
    in_range = filter_date_range(
        actions, min(cutoffs) - timedelta(before), last_cutoff + timedelta(after)
    )
    is_needed = (col("action_day") < last_cutoff) | (col(f"action_{ORDER}") > 0)
    return daily_counts(with_indicators(in_range).filter(is_needed))


def range_counts(actions: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the six action counts per candidate over ``[start, end)``."""
    in_range = with_indicators(filter_date_range(actions, start, end))
    return in_range.groupBy(*CANDIDATE_KEY).agg(*sum_columns(COUNT_COLUMNS))


def _window_date_range(
    cutoffs: Sequence[date], windows: Sequence[int]
) -> tuple[date, date]:
    if not windows or min(windows) < 1 or len(set(windows)) < len(windows):
        raise ValueError(
            f"windows must be distinct, positive numbers of days, not {windows}"
        )
    return min(cutoffs) - timedelta(max(windows)), max(cutoffs)


def _count_source_actions(counts: DataFrame) -> int:
    """Count the actions in a count table. A row with only unknown action types counts as one."""
    actions_per_row = expr(f"greatest({' + '.join(COUNT_COLUMNS)}, 1)")
    return counts.agg(F.sum(actions_per_row)).first()[0] or 0


def estimate_window_tasks(
    actions: DataFrame,
    cutoffs: Sequence[date],
    windows: Sequence[int],
    counted: DataFrame | None = None,
) -> int:
    """Estimate ``tasks`` for ``window_counts`` in the worst case of one candidate per action.

    If given, ``counted`` is a count table for these windows and is read instead of ``actions``.
    """
    if actions.isStreaming:
        return 0
    in_windows = filter_date_range(actions, *_window_date_range(cutoffs, windows))
    row_count = (
        in_windows.count() if counted is None else _count_source_actions(counted)
    )
    max_overlap = max(
        sum(0 <= (other - cutoff).days < max(windows) for other in cutoffs)
        for cutoff in cutoffs
    )
    num_columns = 1 + len(CANDIDATE_KEY) + len(windows) * len(COUNT_COLUMNS)
    return estimate_num_partitions(
        actions.sparkSession, row_count * max_overlap, num_columns
    )


def window_counts(
    actions: DataFrame,
    cutoffs: Sequence[date],
    windows: Sequence[int] = WINDOWS,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the six action counts over each trailing window, per cutoff and candidate.

    Every candidate with an action in the widest window gets a row. The windows are nested, so one
    aggregation over the widest computes them all. Streaming input is supported for a single cutoff.
    If ``tasks`` is omitted, the actions are counted first to estimate it.
    """
    start, end = _window_date_range(cutoffs, windows)
    if tasks is None:
        tasks = estimate_window_tasks(actions, cutoffs, windows)
    if tasks or len(cutoffs) * max(windows) > (end - start).days:
        # For a large log or overlapping cutoff windows, pre-aggregate by day and repartition by
        # pair, so that rows are replicated and widened only after the last shuffle.
        daily = filter_date_range(actions, start, end)
        if "action_type" in daily.columns:
            daily = daily_counts(daily)
        actions = (
            daily.repartition(tasks, *PAIR_KEY)
            if tasks
            else daily.repartition(*PAIR_KEY)
        )
    return aggregate_window_counts(
        join_cutoff_windows(actions, cutoffs, before=max(windows)), windows
    )


def aggregate_window_counts(df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Run the ``window_counts`` aggregation on rows that have ``cutoff`` and ``days_before``."""
    count_exprs = [
        expr(f"sum(if(days_before <= {days}, {column}, 0)) AS {column}_{days}")
        for days in windows
        for column in COUNT_COLUMNS
    ]
    return with_indicators(df).groupBy("cutoff", *CANDIDATE_KEY).agg(*count_exprs)


def pivot_window_counts(stacked: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Pivot ``range_counts`` stacked by ``window_days`` into the columns of ``window_counts``."""
    count_exprs = [
        expr(f"sum(if(window_days = {days}, {column}, 0)) AS {column}_{days}")
        for days in windows
        for column in COUNT_COLUMNS
    ]
    return stacked.groupBy(*CANDIDATE_KEY).agg(*count_exprs)


def select_candidates(
    actions: DataFrame, cutoffs: Sequence[date], days: int = max(WINDOWS)
) -> DataFrame:
    """Return the distinct candidates with any action in the ``days`` before each cutoff."""
    return (
        join_cutoff_windows(actions, cutoffs, before=days)
        .select("cutoff", *CANDIDATE_KEY)
        .distinct()
    )


def decayed_counts(
    actions: DataFrame,
    cutoffs: Sequence[date],
    half_life_days: float,
    start: date = HISTORY_START,
) -> DataFrame:
    """Compute exponentially decayed counts, with weight 1 on the day before each cutoff."""
    if half_life_days <= 0:
        raise ValueError(f"the half-life must be positive, not {half_life_days}")
    history = filter_date_range(actions, start, max(cutoffs))
    # Pre-aggregate by day if rows have to be replicated for multiple cutoffs.
    counts = daily_counts(history) if len(cutoffs) > 1 else with_indicators(history)
    return (
        join_cutoff_windows(counts, cutoffs, before=(max(cutoffs) - start).days)
        .withColumn("weight", F.pow(0.5, (col("days_before") - 1) / half_life_days))
        .groupBy("cutoff", *CANDIDATE_KEY)
        .agg(
            *[
                expr(f"sum(weight * action_{code}) AS decayed_{code}")
                for code in ACTION_TYPES
            ]
        )
    )
