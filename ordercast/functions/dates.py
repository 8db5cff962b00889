"""Date and time expressions. Log timestamps are naive, and the session time zone is never used."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    lit,
    substring,
    to_date,
    weekday,
    when,
)

SATURDAY = 5


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode a short list of date literals into one row per distinct date."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(set(dates)))
    return explode(expr(f"array({date_literals})"))


def last_date_before(
    column: str, dates: Iterable[date], *, inclusive: bool = False
) -> Column:
    """Return the latest of ``dates`` before ``column``, or null if there is none."""
    return _first_match(column, ">=" if inclusive else ">", sorted(dates, reverse=True))


def first_date_after(column: str, dates: Iterable[date]) -> Column:
    """Return the earliest of ``dates`` strictly after ``column``, or null if there is none."""
    return _first_match(column, "<", sorted(dates))


def _first_match(column: str, operator: str, dates: list[date]) -> Column:
    if not dates:
        return lit(None).cast("date")
    cases = " ".join(
        f"WHEN {column} {operator} DATE'{day}' THEN DATE'{day}'" for day in dates
    )
    return expr(f"CASE {cases} END")


def year_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(to_date(column).cast("string"), 1, 7)


def start_of_day(day: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for 00:00:00 on ``day``."""
    return expr(f"TIMESTAMP_NTZ'{day} 00:00:00'")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket. Indices increase with time."""
    return floor(seconds_between(start_of_day(date.min), timestamp) / slot_seconds)


def day_type(day: Column, holidays: Iterable[date]) -> Column:
    """Classify a date as ``holiday``, ``weekend`` or ``weekday``, in that order of precedence."""
    return (
        when(day.isin(list(holidays)), "holiday")
        .when(weekday(day) >= SATURDAY, "weekend")
        .otherwise("weekday")
    )
