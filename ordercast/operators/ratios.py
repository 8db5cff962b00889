"""Conversion ratios: orders per action of each non-order type, by user or by product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from ordercast.config import HISTORY_START
from ordercast.functions.dates import explode_dates, first_date_after
from ordercast.functions.measures import sum_columns
from ordercast.operators.counts import with_indicators
from ordercast.operators.medians import compute_exact_medians
from ordercast.operators.periods import filter_date_range
from ordercast.schemas import (
    COUNT_COLUMNS,
    ENTITY_KEYS,
    NON_ORDER_TYPES,
    ORDER,
    ratio_columns,
)
from ordercast.session import materialize

ORDER_COUNT_COLUMN = f"action_{ORDER}"
MEDIAN_COLUMNS = [f"median_{code}" for code in NON_ORDER_TYPES]


def counts_since(start: date) -> list[Column]:
    """Return aggregate expressions that sum the six action counts from ``start`` onwards."""
    date_filter = f"action_day >= DATE'{start}'"
    return [
        expr(f"sum(if({date_filter}, {name}, 0)) AS {name}") for name in COUNT_COLUMNS
    ]


def aggregate_history(
    actions: DataFrame,
    entity: str,
    cutoffs: Sequence[date],
    start: date = HISTORY_START,
    *,
    listed_from: date | None = None,
) -> DataFrame:
    """Aggregate the six action counts over ``[start, cutoff)``, per cutoff and user or product.

    Each row also has its ``last_day`` of activity and its input row count, ``source_rows``. With an
    earlier ``listed_from``, entities active only in ``[listed_from, start)`` get zero counts.

    The log is pre-aggregated to one row per entity and interval between consecutive cutoffs. Only
    those rows, not the raw actions, are replicated for the later cutoffs.
    """
    key = ENTITY_KEYS[entity]
    interval_counts = (
        with_indicators(
            filter_date_range(actions, min(start, listed_from or start), max(cutoffs))
        )
        .groupBy(first_date_after("action_day", cutoffs).alias("stretch_end"), key)
        .agg(
            *counts_since(start),
            count("*").alias("source_rows"),
            F.max("action_day").alias("last_day"),
        )
    )
    if len(cutoffs) == 1:
        return interval_counts.withColumnRenamed("stretch_end", "cutoff")
    return (
        interval_counts.withColumn("cutoff", explode_dates(cutoffs))
        .filter("stretch_end <= cutoff")
        .groupBy("cutoff", key)
        .agg(
            *sum_columns([*COUNT_COLUMNS, "source_rows"]),
            F.max("last_day").alias("last_day"),
        )
    )


def compute_ratio_medians(totals: DataFrame) -> DataFrame:
    """Compute each ratio's median per cutoff, over the entities where both counts are positive."""
    ratio_exprs = [
        f"try_divide({ORDER_COUNT_COLUMN}, action_{code}) AS median_{code}"
        for code in NON_ORDER_TYPES
    ]
    ratios = totals.filter(f"{ORDER_COUNT_COLUMN} > 0").selectExpr(
        "cutoff", *ratio_exprs
    )
    return compute_exact_medians(ratios, "cutoff", MEDIAN_COLUMNS)


def with_ratios(
    totals: DataFrame, entity: str, medians: DataFrame | None = None
) -> DataFrame:
    """Add the five conversion ratios to rows that have a ``cutoff`` and the six action counts.

    A ratio is 0 if there are no orders. If there are orders but the denominator is 0, it is imputed
    with the cutoff's median, or 0 if there is none. ``medians`` defaults to those of ``totals``.
    """
    if medians is None:
        totals = materialize(totals)
        medians = compute_ratio_medians(totals)
    ratio_exprs = [
        f"if({ORDER_COUNT_COLUMN} = 0, 0, coalesce(try_divide({ORDER_COUNT_COLUMN}, action_{code}), median_{code}, 0))"
        f" AS {name}"
        for code, name in zip(NON_ORDER_TYPES, ratio_columns(entity))
    ]
    return totals.join(broadcast(medians), "cutoff", "left").selectExpr(
        *totals.columns, *ratio_exprs
    )


def compute_conversion_ratios(
    actions: DataFrame,
    entity: str,
    cutoffs: Sequence[date],
    start: date = HISTORY_START,
) -> DataFrame:
    """Compute the five ratios over ``[start, cutoff)``, by cutoff and ``"user"`` or ``"product"``."""
    ratios = with_ratios(aggregate_history(actions, entity, cutoffs, start), entity)
    return ratios.select("cutoff", ENTITY_KEYS[entity], *ratio_columns(entity))
