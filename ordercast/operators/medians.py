"""Exact medians without collecting all of a group's values in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

# The bounds lie ten times the sketch's maximum rank error to either side of the median.
SKETCH_ACCURACY = 1000
QUANTILE_MARGIN = 10 / SKETCH_ACCURACY


def compute_exact_medians(
    df: DataFrame, group_col: str, columns: list[str]
) -> DataFrame:
    """Compute the interpolated median of each column per group, ignoring nulls.

    A quantile sketch first finds tight bounds guaranteed to contain the middle values. Clamping
    all other values to those bounds preserves the median, and the exact aggregate then only has
    to count the few distinct values between them.

    ``group_col`` must have low cardinality, as cutoffs do, because the bounds are broadcast.
    """
    quantiles = f"array({0.5 - QUANTILE_MARGIN}, {0.5 + QUANTILE_MARGIN})"
    bounds = df.groupBy(group_col).agg(
        *[
            expr(f"percentile_approx({c}, {quantiles}, {SKETCH_ACCURACY}) AS {c}_band")
            for c in columns
        ]
    )
    return (
        df.join(broadcast(bounds), group_col)
        .groupBy(group_col)
        .agg(*map(_clamped_median, columns))
    )


def _clamped_median(name: str) -> Column:
    clamped = f"least(greatest({name}, {name}_band[0]), {name}_band[1])"
    return expr(f"median({clamped}) FILTER (WHERE {name} IS NOT NULL) AS {name}")
