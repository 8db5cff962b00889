"""Feature analysis: scaling, label correlation and drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log,
    posexplode,
    split,
    try_divide,
    when,
)

# Bins used to compare count distributions between two cutoffs.
DRIFT_BINS = ("= 0", "= 1", "= 2", "BETWEEN 3 AND 5", ">= 6")
# Additive smoothing for every bin, so that an empty bin has a finite logarithm.
BIN_PRIOR = 0.5


def min_max_scaled(reference_df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of the features, min-max scaled so that ``reference_df`` spans 0 to 1.

    Other rows may fall outside that range. Constant features are scaled to 0.
    """
    ranges = reference_df.selectExpr(
        *[f"array(min({f}), max({f}))" for f in features]
    ).first()
    scaled_exprs = [
        "0D" if low == high else f"({name} - {float(low)!r}D) / {float(high - low)!r}D"
        for name, (low, high) in zip(features, ranges)
    ]
    return expr(f"array({', '.join(scaled_exprs)})")


def _aggregate_per_feature(
    df: DataFrame, features: Sequence[str], passthrough_col: str, *aggregates: str
) -> DataFrame:
    """Aggregate each feature's ``value`` in one pass. Every feature gets a row, even without data."""
    values = expr(f"array({', '.join(f'double({name})' for name in features)})")
    positions = df.sparkSession.range(len(features), numPartitions=1).toDF("position")
    return (
        df.select(passthrough_col, posexplode(values).alias("position", "value"))
        .unionByName(positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(*map(expr, aggregates))
        .withColumn("feature", split(lit(",".join(features)), ",")[col("position")])
    )


def label_correlations(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics, class means and Pearson correlation with the label per feature."""
    summary = _aggregate_per_feature(
        labelled,
        features,
        "label",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS std_value",
        "avg(int(value = 0)) AS zero_share",
        "avg(value) FILTER (WHERE label = 1) AS mean_positive",
        "avg(value) FILTER (WHERE label = 0) AS mean_negative",
        "avg(label) AS order_rate",
        "min(value) < max(value) AS varies",
    )
    # With a binary label, the (point-biserial) correlation follows from the class mean difference.
    scaled_mean_diff = expr(
        "(mean_positive - mean_negative) * sqrt(order_rate * (1 - order_rate))"
    )
    return summary.select(
        "feature",
        "mean_value",
        "std_value",
        "zero_share",
        "mean_positive",
        "mean_negative",
        when(col("varies"), try_divide(scaled_mean_diff, "std_value")).alias(
            "correlation"
        ),
    )


def count_drift(
    counts: DataFrame, features: Sequence[str], train_cutoff: date, live_cutoff: date
) -> DataFrame:
    """Compute each count feature's mean at two cutoffs and its population stability index (PSI)."""
    aggregates = [
        *_distribution("train", train_cutoff),
        *_distribution("live", live_cutoff),
    ]
    expected = col("train_shares")
    actual = col("live_shares")
    psi = sum(
        (actual[i] - expected[i]) * log(actual[i] / expected[i])
        for i in range(len(DRIFT_BINS))
    )
    return _aggregate_per_feature(counts, features, "cutoff", *aggregates).select(
        "feature", "train_mean", "live_mean", psi.alias("stability_index")
    )


def _distribution(prefix: str, cutoff: date) -> list[str]:
    """Build SQL aggregates for the mean value and the smoothed bin shares at one cutoff."""
    cutoff_filter = f"cutoff = DATE'{cutoff}'"
    bin_counts = [
        f"count_if({cutoff_filter} AND value {condition}) + {BIN_PRIOR}D"
        for condition in DRIFT_BINS
    ]
    shares = ", ".join(
        f"({bin_count}) / ({' + '.join(bin_counts)})" for bin_count in bin_counts
    )
    return [
        f"avg(value) FILTER (WHERE {cutoff_filter}) AS {prefix}_mean",
        f"array({shares}) AS {prefix}_shares",
    ]
