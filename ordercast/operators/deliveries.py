"""Measure the impact of late-arriving actions on the feature sets."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from ordercast.config import FeatureSpec
from ordercast.functions.dates import explode_dates
from ordercast.functions.measures import sum_columns
from ordercast.operators.counts import daily_counts
from ordercast.operators.joins import materialize_for_join
from ordercast.operators.periods import (
    join_cutoff_windows,
    create_cutoffs_df,
    filter_date_range,
)
from ordercast.schemas import CANDIDATE_KEY, COUNT_COLUMNS, ORDER, PAIR_KEY
from ordercast.session import materialize

IMPACT_COLUMNS = [
    "new_candidates",
    "recounted_candidates",
    "flipped_labels",
    "late_history_actions",
]


def measure_late_data_impact(
    actions: DataFrame,
    late_actions: DataFrame,
    cutoffs: Sequence[date],
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Report how ``late_actions`` change each cutoff's feature set, and whether it is stale."""
    late_counts = materialize(
        daily_counts(late_actions, count("*").alias("late_actions"))
    )
    late_history = (
        filter_date_range(late_counts, spec.history_start, max(cutoffs))
        .groupBy("action_day")
        .agg(F.sum("late_actions").alias("late_history_actions"))
        .withColumn("cutoff", explode_dates(cutoffs))
        .filter("action_day < cutoff")
    )
    return (
        _changed_pairs(actions, late_counts, cutoffs, spec)
        .unionByName(late_history, allowMissingColumns=True)
        .unionByName(
            create_cutoffs_df(actions.sparkSession, cutoffs), allowMissingColumns=True
        )
        .groupBy("cutoff")
        .agg(*sum_columns(IMPACT_COLUMNS))
        .withColumn("stale", greatest(*IMPACT_COLUMNS) > 0)
    )


def _changed_pairs(
    actions: DataFrame,
    late_counts: DataFrame,
    cutoffs: Sequence[date],
    spec: FeatureSpec,
) -> DataFrame:
    """Count changes per cutoff, user and product. Only pairs with a late action are looked up."""
    before = max(spec.windows)
    after = spec.horizon_days
    in_range = filter_date_range(
        actions, min(cutoffs) - timedelta(before), max(cutoffs) + timedelta(after)
    )
    affected_pairs = materialize_for_join(late_counts.select(*PAIR_KEY).distinct())
    # Spark pushes a broadcast join below the aggregation; a shuffle join runs on aggregated counts.
    existing_counts = daily_counts(in_range).join(affected_pairs, PAIR_KEY, "left_semi")
    combined = existing_counts.unionByName(
        late_counts, allowMissingColumns=True
    ).withColumns(
        {
            "late": col("late_actions").isNotNull(),
            "counted": greatest(*COUNT_COLUMNS) > 0,
        }
    )
    per_candidate = (
        join_cutoff_windows(combined, cutoffs, before=before, after=after)
        .groupBy("cutoff", *CANDIDATE_KEY)
        .agg(
            expr("any(days_before > 0 AND NOT late) AS was_candidate"),
            expr("any(days_before > 0) AS is_candidate"),
            expr("any(days_before > 0 AND late AND counted) AS gains_counts"),
            expr(
                f"any(days_before <= 0 AND action_{ORDER} > 0 AND NOT late) AS was_ordered"
            ),
            expr(f"any(days_before <= 0 AND action_{ORDER} > 0) AS is_ordered"),
        )
    )
    flipped_labels_sql = (
        "if(any(is_ordered) AND NOT any(was_ordered), count_if(was_candidate), 0)"
    )
    return per_candidate.groupBy("cutoff", *PAIR_KEY).agg(
        expr("count_if(is_candidate AND NOT was_candidate) AS new_candidates"),
        expr("count_if(was_candidate AND gains_counts) AS recounted_candidates"),
        expr(f"{flipped_labels_sql} AS flipped_labels"),
    )
