"""DuckDB reference queries for the feature analysis jobs."""

from ordercast.config import FeatureSpec
from ordercast.plans.features_sql import (
    SCORING_FEATURE_SET,
    TRAINING_FEATURE_SET,
    cutoffs,
    window_counts_sql,
)

_FEATURES = FeatureSpec().features

_SCALED = ", ".join(f"""coalesce(
        ({name} - (SELECT min({name}) FROM train))
            / (SELECT nullif(max({name}) - min({name}), 0) FROM train),
        0
    )""" for name in _FEATURES)

SCALED_FEATURE_VECTORS = f"""
WITH train AS MATERIALIZED ({TRAINING_FEATURE_SET})
SELECT user_id, sku_id, cate, brand, [{_SCALED}] AS features FROM ({SCORING_FEATURE_SET})
"""

_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, avg({name}) AS mean_value, stddev_pop({name}) AS std_value,
           avg(({name} = 0)::INT) AS zero_share,
           avg({name}) FILTER (label = 1) AS mean_positive,
           avg({name}) FILTER (label = 0) AS mean_negative,
           if(min({name}) < max({name}) AND min(label) < max(label), corr({name}, label), NULL)
               AS correlation
    FROM train
    """ for name in _FEATURES)

FEATURE_LABEL_CORRELATION = (
    f"WITH train AS MATERIALIZED ({TRAINING_FEATURE_SET}) {_CORRELATIONS}"
)


def _feature_drift_sql(name: str) -> str:
    def share_sql(predicate: str, low: int, high: float) -> str:
        bin_count = f"count(*) FILTER ({predicate} AND {name} BETWEEN {low} AND {high})"
        return f"(({bin_count} + 0.5) / (count(*) FILTER ({predicate}) + 2.5))"

    bins = [(0, 0), (1, 1), (2, 2), (3, 5), (6, 1e19)]
    bin_shares = [
        (share_sql("live", *bounds), share_sql("NOT live", *bounds)) for bounds in bins
    ]
    psi_expr = " + ".join(
        f"({live} - {train}) * ln({live} / {train})" for live, train in bin_shares
    )
    return f"""
        SELECT '{name}' AS feature, avg({name}) FILTER (NOT live) AS train_mean,
               avg({name}) FILTER (live) AS live_mean, {psi_expr} AS stability_index
        FROM counts
    """


WINDOW_COUNT_DRIFT = f"""
WITH counts AS MATERIALIZED (
    SELECT *, false AS live FROM {window_counts_sql(cutoffs("2016-03-26"))} WHERE cate = 8
    UNION ALL
    SELECT *, true FROM {window_counts_sql(cutoffs("2016-04-16"))} WHERE cate = 8
)
{" UNION ALL ".join(_feature_drift_sql(name) for name in _FEATURES if name.startswith("action_"))}
"""
