"""DuckDB reference queries for the evaluation jobs."""

from ordercast.plans.features_sql import cutoffs, labelled

_CUTOFFS = cutoffs("2016-03-31", "2016-04-10")

GROUND_TRUTH_ORDERS = f"""
SELECT cutoff, user_id, sku_id, user_id || '-' || sku_id AS pair_key, count(*) AS order_rows
FROM user_actions JOIN {_CUTOFFS} ON action_time >= cutoff AND action_time < cutoff + 5
WHERE action_type = 4 AND cate = 8 AND sku_id IN (SELECT sku_id FROM products)
GROUP BY ALL
"""

DECISION_STORE = """
SELECT cutoff, user_id, sku_id, score, (score >= 0.04)::INT AS decision
FROM pair_scores
WHERE NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY cutoff, user_id ORDER BY score DESC, sku_id) = 1
"""

SUBMISSION_EXPORT = f"""
SELECT user_id, sku_id FROM ({DECISION_STORE}) WHERE cutoff = DATE '2016-04-16' AND decision = 1
"""

SCORE_RANKING = """
SELECT *,
       row_number() OVER (PARTITION BY cutoff ORDER BY score DESC, user_id, sku_id) AS overall_rank,
       row_number() OVER (PARTITION BY cutoff, user_id ORDER BY score DESC, sku_id) AS user_rank
FROM (
    SELECT cutoff, user_id, sku_id, max(score) AS score
    FROM pair_scores WHERE NOT isnan(score) GROUP BY ALL
)
"""


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


def _metrics_sql(
    predictions: str, ground_truth: str, groups: str = _CUTOFFS, key: str = "cutoff"
) -> str:
    """Build SQL for counts, precision, recall and F-scores per row of ``groups``, keyed by ``key``."""
    return f"""(
        WITH picks AS (SELECT DISTINCT {key}, user_id, sku_id FROM ({predictions})),
        truth AS (SELECT DISTINCT cutoff, user_id, sku_id FROM ({ground_truth})),
        counts AS (
            SELECT {key},
                   coalesce(p.users, 0) AS predicted_users, coalesce(p.pairs, 0) AS predicted_pairs,
                   coalesce(t.users, 0) AS actual_users, coalesce(t.pairs, 0) AS actual_pairs,
                   coalesce(u.users, 0) AS user_hits, coalesce(h.pairs, 0) AS pair_hits
            FROM {groups}
            LEFT JOIN (
                SELECT {key}, count(DISTINCT user_id) AS users, count(*) AS pairs
                FROM picks GROUP BY ALL
            ) AS p USING ({key})
            LEFT JOIN (
                SELECT cutoff, count(DISTINCT user_id) AS users, count(*) AS pairs
                FROM truth GROUP BY ALL
            ) AS t USING (cutoff)
            LEFT JOIN (
                SELECT {key}, count(DISTINCT user_id) AS users
                FROM picks SEMI JOIN truth USING (cutoff, user_id) GROUP BY ALL
            ) AS u USING ({key})
            LEFT JOIN (
                SELECT {key}, count(*) AS pairs
                FROM picks SEMI JOIN truth USING (cutoff, user_id, sku_id) GROUP BY ALL
            ) AS h USING ({key})
        )
        SELECT *,
               {_share("user_hits", "predicted_users")} AS user_precision,
               {_share("user_hits", "actual_users")} AS user_recall,
               {_share("pair_hits", "predicted_pairs")} AS pair_precision,
               {_share("pair_hits", "actual_pairs")} AS pair_recall,
               {_share("6 * user_precision * user_recall", "5 * user_recall + user_precision")}
                   AS f11,
               {_share("5 * pair_precision * pair_recall", "2 * pair_recall + 3 * pair_precision")}
                   AS f12,
               0.4 * f11 + 0.6 * f12 AS final_score
        FROM counts
    )"""


_COUNTS = (
    "predicted_users AS predicted, actual_users, actual_pairs, user_hits, pair_hits"
)

EVALUATION_REPORT = f"""
SELECT cutoff, {_COUNTS}, user_precision, user_recall, pair_precision, pair_recall,
       f11, f12, final_score,
       avg(f11) OVER () AS mean_f11, avg(f12) OVER () AS mean_f12,
       avg(final_score) OVER () AS mean_final_score
FROM {_metrics_sql(f"FROM ({DECISION_STORE}) WHERE decision = 1", GROUND_TRUTH_ORDERS)}
"""

_TARGET_CANDIDATES = f"""(
    SELECT DISTINCT cutoff, user_id, sku_id
    FROM user_actions JOIN {_CUTOFFS} ON action_time >= cutoff - 15 AND action_time < cutoff
    WHERE cate = 8
)"""

EVALUATION_AGAINST_LABELS = "SELECT * FROM " + _metrics_sql(
    "FROM pair_scores WHERE score >= 0.04 AND NOT isnan(score)",
    f"FROM {labelled(_TARGET_CANDIDATES)} WHERE label = 1",
)

PREDICTION_HITS_MISSES = f"""
SELECT cutoff, user_id,
       if(decision = 1, sku_id, NULL) AS predicted_sku_id,
       coalesce(len(ordered), 0) AS ordered_products,
       CASE
           WHEN decision IS NULL THEN 'never_scored'
           WHEN decision = 0 THEN 'below_threshold'
           WHEN ordered IS NULL THEN 'false_alarm'
           WHEN list_contains(ordered, sku_id) THEN 'pair_hit'
           ELSE 'wrong_product'
       END AS outcome
FROM (FROM ({DECISION_STORE}) SEMI JOIN {_CUTOFFS} USING (cutoff))
FULL JOIN (
    SELECT cutoff, user_id, list(sku_id) AS ordered FROM ({GROUND_TRUTH_ORDERS}) GROUP BY ALL
) USING (cutoff, user_id)
WHERE decision = 1 OR ordered IS NOT NULL
"""

_THRESHOLDS = "unnest(range(1, 51))::INT AS threshold_pct"
_SWEPT = _metrics_sql(
    f"FROM (SELECT *, {_THRESHOLDS} FROM ({DECISION_STORE})) WHERE score >= threshold_pct / 100",
    GROUND_TRUTH_ORDERS,
    f"(SELECT cutoff, {_THRESHOLDS} FROM {_CUTOFFS})",
    "cutoff, threshold_pct",
)

THRESHOLD_SWEEP = f"""
WITH swept AS (
    SELECT cutoff, threshold_pct, {_COUNTS}, f11, f12, final_score,
           avg(final_score) OVER (PARTITION BY threshold_pct) AS mean_final_score
    FROM {_SWEPT}
)
SELECT *, threshold_pct = (
    SELECT min(threshold_pct) FROM swept
    WHERE mean_final_score >= (SELECT max(mean_final_score) FROM swept) - 1e-12
) AS is_best
FROM swept
"""

_WINDOWS = "unnest([30, 21, 15, 10, 7, 5, 3, 2, 1]) AS window_days"

CANDIDATE_RECALL_BY_WINDOW = f"""
WITH windows AS (SELECT cutoff, {_WINDOWS} FROM {_CUTOFFS}),
truth AS (FROM ({GROUND_TRUTH_ORDERS}) JOIN windows USING (cutoff)),
candidates AS (
    SELECT DISTINCT cutoff, window_days, user_id, sku_id
    FROM user_actions JOIN windows ON action_time >= cutoff - window_days AND action_time < cutoff
    WHERE cate = 8
),
facts AS (
    SELECT *, 'candidate' AS kind FROM candidates
    UNION ALL BY NAME SELECT *, 'actual' AS kind FROM truth
    UNION ALL BY NAME SELECT *, 'pair' AS kind
    FROM truth SEMI JOIN candidates USING (cutoff, window_days, user_id, sku_id)
    UNION ALL BY NAME SELECT *, 'user' AS kind
    FROM truth SEMI JOIN candidates USING (cutoff, window_days, user_id)
)
SELECT cutoff, window_days,
       count(*) FILTER (kind = 'candidate') AS candidate_pairs,
       count(*) FILTER (kind = 'actual') AS actual_pairs,
       count(DISTINCT user_id) FILTER (kind = 'actual') AS actual_users,
       count(*) FILTER (kind = 'pair') AS covered_pairs,
       count(DISTINCT user_id) FILTER (kind = 'user') AS covered_users,
       {_share("covered_pairs", "actual_pairs")} AS pair_recall,
       {_share("covered_users", "actual_users")} AS user_recall
FROM windows LEFT JOIN facts USING (cutoff, window_days)
GROUP BY cutoff, window_days
"""

_LAST_OPEN_CART = f"""
WITH recent AS (
    FROM user_actions JOIN {_CUTOFFS} ON action_time >= cutoff - 3 AND action_time < cutoff
    WHERE cate = 8
)
FROM recent AS added
WHERE action_type = 2 AND NOT EXISTS (
    FROM recent AS cleared
    WHERE cleared.cutoff = added.cutoff AND cleared.user_id = added.user_id
      AND cleared.sku_id = added.sku_id AND cleared.action_type IN (3, 4)
      AND cleared.action_time >= added.action_time
)
QUALIFY row_number() OVER (PARTITION BY cutoff, user_id ORDER BY action_time DESC, sku_id) = 1
"""

CART_RULE_BACKTEST = f"""
SELECT cutoff, {_COUNTS}, f11, f12, final_score FROM {_metrics_sql(_LAST_OPEN_CART, GROUND_TRUTH_ORDERS)}
"""

_LABELLED_SCORES = labelled(f"""(
        SELECT cutoff, user_id, sku_id, max(score) AS score
        FROM pair_scores SEMI JOIN {_CUTOFFS} USING (cutoff)
        WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
        GROUP BY ALL
    )""")

SCORE_AUC_LOGLOSS = f"""
SELECT cutoff,
       count(*) AS pair_count,
       count(*) FILTER (label = 1) AS positives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * (pair_count - positives), 0) AS auc,
       avg(-ln(if(label = 1, chance, 1 - chance))) AS logloss
FROM (
    SELECT *, least(greatest(score, 0.000001), 0.999999) AS chance,
           rank() OVER (PARTITION BY cutoff ORDER BY score)
               + (count(*) OVER (PARTITION BY cutoff, score) - 1) / 2 AS mid_rank
    FROM {_LABELLED_SCORES}
)
GROUP BY cutoff
"""

_BAND = " + ".join(
    f"(score >= {edge})::INT" for edge in (0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64)
)

SCORE_CALIBRATION = f"""
SELECT cutoff, {_BAND} AS band,
       count(*) AS pair_count, count(*) FILTER (label = 1) AS positives,
       avg(score) AS mean_score, avg(label) AS order_rate,
       avg(label) / nullif(max(overall_rate), 0) AS lift
FROM (SELECT *, avg(label) OVER (PARTITION BY cutoff) AS overall_rate FROM {_LABELLED_SCORES})
GROUP BY cutoff, band
"""
