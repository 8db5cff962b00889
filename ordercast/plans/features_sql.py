"""DuckDB reference queries for the feature jobs."""


def cutoffs(first: str, last: str | None = None) -> str:
    """Build a subquery that generates cutoff dates at five-day intervals."""
    return f"""(
        SELECT day::DATE AS cutoff
        FROM generate_series(DATE '{first}', DATE '{last or first}', INTERVAL 5 DAY) AS days(day)
    )"""


def window_counts_sql(
    cutoffs_sql: str, windows: tuple[int, ...] = (15, 3, 2, 1)
) -> str:
    """Build a subquery of trailing-window action counts per cutoff and candidate."""
    count_exprs = ", ".join(
        f"count(*) FILTER (action_type = {k} AND action_time >= cutoff - {w}) AS action_{k}_{w}"
        for w in windows
        for k in range(1, 7)
    )
    return f"""(
        SELECT cutoff, user_id, sku_id, cate, brand, {count_exprs}
        FROM user_actions
        JOIN {cutoffs_sql} ON action_time >= cutoff - {max(windows)} AND action_time < cutoff
        GROUP BY ALL
    )"""


def labelled(candidates_sql: str) -> str:
    """Build a subquery that adds the purchase label to each candidate."""
    return f"""(
        SELECT *, EXISTS (
            FROM user_actions AS o
            WHERE o.user_id = c.user_id AND o.sku_id = c.sku_id AND o.action_type = 4
              AND o.action_time >= c.cutoff AND o.action_time < c.cutoff + 5
        )::INT AS label
        FROM {candidates_sql} AS c
    )"""


SIX_COUNTS = ", ".join(
    f"count(*) FILTER (action_type = {k}) AS action_{k}" for k in range(1, 7)
)


def ratio_columns_sql(entity: str) -> str:
    """Build the five conversion ratio expressions from ``cutoff`` and the six action counts."""
    return ", ".join(f"""CASE
            WHEN action_4 = 0 THEN 0
            WHEN action_{k} > 0 THEN action_4 / action_{k}
            ELSE coalesce(
                median(action_4 / action_{k}) FILTER (action_4 > 0 AND action_{k} > 0)
                    OVER (PARTITION BY cutoff),
                0
            )
        END AS {entity}_{k}_ratio""" for k in (1, 2, 3, 5, 6))


def _ratios_sql(entity: str, key: str, cutoffs_sql: str) -> str:
    return f"""(
        SELECT cutoff, {key}, {ratio_columns_sql(entity)}
        FROM (
            SELECT cutoff, {key}, {SIX_COUNTS}
            FROM user_actions JOIN {cutoffs_sql} ON action_time < cutoff
            WHERE action_time >= DATE '2016-02-01'
            GROUP BY ALL
        )
    )"""


REVIEW_CALENDAR = """(
    SELECT day::DATE AS taken
    FROM generate_series(DATE '2016-02-01', DATE '2016-04-11', INTERVAL 7 DAY) AS days(day)
    UNION ALL SELECT DATE '2016-04-15'
)"""


def _reviews_asof_sql(cutoffs_sql: str) -> str:
    return f"""(
        SELECT cutoff, sku_id, comment_num, has_bad_comment, bad_comment_rate
        FROM (
            SELECT cutoff, max(taken) AS since
            FROM {cutoffs_sql} JOIN {REVIEW_CALENDAR} ON taken < cutoff
            GROUP BY cutoff
        )
        JOIN comment_snapshots ON dt >= since AND dt < cutoff
        QUALIFY row_number() OVER (PARTITION BY cutoff, sku_id ORDER BY dt DESC) = 1
    )"""


AGE_BANDS = "['15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上']"

USER_BASIC_FEATURES = f"""
SELECT user_id,
       coalesce(list_position({AGE_BANDS}, age) - 1, -1) AS age,
       CASE WHEN sex BETWEEN 0 AND 2 THEN sex - 1 ELSE coalesce(sex, -1) END AS sex,
       coalesce(user_lv_cd, -1) AS user_lv_cd
FROM user_profiles
"""


def features(cutoffs_sql: str) -> str:
    """Build a subquery of the key columns and 45 features per cutoff and candidate."""
    ratio_exprs = ", ".join(
        f"coalesce({entity}_{k}_ratio, 0) AS {entity}_{k}_ratio"
        for entity in ("user", "product")
        for k in (1, 2, 3, 5, 6)
    )
    return f"""(
        SELECT counts.*, {ratio_exprs},
               coalesce(age, -1) AS age, coalesce(sex, -1) AS sex,
               coalesce(user_lv_cd, 1) AS user_lv_cd,
               coalesce(a1, -1) AS a1, coalesce(a2, -1) AS a2, coalesce(a3, -1) AS a3,
               coalesce(comment_num, 0) AS comment_num,
               coalesce(has_bad_comment, 0) AS has_bad_comment,
               if(NOT isnan(bad_comment_rate), bad_comment_rate, 0) AS bad_comment_rate
        FROM {window_counts_sql(cutoffs_sql)} AS counts
        LEFT JOIN {_ratios_sql("user", "user_id", cutoffs_sql)} USING (cutoff, user_id)
        LEFT JOIN {_ratios_sql("product", "sku_id", cutoffs_sql)} USING (cutoff, sku_id)
        LEFT JOIN ({USER_BASIC_FEATURES}) USING (user_id)
        LEFT JOIN products USING (sku_id, cate, brand)
        LEFT JOIN {_reviews_asof_sql(cutoffs_sql)} USING (cutoff, sku_id)
    )"""


_CLASS_POSITION = "row_number() OVER (PARTITION BY cutoff, label ORDER BY user_id, sku_id, cate, brand) - 1"
_ELEVEN_CUTOFFS = cutoffs("2016-02-20", "2016-04-10")

TRAINING_FEATURE_SET = (
    f"SELECT * EXCLUDE (cutoff) FROM {labelled(features(cutoffs('2016-03-26')))}"
)

SCORING_FEATURE_SET = f"""
SELECT * EXCLUDE (cutoff) FROM {features(cutoffs("2016-04-16"))} WHERE cate = 8
"""

STACKED_TRAINING_SET = f"""
SELECT * FROM {labelled(features(cutoffs("2016-02-20", "2016-03-26")))}
QUALIFY ({_CLASS_POSITION}) % 2 = 0
"""

FEATURE_STORE_BACKFILL = f"""
SELECT cutoff,
       count(*) AS candidates,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (cate = 8) AS target_candidates,
       count(DISTINCT user_id) AS user_count,
       sum({" + ".join(f"action_{k}_15" for k in range(1, 7))})::BIGINT AS actions_15,
       avg(user_1_ratio) AS mean_user_1_ratio,
       avg(product_2_ratio) AS mean_product_2_ratio,
       avg(user_lv_cd) AS mean_user_lv_cd,
       avg(a1) AS mean_a1,
       avg(comment_num) AS mean_comment_num
FROM {labelled(features(_ELEVEN_CUTOFFS))}
GROUP BY cutoff
"""

PAIR_ACTION_COUNTS = f"""
SELECT user_id, sku_id, cate, brand, {SIX_COUNTS}
FROM user_actions
WHERE action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-16'
GROUP BY ALL
"""

NINE_WINDOW_COUNTS = f"""
SELECT * EXCLUDE (cutoff)
FROM {window_counts_sql(cutoffs("2016-04-10"), (30, 21, 15, 10, 7, 5, 3, 2, 1))}
"""

USER_CONVERSION_RATIOS = f"""
SELECT * EXCLUDE (cutoff) FROM {_ratios_sql("user", "user_id", cutoffs("2016-04-10"))}
"""

PRODUCT_CONVERSION_RATIOS = f"""
SELECT * EXCLUDE (cutoff) FROM {_ratios_sql("product", "sku_id", cutoffs("2016-04-10"))}
"""

PURCHASE_LABELS = f"""
SELECT cutoff, user_id, sku_id, min(cate) AS cate, min(brand) AS brand, 1 AS label
FROM user_actions JOIN {_ELEVEN_CUTOFFS} ON action_time >= cutoff AND action_time < cutoff + 5
WHERE action_type = 4
GROUP BY cutoff, user_id, sku_id
"""

COMMENT_SNAPSHOT_ASOF = "SELECT * FROM " + _reviews_asof_sql(
    f"({_ELEVEN_CUTOFFS} UNION ALL {cutoffs('2016-04-16')})"
)

STRATIFIED_HALF_SPLIT = f"""
SELECT *, if(class_position % 2 = 0, 'even', 'odd') AS half
FROM (
    SELECT user_id, sku_id, cate, brand, label, {_CLASS_POSITION} AS class_position
    FROM {labelled(window_counts_sql(cutoffs("2016-03-26")))}
)
"""

LABELLED_STACKED_CANDIDATES = f"""
SELECT cutoff, user_id, sku_id, cate, brand, label
FROM {labelled(window_counts_sql(cutoffs("2016-02-20", "2016-03-26")))}
"""

_DECAYED = ", ".join(
    f"sum(if(action_type = {k}, weight, 0)) AS decayed_{k}" for k in range(1, 7)
)

TIME_DECAY_FEATURES = f"""
SELECT user_id, sku_id, cate, brand, {_DECAYED}
FROM (SELECT *, pow(0.5, (DATE '2016-04-15' - action_time::DATE) / 3) AS weight FROM user_actions)
WHERE action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-16'
GROUP BY ALL
"""

PAIR_RECENCY_FEATURES = """
WITH aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2016-04-16') - epoch_us(action_time)) // 1000000 AS age
    FROM user_actions
    WHERE action_time >= DATE '2016-04-01' AND action_time < DATE '2016-04-16'
)
SELECT user_id, sku_id, cate, brand,
       count(*) AS action_rows,
       count(DISTINCT action_time::DATE)::INT AS active_days,
       min(age) AS seconds_since_action,
       min(age) FILTER (action_type = 2) AS seconds_since_cart,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id, cate) AS category_share,
       row_number() OVER (
           PARTITION BY user_id, cate ORDER BY count(*) DESC, max(action_time) DESC, sku_id, brand
       ) AS category_rank
FROM aged
GROUP BY user_id, sku_id, cate, brand
"""
