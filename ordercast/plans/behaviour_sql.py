"""DuckDB reference queries for the shopping-behaviour jobs."""

from ordercast.plans.features_sql import AGE_BANDS, REVIEW_CALENDAR

_VIEWS_AND_ORDERS = """
    count(*) FILTER (action_type = 1) AS view_rows, count(*) FILTER (action_type = 4) AS order_rows
"""

CONVERSION_FUNNEL = """
WITH viewed AS (
    SELECT *, min(action_time) FILTER (action_type = 1)
        OVER (PARTITION BY user_id, sku_id, cate, brand) AS first_view
    FROM user_actions
),
carted AS (
    SELECT *, min(action_time) FILTER (action_type = 2 AND action_time >= first_view)
        OVER (PARTITION BY user_id, sku_id, cate, brand) AS first_cart
    FROM viewed
),
steps AS (
    SELECT cate, brand, count(first_view) > 0 AS has_view, count(first_cart) > 0 AS has_cart,
           count(*) FILTER (action_type = 4 AND action_time >= first_cart) > 0 AS in_order,
           bool_or(action_type = 4) AS has_order
    FROM carted
    GROUP BY user_id, sku_id, cate, brand
)
SELECT cate, brand, count(*) AS journeys,
       count(*) FILTER (has_view) AS viewed,
       count(*) FILTER (has_cart) AS carted,
       count(*) FILTER (in_order) AS ordered,
       count(*) FILTER (has_order AND NOT in_order) AS other_ordered,
       coalesce(carted / nullif(viewed, 0), 0) AS cart_rate,
       coalesce(ordered / nullif(carted, 0), 0) AS order_rate
FROM steps
GROUP BY cate, brand
"""

ORDER_LEAD_TIME = """
SELECT cate, lead_days, count(*) AS pair_count, max(share) AS cumulative_share
FROM (
    SELECT cate, (first_order - first_day)::INT AS lead_days,
           cume_dist() OVER (PARTITION BY cate ORDER BY first_order - first_day) AS share
    FROM (
        SELECT cate, min(action_time::DATE) AS first_day,
               min(action_time::DATE) FILTER (action_type = 4) AS first_order
        FROM user_actions
        GROUP BY user_id, sku_id, cate
    )
    WHERE first_order IS NOT NULL
)
GROUP BY ALL
"""

SEGMENT_CONVERSION = f"""
SELECT coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS sex_code,
       coalesce(level, 'all') AS level_code,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (action_type = 4) AS buyers,
       {_VIEWS_AND_ORDERS},
       buyers / user_count AS buyer_share
FROM (
    SELECT user_id, action_type,
           if(list_contains({AGE_BANDS}, age), age, 'unknown') AS band,
           coalesce(sex::VARCHAR, 'unknown') AS sex,
           coalesce(user_lv_cd::VARCHAR, 'unknown') AS level
    FROM user_actions LEFT JOIN user_profiles USING (user_id)
    WHERE cate = 8
)
GROUP BY CUBE (band, sex, level)
HAVING user_count > 0
"""

REVIEW_STATE_CONVERSION = f"""
WITH dated AS (
    SELECT *, (SELECT max(taken) FROM {REVIEW_CALENDAR} WHERE taken < day) AS since
    FROM (SELECT *, action_time::DATE AS day FROM user_actions WHERE action_type IN (1, 4))
)
SELECT cate,
       if(dt >= since, s.comment_num, -1) AS comment_num,
       if(dt >= since, s.has_bad_comment, -1) AS has_bad_comment,
       {_VIEWS_AND_ORDERS},
       count(DISTINCT dated.sku_id) AS product_count,
       order_rows / nullif(view_rows, 0) AS orders_per_view
FROM dated ASOF LEFT JOIN comment_snapshots AS s ON dated.sku_id = s.sku_id AND day > dt
GROUP BY 1, 2, 3
"""

HOUR_AND_HOLIDAY_WEIGHTS = f"""
SELECT *, orders_per_view / nullif(sum(order_rows) OVER () / nullif(sum(view_rows) OVER (), 0), 0)
    AS weight
FROM (
    SELECT CASE
               WHEN action_time::DATE BETWEEN '2016-02-07' AND '2016-02-13' THEN 'holiday'
               WHEN action_time::DATE BETWEEN '2016-04-02' AND '2016-04-04' THEN 'holiday'
               WHEN isodow(action_time) >= 6 THEN 'weekend'
               ELSE 'weekday'
           END AS day_kind,
           hour(action_time)::INT AS hour_of_day,
           {_VIEWS_AND_ORDERS},
           count(DISTINCT user_id) AS user_count,
           order_rows / nullif(view_rows, 0) AS orders_per_view
    FROM user_actions
    WHERE action_type IN (1, 4)
    GROUP BY 1, 2
)
"""

ASSOCIATION_RULES = """
WITH baskets AS (SELECT DISTINCT user_id, sku_id FROM user_actions WHERE action_type IN (2, 4)),
held AS (
    SELECT user_id, [sku_id] AS items FROM baskets
    UNION ALL
    SELECT user_id, [a.sku_id, b.sku_id] FROM baskets AS a JOIN baskets AS b USING (user_id)
    WHERE a.sku_id < b.sku_id
),
supports AS (SELECT items, count(*) AS holders FROM held GROUP BY items HAVING holders >= 3)
SELECT array_to_string(r.items, ',') AS antecedent, sku_id AS consequent_sku_id, support_users,
       support_users / r.holders AS confidence,
       confidence / (c.holders / (SELECT count(DISTINCT user_id) FROM baskets)) AS lift
FROM (
    SELECT items, holders, sku_id, count(*) AS support_users
    FROM held JOIN supports USING (items) JOIN baskets USING (user_id)
    WHERE NOT list_contains(items, sku_id)
    GROUP BY ALL
) AS r
JOIN supports AS c ON c.items = [sku_id]
WHERE support_users >= 3 AND 5 * support_users >= r.holders
"""

_SWITCHES = """(
    SELECT user_id, sku_id, lead(sku_id) OVER in_order AS next_sku_id
    FROM (SELECT DISTINCT user_id, action_time, sku_id FROM user_actions WHERE action_type = 1)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY action_time, sku_id)
    QUALIFY next_sku_id != sku_id
        AND lead(action_time) OVER in_order <= action_time + INTERVAL 30 MINUTE
)"""

NEXT_VIEWED_PRODUCTS = f"""
SELECT *, user_count / sum(user_count) OVER (PARTITION BY sku_id) AS switch_share,
       (row_number() OVER (PARTITION BY sku_id ORDER BY user_count DESC, next_sku_id))::INT
           AS next_rank
FROM (
    SELECT sku_id, next_sku_id, count(DISTINCT user_id) AS user_count FROM {_SWITCHES} GROUP BY ALL
)
QUALIFY next_rank <= 5
"""

SUBSTITUTE_PRODUCT_GROUPS = f"""
WITH RECURSIVE viewed AS (
    SELECT sku_id, count(DISTINCT user_id) AS viewers
    FROM user_actions WHERE action_type = 1 GROUP BY sku_id
),
switches AS {_SWITCHES},
linked AS (
    SELECT s.sku_id, s.next_sku_id
    FROM (FROM switches UNION SELECT user_id, next_sku_id, sku_id FROM switches) AS s
    JOIN viewed AS a ON a.sku_id = s.sku_id
    JOIN viewed AS b ON b.sku_id = s.next_sku_id
    GROUP BY s.sku_id, s.next_sku_id
    HAVING count(*) >= 2 AND 10 * count(*) >= max(greatest(a.viewers, b.viewers))
),
reached(sku_id, origin) AS (
    SELECT sku_id, sku_id FROM viewed
    UNION
    SELECT next_sku_id, origin FROM reached JOIN linked USING (sku_id) WHERE origin < next_sku_id
)
SELECT sku_id, min(origin) AS group_sku_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.sku_id = reached.sku_id) AS links
FROM reached
GROUP BY sku_id
"""
