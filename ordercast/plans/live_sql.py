"""DuckDB reference queries for the streaming jobs' final results, computed over the full tables."""

from ordercast.plans.features_sql import (
    SIX_COUNTS,
    cutoffs,
    ratio_columns_sql,
    window_counts_sql,
)
from ordercast.plans.ingestion_sql import LOAD_ACTION_FILES

STREAM_ACTION_INGEST = f"""
SELECT action_time::DATE AS action_day, action_type, count(*) AS action_rows,
       count(DISTINCT user_id) AS user_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ({LOAD_ACTION_FILES})
GROUP BY ALL
"""

STREAM_WINDOW_COUNTS = (
    f"SELECT * EXCLUDE (cutoff) FROM {window_counts_sql(cutoffs('2016-04-16'))}"
)

STREAM_PRODUCT_CONVERSION = f"""
SELECT * EXCLUDE (cutoff), {ratio_columns_sql("product")}
FROM (
    SELECT 'none' AS cutoff, sku_id, {SIX_COUNTS}
    FROM user_actions WHERE action_time >= DATE '2016-02-01' GROUP BY sku_id
)
"""

STREAM_CART_ORDER_LABELS = """
SELECT c.user_id, c.sku_id, c.action_time AS cart_time, min(o.action_time) AS order_time,
       (order_time IS NOT NULL)::INT AS label
FROM (SELECT DISTINCT * FROM user_actions WHERE action_type = 2) AS c
LEFT JOIN (SELECT DISTINCT * FROM user_actions WHERE action_type = 4) AS o
    ON o.user_id = c.user_id AND o.sku_id = c.sku_id
    AND o.action_time >= c.action_time AND o.action_time < c.action_time + INTERVAL 5 DAY
GROUP BY c.user_id, c.sku_id, c.action_time
"""

STREAM_OPEN_CARTS = """
SELECT user_id, sku_id,
       max(action_time) FILTER (action_type = 2) AS added_at,
       max(action_time) FILTER (action_type IN (3, 4)) AS cleared_at
FROM user_actions
GROUP BY user_id, sku_id
HAVING added_at > coalesce(cleared_at, TIMESTAMP '-infinity')
"""

_THREE_COUNTS = """
    count(*) FILTER (action_type = 1) AS view_rows,
    count(*) FILTER (action_type = 2) AS cart_rows,
    count(*) FILTER (action_type = 4) AS order_rows
"""

STREAM_USER_SESSIONS = f"""
WITH starts AS (
    SELECT user_id, action_time AS session_start
    FROM (SELECT DISTINCT user_id, action_time FROM user_actions)
    QUALIFY coalesce(
        action_time > lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time)
            + INTERVAL 30 MINUTE,
        true
    )
)
SELECT a.user_id, session_start, max(action_time) AS session_end, count(*) AS action_rows,
       {_THREE_COUNTS}
FROM user_actions AS a
ASOF JOIN starts ON a.user_id = starts.user_id AND action_time >= session_start
GROUP BY ALL
"""

STREAM_TRAILING_BRAND_DEMAND = f"""
SELECT cutoff, cate, brand, {_THREE_COUNTS}, order_rows / nullif(view_rows, 0) AS orders_per_view
FROM (SELECT *, action_time::DATE + unnest([1, 2, 3]) AS cutoff FROM user_actions)
WHERE action_type IN (1, 2, 4)
GROUP BY cutoff, cate, brand
"""
