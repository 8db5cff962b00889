"""DuckDB reference queries for the ingestion jobs.

DuckDB has no GBK decoder, so the jobs that read the user feed have no reference query.
"""

from ordercast.plans.features_sql import SIX_COUNTS, TRAINING_FEATURE_SET, cutoffs


def _is_number(position: int, digits: int = 9) -> str:
    return f"regexp_full_match(f[{position}], '-?[0-9]{{1,{digits}}}([.][0-9]+)?')"


def _parse_integer(position: int, sql_type: str = "INT") -> str:
    return f"TRY_CAST(split_part(f[{position}], '.', 1) AS {sql_type})"


def _is_timestamp(position: int, time_format: str) -> str:
    round_trip_expr = (
        f"strftime(try_strptime(f[{position}], '{time_format}'), '{time_format}')"
    )
    return f"coalesce({round_trip_expr} = f[{position}] AND f[{position}] >= '0001', false)"


def _split_fields(table: str) -> str:
    return f"(SELECT *, string_split(raw_line, ',') AS f FROM {table})"


_CLASSIFIED_ACTIONS = f"""(
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN raw_line = 'user_id,sku_id,time,model_id,type,cate,brand' THEN 'header'
        WHEN len(f) != 7 THEN 'shape'
        WHEN NOT {_is_timestamp(3, "%Y-%m-%d %H:%M:%S")} THEN 'time'
        WHEN {_is_number(1, 18)} AND {_is_number(2, 18)} AND (f[4] = '' OR {_is_number(4)})
            AND {_is_number(5)} AND {_is_number(6)} AND {_is_number(7)} THEN 'accepted'
        ELSE 'number'
    END AS class
    FROM {_split_fields("action_lines")}
)"""

LOAD_ACTION_FILES = f"""
SELECT line_id, {_parse_integer(1, "BIGINT")} AS user_id, {_parse_integer(2, "BIGINT")} AS sku_id,
       TRY_CAST(f[3] AS TIMESTAMP) AS action_time, {_parse_integer(4)} AS model_id,
       {_parse_integer(5)} AS action_type, {_parse_integer(6)} AS cate, {_parse_integer(7)} AS brand,
       left(f[3], 7) AS action_month
FROM {_CLASSIFIED_ACTIONS}
WHERE class = 'accepted'
"""

ACTION_FILE_VALIDATION = f"""
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'header') AS header_lines,
       count(*) FILTER (class = 'shape') AS bad_shape,
       count(*) FILTER (class = 'time') AS bad_time,
       count(*) FILTER (class = 'number') AS bad_number,
       count(*) FILTER (class = 'accepted') AS accepted,
       count(*) FILTER (
           class = 'accepted' AND NOT contains(file_name, '_' || f[3][1:4] || f[3][6:7] || '_')
       ) AS misfiled,
       accepted - count(DISTINCT raw_line) FILTER (class = 'accepted') AS repeated
FROM {_CLASSIFIED_ACTIONS}
GROUP BY file_name
"""

CATALOGUE_UPSERT = f"""
WITH delivered AS (
    SELECT {_parse_integer(1, "BIGINT")} AS sku_id, {_parse_integer(2)} AS a1, {_parse_integer(3)} AS a2, {_parse_integer(4)} AS a3,
           {_parse_integer(5)} AS cate, {_parse_integer(6)} AS brand
    FROM {_split_fields("product_lines")}
    WHERE len(f) = 6 AND {_is_number(1, 18)} AND {" AND ".join(map(_is_number, range(2, 7)))}
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY line_id DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN products USING (sku_id)
UNION ALL
SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM products) SEMI JOIN products USING (sku_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM products)
UNION ALL
SELECT *, 'unchanged' FROM products ANTI JOIN delivered USING (sku_id)
"""

COMMENT_SNAPSHOT_MERGE = f"""
WITH delivered AS (
    SELECT TRY_CAST(f[1] AS DATE) AS dt, {_parse_integer(2, "BIGINT")} AS sku_id,
           {_parse_integer(3)} AS comment_num, {_parse_integer(4)} AS has_bad_comment,
           TRY_CAST(f[5] AS DOUBLE) AS bad_comment_rate
    FROM {_split_fields("comment_lines")}
    WHERE len(f) = 5 AND {_is_timestamp(1, "%Y-%m-%d")} AND {_is_number(2, 18)}
      AND {_is_number(3)} AND comment_num BETWEEN 0 AND 4
      AND {_is_number(4)} AND has_bad_comment BETWEEN 0 AND 1
      AND {_is_number(5)} AND bad_comment_rate BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY dt, sku_id ORDER BY line_id DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN comment_snapshots USING (dt, sku_id)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN comment_snapshots USING (dt, sku_id)
UNION ALL
SELECT *, 'kept' FROM comment_snapshots ANTI JOIN delivered USING (dt, sku_id)
"""

_ALL_ACTIONS = f"""(
    SELECT *, false AS late FROM user_actions
    UNION ALL
    SELECT * EXCLUDE (line_id, action_month), true FROM ({LOAD_ACTION_FILES})
)"""

DAILY_COUNTS_LATE_MERGE = f"""
SELECT action_time::DATE AS action_day, user_id, sku_id, cate, brand, {SIX_COUNTS},
       count(*) FILTER (late) AS late_actions
FROM {_ALL_ACTIONS}
GROUP BY ALL
"""

FEATURES_FROM_DAILY_COUNTS = f"""
WITH merged AS {_ALL_ACTIONS}
FROM (WITH user_actions AS (FROM merged) {TRAINING_FEATURE_SET})
"""

LATE_ACTION_CUTOFF_IMPACT = f"""
WITH actions AS {_ALL_ACTIONS},
days AS {cutoffs("2016-02-20", "2016-04-10")},
candidates AS (
    SELECT cutoff, user_id, sku_id, cate, brand, bool_and(late) AS is_new,
           bool_or(late AND action_type BETWEEN 1 AND 6) AS gains
    FROM actions JOIN days ON action_time >= cutoff - 15 AND action_time < cutoff
    GROUP BY ALL
),
new_labels AS (
    SELECT cutoff, user_id, sku_id
    FROM actions JOIN days ON action_time >= cutoff AND action_time < cutoff + 5
    WHERE action_type = 4
    GROUP BY cutoff, user_id, sku_id
    HAVING bool_and(late)
),
flipped AS (FROM candidates SEMI JOIN new_labels USING (cutoff, user_id, sku_id) WHERE NOT is_new)
SELECT *, new_candidates + recounted_candidates + flipped_labels + late_history_actions > 0 AS stale
FROM (
    SELECT cutoff,
           (SELECT count(*) FROM candidates WHERE cutoff = d.cutoff AND is_new) AS new_candidates,
           (SELECT count(*) FROM candidates WHERE cutoff = d.cutoff AND gains AND NOT is_new)
               AS recounted_candidates,
           (SELECT count(*) FROM flipped WHERE cutoff = d.cutoff) AS flipped_labels,
           (
               SELECT count(*) FROM actions
               WHERE late AND action_time >= DATE '2016-02-01' AND action_time < d.cutoff
           ) AS late_history_actions
    FROM days AS d
)
"""

SCAN_WITH_CALLER_TRANSFORM = """
SELECT * FROM user_actions
WHERE action_time >= DATE '2016-03-30' AND action_time < DATE '2016-04-02'
"""
