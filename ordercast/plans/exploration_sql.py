"""DuckDB reference queries for the profiling and audit jobs."""

from ordercast.plans.features_sql import AGE_BANDS, REVIEW_CALENDAR
from ordercast.schemas import TABLES

CLEAN_USER_PROFILES = f"""
SELECT user_id,
       coalesce([0, 16, 26, 36, 46, 56][list_position({AGE_BANDS}, age)], -1) AS age_lower_bound,
       sex, user_lv_cd, user_reg_tm,
       age_lower_bound = -1 AS age_unknown,
       sex = 2 AS sex_undisclosed,
       NOT (age_unknown OR sex_undisclosed) AS full_info
FROM user_profiles
WHERE age IS NOT NULL AND sex IS NOT NULL AND user_lv_cd IS NOT NULL AND user_reg_tm IS NOT NULL
"""

_SEGMENTS = {
    "all_actions": "user_actions",
    "all_comments": "comment_snapshots",
    "all_users": "user_profiles",
    "all_products": "products",
    "complete_users": "complete",
    "user_no_age": "complete WHERE age_lower_bound = -1",
    "user_no_sex": "complete WHERE sex = 2",
    "user_no_sex_and_age": "complete WHERE sex = 2 AND age_lower_bound = -1",
    "user_full_info": "complete WHERE sex != 2 AND age_lower_bound != -1",
    "product_no_a1": "products WHERE a1 = -1",
    "product_no_a2": "products WHERE a2 = -1",
    "product_no_a3": "products WHERE a3 = -1",
    "product_no_a1_a2": "products WHERE a1 = -1 AND a2 = -1",
    "product_no_a1_a3": "products WHERE a1 = -1 AND a3 = -1",
    "product_no_a2_a3": "products WHERE a2 = -1 AND a3 = -1",
    "product_no_all": "products WHERE a1 = -1 AND a2 = -1 AND a3 = -1",
    "product_full_info": "products WHERE -1 NOT IN (a1, a2, a3)",
}

EXPLORE_UNKNOWN_SEGMENTS = (
    f"WITH complete AS ({CLEAN_USER_PROFILES}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS segment, count(*) AS row_count FROM {from_clause}"
        for name, from_clause in _SEGMENTS.items()
    )
)


def _column_profile_sql(table: str, column: str, sql_type: str) -> str:
    value_expr = (
        f"if(isnan({column}), NULL, {column})" if sql_type == "DOUBLE" else column
    )
    numeric_expr = value_expr if sql_type in ("BIGINT", "INT", "DOUBLE") else "NULL"
    time_expr = value_expr if sql_type in ("DATE", "TIMESTAMP_NTZ") else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
               min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
               min({time_expr}::TIMESTAMP) AS min_time, max({time_expr}::TIMESTAMP) AS max_time
        FROM {table}
    """


_CODED_COLUMNS = {
    "user_actions": "model_id action_type cate brand",
    "user_profiles": "age sex user_lv_cd",
    "products": "a1 a2 a3 cate brand",
    "comment_snapshots": "dt comment_num has_bad_comment",
}

COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, *column_ddl.split())
    for table in _CODED_COLUMNS
    for column_ddl in TABLES[table].split(",")
)

VALUE_FREQUENCIES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value_text,
           count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
           (rank() OVER (ORDER BY count(*) DESC))::INT AS frequency_rank
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    """ for table, columns in _CODED_COLUMNS.items() for column in columns.split())

_CHECKS = {
    "no_profile": "user_id NOT IN (SELECT user_id FROM user_profiles)",
    "before_registration": (
        "action_time::DATE < (SELECT user_reg_tm FROM user_profiles WHERE user_id = a.user_id)"
    ),
    "not_in_catalogue": "cate = 8 AND sku_id NOT IN (SELECT sku_id FROM products)",
    "catalogue_mismatch": (
        "EXISTS (FROM products WHERE sku_id = a.sku_id AND (cate != a.cate OR brand != a.brand))"
    ),
    "several_codes": """sku_id IN (
        SELECT sku_id FROM user_actions GROUP BY sku_id HAVING count(DISTINCT (cate, brand)) > 1
    )""",
    "no_reviews": "sku_id NOT IN (SELECT sku_id FROM comment_snapshots)",
    "unknown_type": "action_type NOT BETWEEN 1 AND 6",
    "outside_period": "action_time < DATE '2016-02-01' OR action_time >= DATE '2016-04-16'",
}

SOURCE_INTEGRITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS action_rows,
           count(DISTINCT user_id) AS user_count, count(DISTINCT sku_id) AS product_count
    FROM user_actions AS a WHERE {condition}
    """ for name, condition in _CHECKS.items())

DUPLICATE_ACTION_AUDIT = """
SELECT action_time::DATE AS action_day, action_type,
       sum(copies)::BIGINT AS action_rows, count(*) AS distinct_rows,
       count(*) FILTER (copies > 1) AS repeated_groups, max(copies) AS max_copies,
       sum(copies - 1) / sum(copies) AS surplus_share
FROM (SELECT *, count(*) AS copies FROM user_actions GROUP BY ALL)
GROUP BY ALL
"""

COMMENT_SNAPSHOT_AUDIT = f"""
SELECT sku_id,
       count(*) AS snapshot_rows,
       12 - count(DISTINCT taken) AS missing_dates,
       count(*) FILTER (taken IS NULL) AS off_calendar_rows,
       count(*) FILTER (comment_num < previous) AS decreases,
       count(*) FILTER (
           (has_bad_comment = 1) != (bad_comment_rate > 0 AND NOT isnan(bad_comment_rate))
       ) AS contradictions
FROM (
    SELECT *, lag(comment_num) OVER (PARTITION BY sku_id ORDER BY dt) AS previous
    FROM comment_snapshots LEFT JOIN {REVIEW_CALENDAR} ON dt = taken
)
GROUP BY sku_id
HAVING missing_dates + off_calendar_rows + decreases + contradictions > 0
"""

CRAWLER_USERS = """
SELECT user_id,
       count(*) AS action_rows,
       count(*) FILTER (action_type = 1) AS view_rows,
       count(DISTINCT sku_id) AS product_count,
       count(DISTINCT action_time::DATE) AS active_days,
       max(in_minute) AS peak_minute_actions,
       count(*) / (SELECT count(*) FROM user_actions) AS log_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, date_trunc('minute', action_time)) AS in_minute
    FROM user_actions
)
GROUP BY user_id
HAVING view_rows >= 100 AND count(*) FILTER (action_type IN (2, 4)) = 0
"""
