"""Table schemas, action type codes and derived column names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

TABLES = {
    "user_actions": (
        "user_id BIGINT, sku_id BIGINT, action_time TIMESTAMP_NTZ, model_id INT, "
        "action_type INT, cate INT, brand INT"
    ),
    "user_profiles": "user_id BIGINT, age STRING, sex INT, user_lv_cd INT, user_reg_tm DATE",
    "products": "sku_id BIGINT, a1 INT, a2 INT, a3 INT, cate INT, brand INT",
    "comment_snapshots": (
        "dt DATE, sku_id BIGINT, comment_num INT, has_bad_comment INT, bad_comment_rate DOUBLE"
    ),
    "pair_scores": "cutoff DATE, user_id BIGINT, sku_id BIGINT, score DOUBLE",
    "action_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "user_lines": "line_id BIGINT, file_name STRING, raw_bytes BINARY",
    "product_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "comment_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "csv_exports": "file_id BIGINT, file_name STRING, content BINARY",
}

# ``action_type`` codes. Other codes in the log count as activity, but not in any per-type count.
VIEW = 1
CART_ADD = 2
CART_REMOVE = 3
ORDER = 4
FOLLOW = 5
CLICK = 6
ACTION_TYPES = (VIEW, CART_ADD, CART_REMOVE, ORDER, FOLLOW, CLICK)
NON_ORDER_TYPES = (VIEW, CART_ADD, CART_REMOVE, FOLLOW, CLICK)

# Sentinel values for an unknown attribute and an undisclosed ``sex``.
UNKNOWN = -1
SEX_UNDISCLOSED = 2

PAIR_KEY = ["user_id", "sku_id"]
CANDIDATE_KEY = ["user_id", "sku_id", "cate", "brand"]
ENTITY_KEYS = {"user": "user_id", "product": "sku_id"}

COUNT_COLUMNS = [f"action_{code}" for code in ACTION_TYPES]
PROFILE_COLUMNS = ["age", "sex", "user_lv_cd"]
ATTRIBUTE_COLUMNS = ["a1", "a2", "a3"]
REVIEW_COLUMNS = ["comment_num", "has_bad_comment", "bad_comment_rate"]

SHOP_TABLES = ("user_actions", "user_profiles", "products", "comment_snapshots")


class ShopTables(NamedTuple):
    """The four source tables that features are built from, in ``SHOP_TABLES`` order."""

    actions: DataFrame
    users: DataFrame
    products: DataFrame
    reviews: DataFrame


def get_column_names(table: str) -> list[str]:
    """Return a source table's column names in schema order."""
    return [column.split()[0] for column in TABLES[table].split(",")]


def window_columns(windows: Sequence[int]) -> list[str]:
    """Return window count column names, e.g. ``action_2_15`` for cart adds in the last 15 days."""
    return [f"{count_col}_{days}" for days in windows for count_col in COUNT_COLUMNS]


def ratio_columns(entity: str) -> list[str]:
    """Return conversion ratio column names, e.g. ``user_1_ratio`` for a user's orders per view."""
    return [f"{entity}_{code}_ratio" for code in NON_ORDER_TYPES]
