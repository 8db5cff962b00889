"""Overlapping user and product segments, defined by which attributes are unknown."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordercast.operators.profiles import get_complete_profiles
from ordercast.schemas import ATTRIBUTE_COLUMNS, UNKNOWN, ShopTables

# SQL predicates on complete user profiles.
USER_SEGMENTS = {
    "complete_users": "true",
    "user_no_age": "age_unknown",
    "user_no_sex": "sex_undisclosed",
    "user_no_sex_and_age": "age_unknown AND sex_undisclosed",
    "user_full_info": "full_info",
}

# SQL predicates on the product catalogue.
PRODUCT_SEGMENTS = {
    "all_products": "true",
    **{
        f"product_no_{'_'.join(names)}": " AND ".join(
            f"{name} = {UNKNOWN}" for name in names
        )
        for size in (1, 2)
        for names in combinations(ATTRIBUTE_COLUMNS, size)
    },
    "product_no_all": " AND ".join(f"{name} = {UNKNOWN}" for name in ATTRIBUTE_COLUMNS),
    "product_full_info": " AND ".join(
        f"{name} != {UNKNOWN}" for name in ATTRIBUTE_COLUMNS
    ),
}


def _get_segment_sources(tables: ShopTables) -> list[tuple[DataFrame, dict[str, str]]]:
    return [
        (tables.actions, {"all_actions": "true"}),
        (tables.reviews, {"all_comments": "true"}),
        (tables.users, {"all_users": "true"}),
        (get_complete_profiles(tables.users), USER_SEGMENTS),
        (tables.products, PRODUCT_SEGMENTS),
    ]


def get_segment_rows(tables: ShopTables, segment: str) -> DataFrame:
    """Return the rows that belong to the given segment."""
    for df, conditions in _get_segment_sources(tables):
        if segment in conditions:
            return df.filter(conditions[segment])
    raise ValueError(f"there is no segment named {segment!r}")


def count_segment_rows(tables: ShopTables) -> DataFrame:
    """Count the rows in every segment, including empty ones, in one pass over each table."""
    segment_counts = [
        df.agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        ).unpivot([], list(conditions), "segment", "row_count")
        for df, conditions in _get_segment_sources(tables)
    ]
    return reduce(DataFrame.union, segment_counts)


def with_segment(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Explode each row into one row per matching segment, adding a ``segment`` column."""
    segments_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return df.selectExpr(f"explode(array({segments_sql})) AS segment", "*").filter(
        "segment IS NOT NULL"
    )
