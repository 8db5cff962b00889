"""Jobs that profile and audit the four source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordercast import config
from ordercast.operators import audits, segments
from ordercast.operators.crawlers import split_off_crawlers
from ordercast.operators.profiles import get_complete_profiles
from ordercast.operators.profiling import profile_columns, rank_values
from ordercast.schemas import SHOP_TABLES, get_column_names
from ordercast.session import resolve_output_dir
from ordercast.sources.parquet import write_table
from ordercast.sources.tables import read_actions, read_shop, read_table

CODED_COLUMNS = {
    "user_actions": ["model_id", "action_type", "cate", "brand"],
    "user_profiles": ["age", "sex", "user_lv_cd"],
    "products": ["a1", "a2", "a3", "cate", "brand"],
    "comment_snapshots": ["dt", "comment_num", "has_bad_comment"],
}


def explore_unknown_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count rows in the four source tables and segment users and products by unknown attributes.

    Writes the underlying rows to ``user_segments`` and ``product_segments``, partitioned by segment.
    """
    shop = read_shop(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    users = segments.with_segment(
        get_complete_profiles(shop.users), segments.USER_SEGMENTS
    )
    products = segments.with_segment(shop.products, segments.PRODUCT_SEGMENTS)
    write_table(users, f"{output_root}/user_segments", "segment")
    write_table(products, f"{output_root}/product_segments", "segment")
    return segments.count_segment_rows(shop)


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete user profiles with a numeric age and flags for unknown age and sex.

    Profiles with a null in any column are dropped. An age that does not exactly match one of the
    six age bands is treated as unknown.
    """
    return get_complete_profiles(read_table(spark, data_dir, "user_profiles"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and min/max for every column of the four source tables.

    All counts are exact. NaN counts as null, but sentinel values such as -1 do not. Numeric columns
    use ``min_number`` and ``max_number``; dates and timestamps use ``min_time`` and ``max_time``.
    """
    return profile_columns(
        {
            name: read_table(spark, data_dir, name).select(*get_column_names(name))
            for name in SHOP_TABLES
        }
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each categorical column, to check against the data dictionary.

    Values are cast to strings and nulls are excluded. Equally frequent values share a rank.
    """
    tables = {name: read_table(spark, data_dir, name) for name in CODED_COLUMNS}
    return rank_values(
        {name: df.select(*CODED_COLUMNS[name]) for name, df in tables.items()}
    )


def source_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    end: date = config.PREDICTION_CUTOFF,
    category: int = config.TARGET_CATEGORY,
) -> DataFrame:
    """Count actions that fail cross-table integrity checks and would silently get default values.

    Returns one row per check, such as ``no_profile`` or ``catalogue_mismatch``, with counts of failing
    actions and their distinct users and products. An action may fail several checks.
    """
    return audits.audit_integrity(read_shop(spark, data_dir), start, end, category)


def duplicate_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates inflate action counts, by day and action type.

    Rows are duplicates if all columns match. ``surplus_share`` is the fraction of rows that
    deduplication would remove.
    """
    return audits.audit_duplicates(read_actions(spark, data_dir))


def comment_snapshot_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    review_calendar: tuple[date, ...] = config.REVIEW_CALENDAR,
) -> DataFrame:
    """Find products with missing, off-calendar or inconsistent review snapshots.

    ``decreases`` counts snapshots with fewer reviews than the previous one. ``contradictions`` counts
    those whose bad-review flag and rate disagree. Products that pass all checks are omitted.
    """
    return audits.audit_snapshots(
        read_table(spark, data_dir, "comment_snapshots"), review_calendar
    )


def crawler_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_views: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Return likely crawler accounts and write the action log without them to ``clean_log``.

    Crawlers have many views but no cart adds or orders. Each row reports the account's browsing
    breadth, peak action rate and ``log_share``. Such accounts add many negative candidates and
    lower product conversion ratios.
    """
    crawlers, clean_log = split_off_crawlers(read_actions(spark, data_dir), min_views)
    write_table(clean_log, f"{resolve_output_dir(spark, output_dir)}/clean_log")
    return crawlers
