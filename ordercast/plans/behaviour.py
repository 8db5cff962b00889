"""Jobs that analyse shopping behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordercast import config
from ordercast.operators import conversion
from ordercast.operators.baskets import mine_association_rules
from ordercast.operators.reviews import compute_conversion_by_review_state
from ordercast.operators.switches import rank_next_products, find_substitute_groups
from ordercast.sources.tables import read_actions, read_table


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-order funnel by category and brand.

    A journey is a user-product pair. It counts towards a step only if it completed the earlier
    steps in chronological order; ``other_ordered`` counts journeys that ordered by any other path.
    """
    return conversion.funnel(read_actions(spark, data_dir))


def order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from first interaction to first order, to justify the windows and horizon.

    Returns one row per category and lead time. ``cumulative_share`` is the fraction of the
    category's ordered user-product pairs with that lead time or less.
    """
    return conversion.lead_times(read_actions(spark, data_dir))


def segment_conversion(
    spark: SparkSession, data_dir: str, *, category: int = config.TARGET_CATEGORY
) -> DataFrame:
    """Compute conversion in one category by age band, sex and user level, with all subtotals.

    Shows whether users with ``unknown`` values behave differently, and therefore whether the
    model's default values for them are safe. Subtotals are labelled ``all``.
    """
    category_actions = read_actions(spark, data_dir).filter(col("cate") == category)
    users = read_table(spark, data_dir, "user_profiles")
    return conversion.conversion_by_segment(category_actions, users)


def review_state_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    review_calendar: tuple[date, ...] = config.REVIEW_CALENDAR,
) -> DataFrame:
    """Compute orders per view by the product's review state as of the action date.

    Returns one row per category, review count and bad-review flag. The count and flag are -1 if the
    product had no row in the last snapshot period before that date.
    """
    snapshots = read_table(spark, data_dir, "comment_snapshots")
    return compute_conversion_by_review_state(
        read_actions(spark, data_dir), snapshots, review_calendar
    )


def hour_and_holiday_weights(
    spark: SparkSession, data_dir: str, *, holidays: tuple[date, ...] = config.HOLIDAYS
) -> DataFrame:
    """Compute time-of-day and holiday weights from view-to-order conversion rates.

    Returns one row per day type (holiday, weekend or weekday) and hour. A ``weight`` of 2 means
    twice as many orders per view as in the whole log.
    """
    return conversion.conversion_by_hour(read_actions(spark, data_dir), holidays)


def association_rules(
    spark: SparkSession, data_dir: str, *, min_support: int = 3, one_basket_in: int = 5
) -> DataFrame:
    """Mine association rules between products that the same users add to the cart or order.

    A user's basket is every product they ever added to the cart or ordered. The ``antecedent``
    lists one or two product ids. A rule is kept if its support is at least ``min_support`` baskets
    and its confidence is at least ``1 / one_basket_in``.
    """
    return mine_association_rules(
        read_actions(spark, data_dir), min_support, one_basket_in
    )


def next_viewed_products(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 5,
    gap_minutes: int = config.VISIT_GAP_MINUTES,
) -> DataFrame:
    """Rank the products most often viewed next after each product, as additional candidates.

    A switch is two consecutive views of different products within one session. ``user_count``
    counts distinct users, and ``switch_share`` is its fraction of all switches away from the
    product, including those outside the ``top`` results.
    """
    return rank_next_products(read_actions(spark, data_dir), top, gap_minutes)


def substitute_product_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_users: int = 2,
    one_viewer_in: int = 10,
    gap_minutes: int = config.VISIT_GAP_MINUTES,
) -> DataFrame:
    """Find substitute products as the connected components of the product switch graph.

    Two products share an edge if enough of their viewers switched between them. Returns one row per
    viewed product, with the lowest id in its group, the group size and its degree (``links``).
    """
    return find_substitute_groups(
        read_actions(spark, data_dir), min_users, one_viewer_in, gap_minutes
    )
