"""Training labels and backtest ground truth, derived from the orders after each cutoff."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordercast.config import HORIZON_DAYS, TARGET_CATEGORY
from ordercast.functions.measures import is_action_type
from ordercast.operators.counts import with_indicators
from ordercast.operators.periods import join_cutoff_windows
from ordercast.schemas import ORDER, PAIR_KEY


def _orders_in_horizon(
    actions: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    has_order = (
        is_action_type(ORDER)
        if "action_type" in actions.columns
        else col(f"action_{ORDER}") > 0
    )
    return join_cutoff_windows(actions.filter(has_order), cutoffs, after=horizon_days)


def get_ordered_pairs(
    actions: DataFrame, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row with ``label`` 1 per cutoff, user and product ordered within the horizon."""
    return (
        _orders_in_horizon(actions, cutoffs, horizon_days)
        .groupBy("cutoff", *PAIR_KEY)
        .agg(F.min("cate").alias("cate"), F.min("brand").alias("brand"))
        .withColumn("label", lit(1))
    )


def with_labels(df: DataFrame, ordered_pairs: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row's cutoff, user and product are in ``ordered_pairs``, else 0.

    Category and brand are not part of the join key, so repeat orders and orders logged under
    another brand still produce a positive label.
    """
    join_keys = ["cutoff", *PAIR_KEY]
    return df.join(ordered_pairs.select(*join_keys, "label"), join_keys, "left").fillna(
        {"label": 0}
    )


def build_ground_truth(
    actions: DataFrame,
    products: DataFrame,
    cutoffs: Sequence[date],
    category: int = TARGET_CATEGORY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count orders per user and catalogue product in the category within each cutoff's horizon.

    Buyers who were never candidates are included: leaving them out would inflate recall.
    """
    orders = _orders_in_horizon(
        actions.filter(col("cate") == category), cutoffs, horizon_days
    )
    return (
        with_indicators(orders)
        .groupBy("cutoff", *PAIR_KEY)
        .agg(F.sum(f"action_{ORDER}").alias("order_rows"))
        .join(products, "sku_id", "left_semi")
        .select("cutoff", *PAIR_KEY, "order_rows")
    )
