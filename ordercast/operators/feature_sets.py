"""The point-in-time feature table: one row per cutoff and candidate.

No feature uses data at or after its cutoff. User features and product features are each combined
into one narrow table, so the wide candidate rows need two joins instead of five, and all cutoffs
share the same scans. For every stage that processes the wide rows, the number of tasks scales with
the size of the log.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from ordercast.config import FeatureSpec
from ordercast.functions.dates import explode_dates
from ordercast.operators.counts import (
    pivot_window_counts,
    window_counts,
    estimate_window_tasks,
)
from ordercast.operators.joins import LookupTable, materialize_for_join
from ordercast.operators.labels import get_ordered_pairs, with_labels
from ordercast.operators.profiles import user_features
from ordercast.operators.ratios import aggregate_history, with_ratios
from ordercast.operators.reviews import reviews_as_of
from ordercast.operators.sampling import Half, take_half, with_stratified_halves
from ordercast.operators.task_sizes import repartition_by_keys
from ordercast.schemas import (
    ATTRIBUTE_COLUMNS,
    ENTITY_KEYS,
    PAIR_KEY,
    REVIEW_COLUMNS,
    UNKNOWN,
    ShopTables,
    ratio_columns,
    window_columns,
)
from ordercast.session import run_concurrently


class FeatureParts(NamedTuple):
    """Precomputed inputs for a cutoff's labelled set, excluding ratios and the catalogue."""

    user_features: DataFrame
    review_states: DataFrame
    range_counts: DataFrame
    labels: DataFrame


def build_labelled_sets(
    shop: ShopTables,
    cutoffs: Sequence[date],
    spec: FeatureSpec = FeatureSpec(),
    *,
    category: int | None = None,
    half: Half | None = None,
) -> DataFrame:
    """Build features and ``label``, optionally filtered to one category and then to one half.

    Both filters apply to the candidates before the joins. Ratios and their medians are always
    computed from all actions.
    """
    tasks = estimate_window_tasks(
        _get_category_actions(shop, category), cutoffs, spec.windows
    )

    def build_candidates() -> DataFrame:
        labelled = _labelled_counts(shop, cutoffs, spec, category, tasks)
        return take_half(labelled, half, tasks) if half else labelled

    joined = _join_entity_features(build_candidates, shop, cutoffs, spec, tasks=tasks)
    return fill_defaults(joined, spec, keep=["label"])


def halved_sets(
    shop: ShopTables,
    cutoffs: Sequence[date],
    spec: FeatureSpec,
    days: DataFrame | None = None,
) -> DataFrame:
    """Build labelled sets for all categories, with each row assigned to a stratified ``half``.

    If ``days`` holds the output of ``daily_counts_around_cutoffs``, only the ratios scan the log.
    """
    tasks = estimate_window_tasks(shop.actions, cutoffs, spec.windows, counted=days)
    count_source = shop if days is None else shop._replace(actions=days)

    def build_candidates() -> DataFrame:
        return with_stratified_halves(
            _labelled_counts(count_source, cutoffs, spec, tasks=tasks), tasks
        )

    joined = _join_entity_features(build_candidates, shop, cutoffs, spec, tasks=tasks)
    return fill_defaults(joined, spec, keep=["label", "half"])


def halved_set_from_parts(
    parts: FeatureParts, shop: ShopTables, cutoff: date, spec: FeatureSpec
) -> DataFrame:
    """Build ``halved_sets`` for one cutoff, using ``shop`` only for ratios and the catalogue."""
    widest_counts = parts.range_counts.filter(col("window_days") == max(spec.windows))
    tasks = estimate_window_tasks(
        shop.actions, [cutoff], spec.windows, counted=widest_counts
    )

    def build_candidates() -> DataFrame:
        counts = pivot_window_counts(
            repartition_by_keys(parts.range_counts, tasks, *PAIR_KEY), spec.windows
        )
        return with_stratified_halves(
            with_labels(
                counts.withColumn("cutoff", explode_dates([cutoff])), parts.labels
            ),
            tasks,
        )

    joined = _join_entity_features(build_candidates, shop, [cutoff], spec, parts, tasks)
    return fill_defaults(joined, spec, keep=["label", "half"])


def scoring_sets(
    shop: ShopTables,
    cutoffs: Sequence[date],
    spec: FeatureSpec = FeatureSpec(),
    *,
    category: int | None = None,
) -> DataFrame:
    """Build unlabelled features for cutoffs whose outcome is not known yet."""
    actions = _get_category_actions(shop, category)
    tasks = estimate_window_tasks(actions, cutoffs, spec.windows)
    build_candidates = partial(window_counts, actions, cutoffs, spec.windows, tasks)
    return fill_defaults(
        _join_entity_features(build_candidates, shop, cutoffs, spec, tasks=tasks), spec
    )


def feature_schema(spec: FeatureSpec, *, labelled: bool) -> str:
    """Return the output schema of ``build_labelled_sets`` or ``scoring_sets`` as a DDL string."""
    column_types = {
        "cutoff": "DATE",
        **dict.fromkeys(PAIR_KEY, "BIGINT"),
        **dict.fromkeys(spec.features + ["label"] * labelled, "INT"),
        **dict.fromkeys(window_columns(spec.windows), "BIGINT"),
        **dict.fromkeys([*ratio_columns("user"), *ratio_columns("product")], "DOUBLE"),
        "bad_comment_rate": "DOUBLE",
    }
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def with_product_features(
    products: DataFrame, catalogue: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join the catalogue entry and review state to rows keyed by ``cutoff`` and ``sku_id``."""
    renamed_catalogue = catalogue.withColumnsRenamed(
        {"cate": "listed_cate", "brand": "listed_brand"}
    )
    return products.join(reviews, ["cutoff", "sku_id"], "left").join(
        renamed_catalogue, "sku_id", "left"
    )


def fill_defaults(
    joined: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls left by the joins, then select the keys, the features and the ``keep`` columns.

    A catalogue entry is used only if it matches the logged category and brand.
    """
    matches_catalogue = "cate = listed_cate AND brand = listed_brand"
    fill_exprs = {
        **{name: f"coalesce({name}, {UNKNOWN})" for name in ("age", "sex")},
        "user_lv_cd": f"coalesce(user_lv_cd, {spec.level_without_profile})",
        **{
            name: f"if({matches_catalogue}, {name}, {UNKNOWN})"
            for name in ATTRIBUTE_COLUMNS
        },
    }
    output_cols = ["cutoff", *PAIR_KEY, *spec.features, *keep]
    zero_fill_cols = [
        *ratio_columns("user"),
        *ratio_columns("product"),
        *REVIEW_COLUMNS,
    ]
    return joined.fillna(0, zero_fill_cols).selectExpr(
        *[f"{fill_exprs.get(name, name)} AS {name}" for name in output_cols]
    )


def _get_category_actions(shop: ShopTables, category: int | None) -> DataFrame:
    return (
        shop.actions
        if category is None
        else shop.actions.filter(col("cate") == category)
    )


def _labelled_counts(
    shop: ShopTables,
    cutoffs: Sequence[date],
    spec: FeatureSpec,
    category: int | None = None,
    tasks: int = 0,
) -> DataFrame:
    ordered_pairs = get_ordered_pairs(shop.actions, cutoffs, spec.horizon_days)
    counts = window_counts(
        _get_category_actions(shop, category), cutoffs, spec.windows, tasks
    )
    return with_labels(
        counts, materialize_for_join(ordered_pairs, ["cutoff", *PAIR_KEY], tasks)
    )


def _active_ratios(
    actions: DataFrame, entity: str, cutoffs: Sequence[date], spec: FeatureSpec
) -> DataFrame:
    """Compute ratios for the users or products that have a candidate at each cutoff."""
    lookback_days = max(spec.windows)
    window_start = min(cutoffs) - timedelta(lookback_days)
    totals = aggregate_history(
        actions, entity, cutoffs, spec.history_start, listed_from=window_start
    )
    return (
        with_ratios(totals, entity)
        .filter(datediff("cutoff", "last_day") <= lookback_days)
        .select("cutoff", ENTITY_KEYS[entity], *ratio_columns(entity), "source_rows")
    )


def _join_entity_features(
    build_candidates: Callable[[], DataFrame],
    shop: ShopTables,
    cutoffs: Sequence[date],
    spec: FeatureSpec,
    parts: FeatureParts | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Build the candidates and the user and product lookup tables concurrently, then join them."""
    if parts:
        profiles, reviews = parts.user_features, parts.review_states
    else:
        profiles = user_features(shop.users)
        reviews = reviews_as_of(shop.reviews, cutoffs, spec.review_calendar)

    def build_user_lookup() -> LookupTable:
        ratios = _active_ratios(shop.actions, "user", cutoffs, spec)
        features = ratios.join(profiles, "user_id", "left")
        return LookupTable(features, ["cutoff", "user_id"], weight="source_rows")

    def build_product_lookup() -> LookupTable:
        ratios = _active_ratios(shop.actions, "product", cutoffs, spec)
        features = with_product_features(ratios, shop.products, reviews)
        return LookupTable(features, ["cutoff", "sku_id"], weight="source_rows")

    df, *lookups = run_concurrently(
        shop.actions.sparkSession,
        build_candidates,
        build_user_lookup,
        build_product_lookup,
    )
    for lookup in lookups:
        df = lookup.attach(df, spread_by=PAIR_KEY, tasks=tasks).drop("source_rows")
    return df
