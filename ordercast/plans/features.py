"""Jobs that build features, labels and training sets."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from ordercast import config
from ordercast.config import BoostingConfig, FeatureSpec, generate_cutoffs
from ordercast.operators.counts import select_candidates, decayed_counts, window_counts
from ordercast.operators.feature_sets import build_labelled_sets
from ordercast.operators.labels import get_ordered_pairs, with_labels
from ordercast.operators.ratios import compute_conversion_ratios
from ordercast.operators.recency import recency_features
from ordercast.operators.sampling import (
    with_stratified_halves,
    with_train_validation_split,
)
from ordercast.schemas import window_columns
from ordercast.session import materialize, resolve_output_dir
from ordercast.sources import files
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.part_store import DerivedTableStore
from ordercast.sources.tables import read_actions, read_shop

# One feature per source, as a sanity check that every join in a stored feature set matched rows.
WATCHED_FEATURES = (
    "user_1_ratio",
    "product_2_ratio",
    "user_lv_cd",
    "a1",
    "comment_num",
)

# SQL expression summed for each stored table as a lightweight checksum for detecting changes.
CHECKSUMS = {
    "user_features": "user_lv_cd",
    "review_states": "comment_num",
    "range_counts": "action_1",
    "labels": "label",
    "feature_set": "action_1_{widest} + user_lv_cd + comment_num + label",
}


def training_feature_set(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    spec: FeatureSpec = FeatureSpec(),
    rebuild: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the 45 features and the label for each recently active user-product pair at a cutoff.

    The feature set is stored by cutoff and reused until a source changes or ``rebuild`` is set.
    """
    feature_store = FeatureStore.open(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec
    )
    return feature_store.labelled([cutoff], [cutoff] if rebuild else []).drop("cutoff")


def scoring_feature_set(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.PREDICTION_CUTOFF,
    category: int = config.TARGET_CATEGORY,
    spec: FeatureSpec = FeatureSpec(),
    rebuild: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the 45 features, without a label, for one category's candidates at the prediction cutoff.

    The feature set is stored by cutoff, separately from labelled sets, and reused in the same way.
    """
    feature_store = FeatureStore.open(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec
    )
    return feature_store.scoring([cutoff], category, [cutoff] if rebuild else []).drop(
        "cutoff"
    )


def stacked_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    last_cutoff: date = config.TRAINING_CUTOFF,
    cutoff_count: int = config.NUM_STACKED_CUTOFFS,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build the training set from the ``even`` stratified half of each cutoff's labelled features.

    Cutoffs are spaced one horizon apart so that label windows do not overlap.
    """
    cutoffs = generate_cutoffs(last_cutoff, cutoff_count, spec.horizon_days)
    return build_labelled_sets(read_shop(spark, data_dir), cutoffs, spec, half="even")


def feature_store_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.LABELLED_CUTOFFS,
    first_run: int = 5,
    rebuild: tuple[date, ...] = (),
    spec: FeatureSpec = FeatureSpec(),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the feature store and return summary statistics per cutoff.

    The earliest ``first_run`` cutoffs are committed as a separate batch so that they survive a later
    failure; a second batch builds any that are still missing. Completed cutoffs are rebuilt only if
    their source files have changed or they are listed in ``rebuild``.

    The summary has one row per cutoff that has candidates. A sudden change in a count or mean
    between consecutive cutoffs suggests missing source data.
    """
    feature_store = FeatureStore.open(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec
    )
    if first_run:
        feature_store.labelled(sorted(cutoffs)[:first_run], by_day=True)
    max_window = max(spec.windows)
    features = feature_store.labelled(cutoffs, rebuild, by_day=True)
    count_aggs = {
        "candidates": count("*"),
        "positives": F.sum("label"),
        "target_candidates": count_if(col("cate") == config.TARGET_CATEGORY),
    }
    feature_aggs = {
        f"actions_{max_window}": F.sum(
            F.expr(" + ".join(window_columns([max_window])))
        ),
        **{f"mean_{name}": avg(name) for name in WATCHED_FEATURES},
    }
    by_cutoff = features.groupBy("cutoff")
    summary = by_cutoff.agg(
        *[expr.alias(name) for name, expr in (count_aggs | feature_aggs).items()]
    )
    # Count distinct users separately; otherwise Spark keeps per-user state for every other aggregate.
    user_counts = by_cutoff.agg(count_distinct("user_id").alias("user_count"))
    return summary.join(user_counts, "cutoff").select(
        "cutoff", *count_aggs, "user_count", *feature_aggs
    )


def refresh_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    spec: FeatureSpec = FeatureSpec(),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a cutoff's feature set and its four derived tables, rebuilding only stale ones.

    The feature set is built from the user features, review states, range counts and labels. Each
    of these tables is reused as long as its own source files are unchanged.

    Returns one row per table with its ``row_count``, a ``value_sum`` checksum, and whether this run
    ``rebuilt`` it.
    """
    output_root = resolve_output_dir(spark, output_dir)
    derived_store = DerivedTableStore(spark, data_dir, output_root, spec)
    feature_store = FeatureStore(
        read_shop(spark, data_dir), f"{output_root}/features", spec
    )
    existing_files = files.list_files(
        spark, output_root if files.exists(spark, output_root) else []
    ).inputFiles()
    derived_tables = derived_store.parts(cutoff)
    tables = {
        **derived_tables._asdict(),
        "feature_set": feature_store.labelled_from(derived_tables, cutoff),
    }
    checksum_exprs = {
        name: template.format(widest=max(spec.windows))
        for name, template in CHECKSUMS.items()
    }
    summaries = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.expr(f"coalesce(sum({checksum_exprs[name]}), 0) AS value_sum"),
            lit(not set(df.inputFiles()).issubset(existing_files)).alias("rebuilt"),
        )
        for name, df in tables.items()
    ]
    return materialize(reduce(DataFrame.union, summaries))


def user_basic_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode user profiles as integer features, stored once for all cutoffs.

    Age bands map to 0 through 5, and male, female and undisclosed map to -1, 0 and 1. Incomplete
    profiles are kept, with missing or unrecognised values encoded as -1.
    """
    return DerivedTableStore(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).user_features()


def pair_action_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    end: date = config.PREDICTION_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Count actions by type per user-product pair over a date range, and store them by range.

    A product logged under multiple brands or categories has one row for each.
    """
    return DerivedTableStore(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).range_counts(start, end)


def nine_window_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.RETRAINING_CUTOFF,
    windows: tuple[int, ...] = config.WIDE_WINDOWS,
) -> DataFrame:
    """Count actions per user-product pair, with one column per action type and trailing window.

    For example, ``action_2_7`` counts cart adds in the last seven days. Use this job to try windows
    that the model does not use yet.
    """
    return window_counts(read_actions(spark, data_dir), [cutoff], windows).drop(
        "cutoff"
    )


def user_conversion_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    cutoff: date = config.RETRAINING_CUTOFF,
) -> DataFrame:
    """Compute each user's orders per view, cart add, cart removal, follow and click.

    These ratios distinguish high-converting users from those who mostly browse. Users without orders
    get 0. If a buyer has no actions of a type, the ratio is imputed with the median of buyers who do.
    """
    return compute_conversion_ratios(
        read_actions(spark, data_dir), "user", [cutoff], start
    ).drop("cutoff")


def product_conversion_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    cutoff: date = config.RETRAINING_CUTOFF,
) -> DataFrame:
    """Compute each product's orders per view, cart add, cart removal, follow and click.

    These ratios distinguish products that sell from those that are only viewed. Undefined ratios
    are imputed as in ``user_conversion_ratios``.
    """
    ratios = compute_conversion_ratios(
        read_actions(spark, data_dir), "product", [cutoff], start
    )
    return ratios.drop("cutoff")


def purchase_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.LABELLED_CUTOFFS,
    horizon_days: int = config.HORIZON_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build positive labels from the orders within each cutoff's horizon, stored by cutoff.

    All categories are included. Multiple orders for a pair are deduplicated to one row, with the
    minimum logged category and brand.
    """
    spec = FeatureSpec(horizon_days=horizon_days)
    return DerivedTableStore(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec
    ).labels(cutoffs)


def comment_snapshot_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = (*config.LABELLED_CUTOFFS, config.PREDICTION_CUTOFF),
    review_calendar: tuple[date, ...] = config.REVIEW_CALENDAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each product's review snapshot as of each cutoff, stored by cutoff.

    Snapshots taken on the cutoff date are not yet available and are excluded. A product missing from
    the last review period before the cutoff is omitted rather than given a stale snapshot.
    """
    spec = FeatureSpec(review_calendar=review_calendar)
    return DerivedTableStore(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec
    ).review_states(cutoffs)


def stratified_half_split(
    spark: SparkSession, data_dir: str, *, cutoff: date = config.TRAINING_CUTOFF
) -> DataFrame:
    """Split a cutoff's labelled candidates into two halves, stratified by label.

    ``class_position`` is the zero-based index within each label in key order. Its parity determines
    whether ``half`` is ``even`` or ``odd``.
    """
    actions = read_actions(spark, data_dir)
    labelled = with_labels(
        select_candidates(actions, [cutoff]), get_ordered_pairs(actions, [cutoff])
    )
    return with_stratified_halves(labelled).drop("cutoff")


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    last_cutoff: date = config.TRAINING_CUTOFF,
    cutoff_count: int = config.NUM_STACKED_CUTOFFS,
    validation_share: float = BoostingConfig.validation_share,
    seed: int = BoostingConfig.seed,
) -> DataFrame:
    """Randomly split labelled candidates from several cutoffs into training and validation sets.

    The split is row-level, so a pair may appear in both sets at different cutoffs. The ``side``
    assignment is deterministic for a given seed.
    """
    actions = read_actions(spark, data_dir)
    cutoffs = generate_cutoffs(last_cutoff, cutoff_count)
    labelled = with_labels(
        select_candidates(actions, cutoffs), get_ordered_pairs(actions, cutoffs)
    )
    return with_train_validation_split(labelled, validation_share, seed)


def time_decay_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    cutoff: date = config.PREDICTION_CUTOFF,
    half_life_days: float = config.HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute action counts with exponential time decay, giving recent actions more weight.

    For example, ``decayed_2`` is the weighted sum of a candidate's cart adds. The weight is 1 on
    the day before the cutoff and halves for every ``half_life_days`` before that.
    """
    actions = read_actions(spark, data_dir)
    return decayed_counts(actions, [cutoff], half_life_days, start).drop("cutoff")


def pair_recency_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.PREDICTION_CUTOFF,
    days: int = max(config.WINDOWS),
) -> DataFrame:
    """Compute recency and within-category ranking features for each user-product pair.

    Recency is in seconds before the cutoff. ``category_share`` and ``category_rank`` are computed
    per user and category. Candidates are ranked by highest action count, then most recent action.
    """
    return recency_features(read_actions(spark, data_dir), [cutoff], days).drop(
        "cutoff"
    )
