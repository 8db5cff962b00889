"""Jobs for feature analysis and auxiliary models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordercast import config
from ordercast.config import FeatureSpec
from ordercast.models.baselines import fit_tree_rules, with_logistic_probability
from ordercast.models.clusters import cluster_products, cluster_users
from ordercast.models.components import principal_components
from ordercast.models.discovery import recommend_unseen
from ordercast.models.fitting import build_model_report, with_log_counts
from ordercast.operators.counts import window_counts
from ordercast.operators.feature_analysis import (
    count_drift,
    label_correlations,
    min_max_scaled,
)
from ordercast.operators.feature_sets import build_labelled_sets, scoring_sets
from ordercast.operators.labels import get_ordered_pairs, with_labels
from ordercast.operators.periods import filter_date_range
from ordercast.schemas import CANDIDATE_KEY, window_columns
from ordercast.session import materialize, resolve_output_dir
from ordercast.sources.parquet import write_cutoffs
from ordercast.sources.tables import read_actions, read_shop, read_table

WINDOW_COUNTS = window_columns(config.WINDOWS)


def _build_labelled_counts(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    actions = read_actions(spark, data_dir)
    return with_labels(
        window_counts(actions, [cutoff]), get_ordered_pairs(actions, [cutoff])
    )


def scaled_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = config.TRAINING_CUTOFF,
    cutoff: date = config.PREDICTION_CUTOFF,
    category: int = config.TARGET_CATEGORY,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Min-max scale the category's features at the prediction cutoff using the training ranges.

    ``features`` is an array in the model's input order. Each feature's training range maps to
    [0, 1]. Values are not clipped, so any value outside that interval was not seen in training.
    """
    features_df = scoring_sets(read_shop(spark, data_dir), [train_cutoff, cutoff], spec)
    scaled_col = min_max_scaled(
        features_df.filter(col("cutoff") == train_cutoff), spec.features
    )
    scoring_df = features_df.filter(
        (col("cutoff") == cutoff) & (col("cate") == category)
    )
    return scoring_df.select(*CANDIDATE_KEY, scaled_col.alias("features"))


def feature_label_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Compute each feature's summary statistics and its correlation with the purchase label.

    Imputed defaults and -1 sentinels are treated as ordinary values, as they are by the model. The
    correlation is null for constant features.
    """
    labelled_df = build_labelled_sets(read_shop(spark, data_dir), [cutoff], spec)
    return label_correlations(labelled_df, spec.features)


def window_count_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = config.TRAINING_CUTOFF,
    cutoff: date = config.PREDICTION_CUTOFF,
    category: int = config.TARGET_CATEGORY,
) -> DataFrame:
    """Measure drift in the window counts between the training and prediction cutoffs.

    ``stability_index`` is the population stability index over the bins 0, 1, 2, 3-5 and 6+. It
    is 0 for identical distributions; a large value indicates that the model needs retraining.
    """
    category_actions = read_actions(spark, data_dir).filter(col("cate") == category)
    counts = window_counts(category_actions, [train_cutoff, cutoff])
    return count_drift(counts, WINDOW_COUNTS, train_cutoff, cutoff)


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit a logistic regression on the window counts as a baseline for the boosted trees.

    Returns every candidate of the cutoff with its label and its fitted ``probability``.
    """
    labelled_df = _build_labelled_counts(spark, data_dir, cutoff)
    predictions = with_logistic_probability(labelled_df, WINDOW_COUNTS, penalty)
    return predictions.select(*CANDIDATE_KEY, "label", "probability")


def decision_tree_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    depth: int = 4,
    min_leaf_rows: int = 10,
) -> DataFrame:
    """Fit a decision tree on the window counts and extract readable rules that predict orders.

    Returns one row per leaf. Every candidate matches the ``conditions`` of exactly one leaf, and
    ``order_rate`` is the fraction of that leaf's candidates with an order.
    """
    labelled_df = _build_labelled_counts(spark, data_dir, cutoff)
    return fit_tree_rules(labelled_df, WINDOW_COUNTS, depth, min_leaf_rows)


def window_count_components(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    component_count: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Run PCA on the log-transformed window counts and return each component's feature loadings.

    Each candidate's component scores are written to ``components``, partitioned by cutoff.
    """
    counts = materialize(window_counts(read_actions(spark, data_dir), [cutoff]))
    df, input_cols = with_log_counts(counts, WINDOW_COUNTS)
    components = dict(
        enumerate(principal_components(df, input_cols, component_count), start=1)
    )
    score_cols = {
        f"component_{component_id}": (
            components[component_id].value() if components else lit(0.0)
        )
        for component_id in range(1, component_count + 1)
    }
    projected_df = df.withColumns(score_cols).select(
        "cutoff", *CANDIDATE_KEY, *score_cols
    )
    write_cutoffs(
        projected_df, f"{resolve_output_dir(spark, output_dir)}/components", [cutoff]
    )
    return build_model_report(
        spark,
        [
            (
                component_id,
                feature,
                loading,
                component.eigenvalue,
                component.variance_share,
            )
            for component_id, component in components.items()
            for feature, loading in zip(WINDOW_COUNTS, component.loadings.values())
        ],
        "component INT, feature STRING, loading DOUBLE, eigenvalue DOUBLE, variance_share DOUBLE",
    )


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    end: date = config.PREDICTION_CUTOFF,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster users into shopper segments by their action counts.

    Returns each user with the six action counts, a ``cluster_id`` and the ``distance`` to the
    centroid. Counts are log-transformed so that a crawler does not form a cluster of its own.
    """
    return cluster_users(read_actions(spark, data_dir), start, end, clusters, seed)


def product_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    end: date = config.PREDICTION_CUTOFF,
    clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster catalogue products by attributes, demand and reviews.

    Returns each product with its demand, its review count, a ``cluster_id`` and the ``distance``
    to the centroid. Products with no actions are included.
    """
    products = read_table(spark, data_dir, "products")
    snapshots = read_table(spark, data_dir, "comment_snapshots")
    actions = read_actions(spark, data_dir)
    return cluster_products(products, actions, snapshots, start, end, clusters, seed)


def unseen_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    cutoff: date = config.BACKTEST_CUTOFFS[0],
    per_user: int = 10,
) -> DataFrame:
    """Recommend catalogue products that a user has not interacted with but similar users have.

    The recommendations cover orders that the candidate window misses.

    Returns ``per_user`` rows for each user with a history, ranked by ``affinity``, or fewer if
    there are not enough unseen products.
    """
    history = filter_date_range(read_actions(spark, data_dir), start, cutoff)
    return recommend_unseen(history, read_table(spark, data_dir, "products"), per_user)
