"""User and product segmentation with k-means."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from ordercast.models.fitting import build_assembler, with_log_counts
from ordercast.operators.ratios import aggregate_history
from ordercast.operators.reviews import reviews_as_of
from ordercast.schemas import COUNT_COLUMNS, ORDER, VIEW
from ordercast.session import materialize

# The known codes of each catalogue attribute.
ATTRIBUTE_CODES = {"a1": (1, 2, 3), "a2": (1, 2), "a3": (1, 2)}

MAX_ITER = 100
CONVERGENCE_TOLERANCE = 0.005


def cluster_users(
    actions: DataFrame, start: date, end: date, k: int, seed: int
) -> DataFrame:
    """Cluster the users active in a date range by their six log-transformed action counts."""
    totals = aggregate_history(actions, "user", [end], start).select(
        "user_id", *COUNT_COLUMNS
    )
    return with_clusters(*with_log_counts(totals, COUNT_COLUMNS), k, seed)


def cluster_products(
    products: DataFrame,
    actions: DataFrame,
    snapshots: DataFrame,
    start: date,
    end: date,
    k: int,
    seed: int,
) -> DataFrame:
    """Cluster products by attributes, demand in a date range and review count as of ``end``."""
    demand = aggregate_history(actions, "product", [end], start).selectExpr(
        "sku_id", f"action_{VIEW} AS view_rows", f"action_{ORDER} AS order_rows"
    )
    reviews = reviews_as_of(snapshots, [end]).select("sku_id", "comment_num")
    one_hot_cols = {
        f"{name}_is_{code}": (col(name) == code).cast("double")
        for name, codes in ATTRIBUTE_CODES.items()
        for code in codes
    }
    enriched = (
        products.join(demand, "sku_id", "left")
        .join(reviews, "sku_id", "left")
        .withColumns(one_hot_cols)
        .select("sku_id", "view_rows", "order_rows", "comment_num", *one_hot_cols)
        .fillna(0)
        .withColumn("review_level", col("comment_num").cast("double"))
    )
    features, log_demand_cols = with_log_counts(enriched, ["view_rows", "order_rows"])
    return with_clusters(
        features, [*log_demand_cols, "review_level", *one_hot_cols], k, seed
    )


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Replace ``feature_cols`` with ``cluster_id`` and the ``distance`` to the cluster centroid.

    Duplicate points are common, so k-means is fitted on distinct points weighted by frequency.
    """
    df = materialize(df)
    weighted_points = df.groupBy(*feature_cols).agg(count("*").alias("weight"))
    weighted_points = materialize(weighted_points.sortWithinPartitions(*feature_cols))
    if len(weighted_points.take(2)) < 2:
        return df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)}).drop(
            *feature_cols
        )
    assembler = build_assembler(feature_cols)
    kmeans = KMeans(
        k=k,
        maxIter=MAX_ITER,
        tol=CONVERGENCE_TOLERANCE,
        seed=seed,
        weightCol="weight",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(assembler.transform(weighted_points))
    assigned = model.transform(assembler.transform(df))
    centroids = assigned.groupBy("cluster_id").agg(
        *[expr(f"avg({c}) AS mean_{c}") for c in feature_cols]
    )
    squared_distance = " + ".join(f"pow({c} - mean_{c}, 2)" for c in feature_cols)
    return (
        assigned.join(broadcast(centroids), "cluster_id")
        .selectExpr(*df.columns, "cluster_id", f"sqrt({squared_distance}) AS distance")
        .drop(*feature_cols)
    )
