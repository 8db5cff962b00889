"""Recommend products that a user has not interacted with yet.

Products are grouped into communities (``taste``) based on consecutive first interactions. The
model is a one-step random walk: from any product in a user's history it moves to a product in the
same community, in proportion to popularity. With a weight equal to a few extra history items, it
instead teleports to any product, also by popularity. ``affinity`` is the probability of reaching a
product. The model has one row per product and uses every user-product pair and transition.

This defines a score for every user and product, but the exact top-k is found without scoring them
all: within a community, and across the communities absent from a user's history, the more popular
product always ranks higher. Cost scales with the history size, not with users times products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from ordercast.operators.joins import LookupTable
from ordercast.operators.ordering import with_row_number
from ordercast.schemas import PAIR_KEY
from ordercast.session import materialize

# Weight of the popularity prior, as a pseudo-count of products in the user's history.
POPULARITY_WEIGHT = 2.0

LABEL_PROPAGATION_ITERATIONS = 4


def recommend_unseen(history: DataFrame, catalogue: DataFrame, top_k: int) -> DataFrame:
    """Return each user's ``top_k`` products among those only other users have interacted with.

    Actions on products outside the ``catalogue`` are ignored.
    """
    interactions = rank_by_first_interaction(history, catalogue)
    products = LookupTable(
        _rank_by_popularity(detect_product_communities(interactions)),
        ["sku_id"],
        weight="users",
    )
    with_community = products.attach(interactions, spread_by=["user_id"]).selectExpr(
        *PAIR_KEY, "history_size", "taste", "1 AS held"
    )
    by_community = with_row_number(
        with_community,
        "position",
        ["user_id", "taste"],
        ["sku_id"],
        group_sums=["held"],
    )
    raw_score = col("pull") + POPULARITY_WEIGHT * col("popularity")
    scored = (
        _select_top_candidates(
            by_community, products.rows, ["taste", "taste_rank"], top_k
        )
        .unionByName(
            _select_top_candidates(interactions, products.rows, ["rank"], top_k),
            allowMissingColumns=True,
        )
        .unionByName(
            interactions.selectExpr(*PAIR_KEY, "true AS seen"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("coalesce(max(group_held * taste_share), 0) AS pull"),
            *[
                F.max(name).alias(name)
                for name in ("history_size", "popularity", "seen")
            ],
        )
        .filter("seen IS NULL")
        .select(
            *PAIR_KEY,
            (raw_score / (col("history_size") + POPULARITY_WEIGHT)).alias("affinity"),
        )
    )
    # Spark limits each group to its top rows before the shuffle, so heavy users do not cause skew.
    rank_window = Window.partitionBy("user_id").orderBy(desc("affinity"), "sku_id")
    ranked = scored.withColumn("user_rank", row_number().over(rank_window))
    return ranked.filter(col("user_rank") <= top_k)


def rank_by_first_interaction(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each user's distinct products with first-interaction ``position`` and history size."""
    pairs = materialize(
        history.groupBy(*PAIR_KEY).agg(F.min("action_time").alias("first_touch"))
    )
    product_counts = (
        pairs.groupBy("sku_id").count().join(catalogue, "sku_id", "left_semi")
    )
    pairs = LookupTable(product_counts, ["sku_id"], weight="count").attach(
        pairs.withColumn("size", lit(1)), spread_by=["user_id"], how="left_semi"
    )
    order_by = ["first_touch", "sku_id"]
    ranked = with_row_number(
        pairs, "position", ["user_id"], order_by, group_sums=["size"]
    )
    return ranked.select(*PAIR_KEY, "position", col("group_size").alias("history_size"))


def detect_product_communities(interactions: DataFrame) -> DataFrame:
    """Return each product's user count and community (``taste``) using label propagation.

    A product joins the community with the highest modularity gain (shared transitions minus those
    expected by chance), so a best seller does not collapse the graph into one community.
    """
    successors = interactions.selectExpr(
        "user_id", "position - 1 AS position", "sku_id AS next_id"
    )
    transitions = (
        interactions.join(successors, ["user_id", "position"])
        .selectExpr("stack(2, sku_id, next_id, next_id, sku_id) AS (sku_id, neighbour)")
        .groupBy("sku_id", "neighbour")
        .agg(count("*").alias("steps"))
    )
    transitions = materialize(transitions)
    degrees = transitions.groupBy("sku_id").agg(F.sum("steps").alias("degree"))
    degrees = LookupTable(degrees, ["sku_id"], weight="degree")
    total_degree = degrees.rows.agg(F.sum("degree")).first()[0] or 1
    edges = degrees.attach(transitions, spread_by=["neighbour"]).selectExpr(
        "sku_id AS chooser", "degree AS own_steps", "neighbour AS sku_id", "steps"
    )
    labels = degrees.rows.withColumn("taste", col("sku_id"))
    for i in range(LABEL_PROPAGATION_ITERATIONS):
        labels = materialize(
            _propagate_labels(labels, edges, total_degree, downwards=i % 2 == 0)
        )
    user_counts = interactions.groupBy("sku_id").agg(count("*").alias("users"))
    labelled = user_counts.join(labels, "sku_id", "left")
    return labelled.select(
        "sku_id", "users", coalesce("taste", "sku_id").alias("taste")
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, total_degree: int, downwards: bool
) -> DataFrame:
    """Run one synchronous label propagation iteration.

    Labels only decrease (if ``downwards``) or only increase, so two products cannot swap labels.
    """
    volumes = labels.groupBy("taste").agg(
        F.sum("degree").alias("mass"), count("*").alias("size")
    )
    members = LookupTable(volumes, ["taste"], weight="size").attach(
        labels, spread_by=["sku_id"]
    )
    members = LookupTable(members, ["sku_id"], weight="degree")
    neighbour_labels = members.attach(edges, spread_by=["chooser"]).selectExpr(
        "chooser", "own_steps", "taste", "steps", "mass", "false AS is_own"
    )
    own_labels = members.rows.selectExpr(
        "sku_id", "degree", "taste", "0", "mass - degree", "true"
    )
    gain = F.sum("steps") - col("own_steps") * (F.min("mass") / total_degree)
    candidates = neighbour_labels.union(own_labels).groupBy(
        "chooser", "own_steps", "taste"
    )
    best_label = max_by("taste", struct("gain", "is_own", bitwise_not("taste")))
    current_label = F.max(when(col("is_own"), col("taste")))
    return (
        candidates.agg(gain.alias("gain"), F.max("is_own").alias("is_own"))
        .groupBy(col("chooser").alias("sku_id"), col("own_steps").alias("degree"))
        .agg(
            (least if downwards else greatest)(best_label, current_label).alias("taste")
        )
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Add each product's interaction share and rank, both overall and within its community."""
    order_by = [desc("users"), "sku_id"]
    share = col("users") / col("group_users")
    ranked = with_row_number(
        materialize(products), "rank", [], order_by, group_sums=["users"]
    )
    ranked = ranked.withColumn("popularity", share).drop("group_users")
    ranked = with_row_number(
        ranked, "taste_rank", ["taste"], order_by, group_sums=["users"]
    )
    return ranked.withColumn("taste_share", share).drop("group_users")


def _select_top_candidates(
    interactions: DataFrame, products: DataFrame, join_keys: list[str], top_k: int
) -> DataFrame:
    """Select enough top products, ranked by the last join key, to include ``top_k`` unseen ones.

    Each interaction row generates one extra rank, so a long history is not exploded in one task.
    Popular products are hot join keys, so their rows are spread over the most tasks.
    """
    last_rank = col("position") + top_k
    ranks = sequence(when(col("position") == 1, 1).otherwise(last_rank), last_rank)
    user_ranks = interactions.withColumn(join_keys[-1], explode(ranks)).drop(
        "sku_id", "position"
    )
    key_counts = user_ranks.groupBy(*join_keys).agg(count("*").alias("demand"))
    rank_lookup = LookupTable(
        products.join(key_counts, join_keys), join_keys, weight="demand"
    )
    return rank_lookup.attach(user_ranks, spread_by=["user_id"], how="inner")
