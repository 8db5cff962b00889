"""Association rule mining over the products that each user added to the cart or ordered.

Frequent itemsets are built level by level from frequent subsets, as in Apriori. Each product is
represented as an ``item``, a struct of its support and id, so itemsets are sorted by ascending
support and a best seller is never the prefix for less frequent items.

Large baskets are not exploded into pairs. A pair with support ``s`` must occur in a basket outside
the ``s - 1`` largest of either product. Each product's ``s - 1`` largest baskets are therefore
deferred: candidate pairs are generated from the rest, and deferred baskets are only probed for
those candidates. No frequent pair is lost and all counts are exact. When a large basket does have
to be exploded, it is split into blocks, and the block pairs are distributed across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ordercast.functions.measures import is_action_type
from ordercast.operators.joins import LookupTable, get_shuffle_partitions
from ordercast.schemas import CART_ADD, ORDER, PAIR_KEY
from ordercast.session import materialize

# Below this size, generating all of a basket's pairs is cheaper than probing it.
LARGE_BASKET_THRESHOLD = 40

BLOCK_ITEMS = 32


def mine_association_rules(
    actions: DataFrame, min_support: int, inverse_min_confidence: int
) -> DataFrame:
    """Mine rules from one or two products to another, with support, confidence and lift.

    A rule must occur in at least ``min_support`` baskets and have a confidence of at least
    ``1 / inverse_min_confidence``.
    """
    baskets = materialize(
        actions.filter(is_action_type(CART_ADD, ORDER)).select(*PAIR_KEY).distinct()
    )
    basket_count = baskets.select("user_id").distinct().count()

    basket_pairs = materialize(
        _generate_candidate_pairs(
            _filter_frequent_items(baskets, min_support), min_support
        )
    )
    pairs = _build_support_table(basket_pairs, ["a", "b"], min_support)
    frequent_basket_pairs = pairs.attach(
        basket_pairs, spread_by=["user_id"], how="left_semi"
    )
    basket_triples = extend_itemsets(
        materialize(frequent_basket_pairs), ["user_id", "a"], "b", "c"
    )
    triples = _find_frequent_itemsets(basket_triples, ["a", "b", "c"], min_support)

    support = col("rule_support")
    confidence = support / col("antecedent_support")
    return (
        _generate_rules(pairs, triples)
        .filter(support * inverse_min_confidence >= col("antecedent_support"))
        .select(
            concat_ws(",", sort_array("antecedent").cast("array<string>")).alias(
                "antecedent"
            ),
            col("consequent.sku_id").alias("consequent_sku_id"),
            support.alias("support_users"),
            confidence.alias("confidence"),
            (confidence * basket_count / col("consequent.support")).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    df: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    support_counts = df.groupBy(*item_cols).agg(count("*").alias("support"))
    return support_counts.filter(col("support") >= min_support)


def _build_support_table(
    df: DataFrame, item_cols: list[str], min_support: int
) -> LookupTable:
    return LookupTable(
        _find_frequent_itemsets(df, item_cols, min_support), item_cols, weight="support"
    )


def _filter_frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``user_id`` and item ``a`` for the products that meet ``min_support``."""
    products = _build_support_table(baskets, ["sku_id"], min_support)
    frequent_items = products.attach(baskets, spread_by=["user_id"], how="inner")
    return materialize(
        frequent_items.select("user_id", struct("support", "sku_id").alias("a"))
    )


def extend_itemsets(
    df: DataFrame, prefix: list[str], last_col: str, new_col: str
) -> DataFrame:
    """Extend itemsets by one item by self-joining those that share a basket and prefix."""
    sizes = df.groupBy(*prefix).count().filter(col("count") > BLOCK_ITEMS)
    num_blocks = coalesce(ceil(col("count") / BLOCK_ITEMS), lit(1))
    tiled = (
        LookupTable(sizes, prefix, weight="count")
        .attach(df, spread_by=[last_col])
        .select(
            *prefix,
            last_col,
            pmod(xxhash64(last_col), num_blocks).alias("own_block"),
            explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
        )
    )
    swapped = tiled.toDF(*prefix, new_col, "other_block", "own_block")
    # An explicit partition count prevents coalescing, as the join's output far exceeds its input.
    join_keys = [*prefix, "own_block", "other_block"]
    num_partitions = get_shuffle_partitions(df)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (tiled, swapped)
    )
    joined = left.join(right.hint("merge"), join_keys)
    return joined.filter(col(last_col) < col(new_col)).select(
        *prefix, last_col, new_col
    )


def _generate_candidate_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return ``user_id``, ``a`` and ``b`` for each occurrence of a potentially frequent pair."""
    sizes = (
        items.groupBy("user_id").count().filter(col("count") >= LARGE_BASKET_THRESHOLD)
    )
    large_baskets = LookupTable(sizes, ["user_id"], weight="count")
    size_window = Window.partitionBy("a").orderBy(desc("count"), "user_id")
    deferred = materialize(
        large_baskets.attach(items, spread_by=["a"], how="inner")
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_support)
        .select("user_id", "a")
    )
    if deferred.isEmpty():
        return extend_itemsets(items, ["user_id"], "a", "b")
    remaining = materialize(items.join(deferred, ["user_id", "a"], "left_anti"))
    candidates = materialize(extend_itemsets(remaining, ["user_id"], "a", "b"))
    # Each product has fewer than min_support deferred baskets, so the collected list stays small.
    deferred_by_item = deferred.groupBy(col("a").alias("item"), "a.support").agg(
        collect_list("user_id").alias("holders")
    )
    pairs = candidates.select("a", "b").distinct()
    directed_pairs = pairs.selectExpr("*", "stack(2, a, b, b, a) AS (item, partner)")
    deferred_matches = (
        LookupTable(deferred_by_item, ["item"], weight="support")
        .attach(directed_pairs, spread_by=["partner"], how="inner")
        .withColumn("user_id", explode("holders"))
        .join(
            items.withColumnRenamed("a", "partner"), ["user_id", "partner"], "left_semi"
        )
    )
    return candidates.unionByName(
        deferred_matches.select("user_id", "a", "b").distinct()
    )


def _generate_rules(pairs: LookupTable, triples: DataFrame) -> DataFrame:
    """Generate one rule per item of each frequent itemset, with that item as the consequent."""
    support_expr = "support AS rule_support"
    pair_rules_expr = "stack(2, a, b, b, a) AS (a, consequent)"
    triple_rules_expr = "stack(3, a, b, c, a, c, b, b, c, a) AS (a, b, consequent)"
    pair_rules = pairs.rows.selectExpr(support_expr, pair_rules_expr).withColumns(
        {"antecedent": array("a.sku_id"), "antecedent_support": col("a.support")}
    )
    stacked_triples = triples.selectExpr(support_expr, triple_rules_expr)
    triple_rules = pairs.attach(stacked_triples, spread_by=["consequent"]).withColumns(
        {
            "antecedent": array("a.sku_id", "b.sku_id"),
            "antecedent_support": col("support"),
        }
    )
    columns = ["antecedent", "antecedent_support", "consequent", "rule_support"]
    return pair_rules.select(*columns).union(triple_rules.select(*columns))
