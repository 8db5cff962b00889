"""Test skew-resistant operators against naive reference implementations."""

import random
import re
import statistics
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import count, desc, lit

from ordercast.operators.baskets import (
    LARGE_BASKET_THRESHOLD,
    extend_itemsets,
    mine_association_rules,
)
from ordercast.operators.crawlers import split_off_crawlers
from ordercast.operators.graph import find_connected_components
from ordercast.operators.joins import LookupTable, materialize_for_join
from ordercast.operators.medians import compute_exact_medians
from ordercast.operators.ordering import with_row_number, with_running_total
from ordercast.plans.behaviour import association_rules
from ordercast.plans.behaviour_sql import ASSOCIATION_RULES
from ordercast.session import materialize, session_settings
from tests.datasets import make_action, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    largest_partition_share,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (group, value, id) rows, with about half of them in one group."""
    rng = random.Random(0)
    return [
        (rng.choice([0, rng.randrange(300)]), rng.randrange(5), n) for n in range(4000)
    ]


def sort_and_group(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_row_numbers_continue_across_partitions(spark, as_if_large, skewed_rows):
    df = make_df(spark, "g INT, v INT, id INT", skewed_rows)
    numbered_df = with_row_number(
        df, "at", ["g"], [desc("v"), "id"], start=0, group_sums=["v"]
    )
    expected = []
    for group_rows in sort_and_group(skewed_rows):
        total = sum(value for _, value, _ in group_rows)
        expected += [
            (*row, row_number, total) for row_number, row in enumerate(group_rows)
        ]
    assert_rows_equal(numbered_df, expected)
    assert largest_partition_share(numbered_df) < 0.25


def test_running_totals_continue_across_partitions(spark, as_if_large, skewed_rows):
    df = make_df(spark, "g INT, v INT, id INT", skewed_rows)
    expected = [
        (*row, total)
        for group_rows in sort_and_group(skewed_rows)
        for row, total in zip(
            group_rows, accumulate(value for _, value, _ in group_rows)
        )
    ]
    assert_rows_equal(
        with_running_total(df, "so_far", "v", ["g"], [desc("v"), "id"]), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, skewed_rows, how):
    facts_df = make_df(spark, "g INT, v INT, id INT", skewed_rows)
    weights_df = make_df(
        spark, "g INT, weight INT", [(0, 2000), (1, None), (2, 0), (3, 7), (999, 50)]
    )
    joined_df = LookupTable(weights_df, ["g"], weight="weight").attach(
        facts_df, spread_by=["id"], how=how
    )
    assert_rows_equal(joined_df, facts_df.join(weights_df, "g", how))


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, skewed_rows):
    facts_df = make_df(spark, "g INT, v INT, id INT", skewed_rows)
    lookup = LookupTable(
        facts_df.groupBy("g").agg(count("*").alias("n")), ["g"], weight="n"
    )
    assert largest_partition_share(facts_df.join(lookup.rows, "g")) > 0.5
    assert (
        largest_partition_share(lookup.attach(facts_df, spread_by=["id"], how="inner"))
        < 0.25
    )


@pytest.mark.parametrize(
    ("rows", "strategy"),
    [(100, "BroadcastHashJoin"), (1000, "ShuffledHashJoin"), (10_000, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_table_size(spark, rows, strategy):
    facts_df = spark.range(10**9)
    lookup_df = spark.range(rows).withColumn("weight", lit(1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        enriched_df = LookupTable(lookup_df, ["id"], weight="weight").attach(
            facts_df, spread_by=["id"]
        )
        for joined_df in (
            facts_df.join(materialize_for_join(lookup_df), "id"),
            enriched_df,
        ):
            assert re.search(r"\w+Join", get_physical_plan(joined_df))[0] == strategy


def test_medians_are_exact_across_group_sizes(spark, as_if_large):
    rng = random.Random(0)
    sizes = [1, 2, 3, 4, 10, 499, 500, 1000, 1001, 2002, 60_000, 60_001]
    samples = {size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes}
    rows = [
        (size, value, None)
        for size, sample in samples.items()
        for value in [*sample, None]
    ]
    values_df = make_df(
        spark, "size INT, value DOUBLE, absent DOUBLE", rows
    ).repartition(8)
    assert_rows_equal(
        compute_exact_medians(values_df, "size", ["value", "absent"]),
        [(size, statistics.median(sample), None) for size, sample in samples.items()],
    )


def test_finds_connected_components_of_long_chains_stars_and_cliques(spark):
    node_ids = random.Random(0).sample(range(-500, 5000), 700)
    chain = node_ids[:400]
    star = node_ids[400:690]
    clique = node_ids[690:]
    ascending_chain = list(range(10_000, 10_100))
    edges = [*pairwise(chain), *pairwise(ascending_chain), *combinations(clique, 2)]
    edges += [(star[0], leaf) for leaf in star]
    expected = [
        (node, min(component))
        for component in (chain, ascending_chain, star, clique)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "a BIGINT, b BIGINT", edges * 2)),
        expected,
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(3)
    for _ in range(4):
        df = materialize(df.join(df, "id").join(df, "id"))
        assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert_rows_equal(df, [(0,), (1,), (2,)])


def make_basket_actions(baskets):
    return [
        make_action(user, product, "2016-03-01", 2)
        for user, products in enumerate(baskets)
        for product in products
    ]


def test_finds_rules_supported_only_by_large_baskets(spark, tmp_path):
    rng = random.Random(0)
    large_baskets = [
        rng.sample(range(60), LARGE_BASKET_THRESHOLD + 5 + extra) for extra in range(5)
    ]
    small_baskets = [rng.sample(range(70), 3) for _ in range(100)]
    data_dir = write_tables(
        tmp_path, user_actions=make_basket_actions(large_baskets + small_baskets)
    )
    assert_matches_sql(association_rules(spark, data_dir), data_dir, ASSOCIATION_RULES)


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    basket_df = make_df(
        spark, "user_id BIGINT, a BIGINT", [(1, item) for item in range(300)]
    )
    pairs_df = extend_itemsets(basket_df, ["user_id"], "a", "b")
    assert_rows_equal(pairs_df, [(1, *pair) for pair in combinations(range(300), 2)])
    assert largest_partition_share(pairs_df) < 0.25


def test_crawler_filtering_uses_salted_join(spark, as_if_large):
    actions = [make_action(max(n - 600, 0), n, "2016-03-01", 1) for n in range(1000)]
    clean_df = split_off_crawlers(
        make_df(spark, "user_actions", actions), min_views=100
    ).clean_log
    assert_rows_equal(clean_df, actions[601:])
    assert re.search(
        r"hashpartitioning\(user_id#\d+L, _salt", get_physical_plan(clean_df)
    )


def test_rule_mining_avoids_pair_explosion_for_two_full_catalogue_baskets(spark):
    """Enumerating all item pairs in these two baskets would produce 3.6 billion rows."""
    all_products = range(60_000)
    baskets = [
        all_products,
        all_products,
        *([product] for product in all_products),
        [1, 2],
    ]
    rules_df = mine_association_rules(
        make_df(spark, "user_actions", make_basket_actions(baskets)), 3, 5
    )
    assert_rows_equal(rules_df.drop("lift"), [("1", 2, 3, 0.75), ("2", 1, 3, 0.75)])
