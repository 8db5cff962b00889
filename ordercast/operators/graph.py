"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and no step
increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from ordercast.operators.joins import LookupTable
from ordercast.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the lowest id in its component.

    ``edges`` has two id columns, in any order.
    """
    id_cols = edges.columns
    edges = _deduplicate_edges(
        edges.select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.selectExpr("high AS node", "low AS root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").distinct())


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``: the minimum id among each edge's ``endpoint`` node and its neighbours."""
    min_neighbours = (
        edges.select(
            explode(array("high", "low")).alias("node"), col("low").alias("lowest")
        )
        .groupBy(col("node").alias(endpoint))
        .agg(F.min("lowest").alias("lowest"), count("*").alias("edges"))
    )
    return LookupTable(min_neighbours, [endpoint], weight="edges").attach(
        edges, spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest id among the node and its neighbours."""
    return _with_lowest_neighbour(edges, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    with_lowest = _with_lowest_neighbour(edges, "high")
    return _deduplicate_edges(
        with_lowest.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    not_converged = bool_or("has_lower") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
