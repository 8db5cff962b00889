"""Shared vector search utilities: validation, query/shard tiling and the final top-k merge.

The query set can grow with the table, so it is not broadcast. Each (query block, shard) pair runs
in one task, whose memory use depends only on the block and shard sizes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ordercast.llm.words import enumerate_lists
from ordercast.shipping import distribute_package

QUERY_BLOCK_ROWS = 8192


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` where both are non-null and all components are finite.

    Rows are deduplicated by id, keeping the lexicographically smallest valid vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        df.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def estimate_num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count (at least 1) that gives about ``rows_per_partition`` rows each."""
    return max(1, -(-df.count() // rows_per_partition))


def hash_partition_id(key: str, num_partitions: int) -> Column:
    """Hash the ``key`` column to a uniformly distributed, zero-based partition id."""
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def group_by_partition(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Repartition and group by a partition id column.

    Spark would otherwise coalesce partitions by data size, which understates their compute cost.
    """
    return df.repartitionById(num_partitions, partition_col).groupBy(partition_col)


def as_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(sizes.max(initial=1) for sizes in lengths)
    matrices = []
    for column, sizes in zip(columns, lengths):
        values = pc.list_flatten(column).to_numpy()
        matrix = np.zeros(
            (len(sizes), width), np.int64 if values.dtype.kind == "i" else np.float64
        )
        matrix[np.arange(width) < sizes[:, None]] = values
        matrices.append(matrix)
    return matrices


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` results per query by descending score, breaking ties by lowest id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_idx = order[enumerate_lists(np.unique(query_ids, return_counts=True)[1])[1] < k]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]


def search_in_tiles(
    queries: DataFrame,
    num_blocks: int,
    sharded_df: DataFrame,
    num_shards: int,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    *,
    k: int,
    score_type: str,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` results.

    ``search_fn`` takes a query block (``query_id``, ``query``) and the rows of one ``shard``, and
    returns the query ids, vector ids and scores of at most ``k`` results per query.
    """
    distribute_package(queries.sparkSession)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            search_fn(block, shard)
            if block.num_rows and shard.num_rows
            else ([], [], [])
        )
        score_dtype = pa.int64() if score_type == "long" else pa.float64()
        return pa.table(
            list(hits),
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": score_dtype}),
        )

    def explode_tile_ids(start: Column, num_tiles: int, step: int) -> Column:
        return explode(sequence(start, start + (num_tiles - 1) * step, lit(step)))

    left = queries.select(
        explode_tile_ids(
            hash_partition_id("vec_id", num_blocks), num_shards, num_blocks
        ).alias("query_tile"),
        col("vec_id").alias("query_id"),
        col("embedding").alias("query"),
    )
    right = sharded_df.withColumn(
        "tile", explode_tile_ids(col("shard") * num_blocks, num_blocks, 1)
    )
    num_tiles = num_shards * num_blocks
    tiles = group_by_partition(left, "query_tile", num_tiles).cogroup(
        group_by_partition(right, "tile", num_tiles)
    )
    hits = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``results``, or 1 if none exist."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(*keys).join(
        results.select(*keys, lit(1).alias("hit")), keys, "left"
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0
