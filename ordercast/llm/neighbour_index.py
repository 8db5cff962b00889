"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause skew.
Search results are merged across shards. The index is an ordinary table with one row per vector,
which can be saved and searched repeatedly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from ordercast.llm import vectors
from ordercast.llm.batches import list_column
from ordercast.llm.small_world import BATCH_SIZE, NO_NODE, SmallWorld
from ordercast.llm.words import sizes_to_bounds, enumerate_lists, mix64
from ordercast.shipping import distribute_package
from ordercast.sources.parquet import write_and_read

SHARD_ROWS = 8192
INDEX_SCHEMA = "shard int, vec_id long, embedding array<double>, node int, degree int, neighbours array<int>"


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded vector index. ``rows`` follows ``INDEX_SCHEMA`` and ``shards`` is the shard count.

    Duplicate vectors within a shard share a ``node``. The node's first row stores its
    ``neighbours`` for all layers in one flat array, starting with the bottom layer.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        candidates_df: DataFrame,
        *,
        degree: int = 16,
        beam: int = 64,
        shard_rows: int = SHARD_ROWS,
    ) -> "NeighbourIndex":
        """Build an index of the nonzero vectors that pass ``vectors.filter_valid_vectors``.

        The graphs depend only on the input rows, so rebuilding a shard is deterministic.
        """
        if degree < 2:
            raise ValueError("degree must be at least 2")
        distribute_package(candidates_df.sparkSession)
        num_shards = vectors.estimate_num_partitions(candidates_df, shard_rows)

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard_index(shard, degree, beam)

        sharded_df = _filter_nonzero_vectors(candidates_df).withColumn(
            "shard", vectors.hash_partition_id("vec_id", num_shards)
        )
        return cls(
            vectors.group_by_partition(sharded_df, "shard", num_shards).applyInArrow(
                build_shard, INDEX_SCHEMA
            ),
            num_shards,
        )

    def save(self, path: str) -> "NeighbourIndex":
        """Write the index to Parquet and return an index backed by the saved files."""
        return NeighbourIndex(write_and_read(self.rows, path), self.shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by ``save``."""
        index_df = spark.read.schema(INDEX_SCHEMA).parquet(path)
        return cls(index_df, (index_df.agg(F.max("shard")).first()[0] or 0) + 1)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        *,
        beam: int = 128,
        block_rows: int = vectors.QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``.

        Queries are filtered the same way as candidates. Self-matches by id are excluded, and ties
        go to the lower id. A query returns all candidates if there are at most ``k``. Missing
        components are treated as 0. A wider ``beam`` improves recall, as measured by
        ``vectors.recall``. Extra columns are ignored, and the result is empty if there are no
        queries or no candidates.
        """
        return vectors.search_in_tiles(
            _filter_nonzero_vectors(queries_df),
            vectors.estimate_num_partitions(queries_df, block_rows),
            self.rows,
            self.shards,
            partial(_search_shard, k=k, beam=max(beam, k + 1)),
            k=k,
            score_type="double",
        )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    embeddings_df = df.select("vec_id", col("embedding").cast("array<double>"))
    return vectors.filter_valid_vectors(
        embeddings_df.filter(exists("embedding", lambda x: x != 0))
    )


def _build_shard_index(shard: pa.Table, degree: int, beam: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    (embeddings,) = vectors.as_matrices(shard["embedding"])
    _, first_row_idx, inverse_idx = np.unique(
        embeddings, axis=0, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(mix64(shard["vec_id"].to_numpy()[first_row_idx]))
    first_row_idx, node_ids = (
        first_row_idx[hash_order],
        np.argsort(hash_order)[inverse_idx],
    )
    layers = SmallWorld.build(embeddings[first_row_idx], degree, beam).layers

    link_row_idx = np.concatenate(
        [np.repeat(first_row_idx[: len(layer)], layer.shape[1]) for layer in layers]
    )
    link_order = np.argsort(link_row_idx, kind="stable")
    links = np.concatenate([layer.ravel() for layer in layers])[link_order]
    neighbours = list_column(
        links, sizes_to_bounds(np.bincount(link_row_idx, minlength=len(embeddings)))
    )
    input_columns = {name: shard[name] for name in ("shard", "vec_id", "embedding")}
    node_columns = {
        "node": node_ids.astype(np.int32),
        "degree": np.full(len(embeddings), degree, np.int32),
    }
    return pa.table(input_columns | node_columns | {"neighbours": neighbours})


def _load_graph(
    embeddings: np.ndarray, neighbours: pa.ChunkedArray, degree: int
) -> SmallWorld:
    graph = SmallWorld.unlinked(embeddings, degree)
    links = pc.list_flatten(neighbours).to_numpy()
    offsets = sizes_to_bounds(pc.list_value_length(neighbours).to_numpy())
    for layer in graph.layers:
        layer[:] = links[offsets[: len(layer), None] + np.arange(layer.shape[1])]
        offsets += layer.shape[1]
    return graph


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    block = block.sort_by("query_id")
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    _, first_row_idx, rows_per_node = np.unique(
        shard["node"].to_numpy(), return_index=True, return_counts=True
    )
    node_rows = shard.take(first_row_idx)
    queries, embeddings = vectors.as_matrices(block["query"], node_rows["embedding"])
    graph = _load_graph(embeddings, node_rows["neighbours"], shard["degree"][0].as_py())

    batch_results = []
    for batch_start in range(0, len(queries), BATCH_SIZE):
        beams = graph.search(queries[batch_start : batch_start + BATCH_SIZE], beam)
        query_idx, beam_idx = np.nonzero(beams != NO_NODE)
        node_ids = beams[query_idx, beam_idx]
        query_idx = batch_start + query_idx
        scores = (queries[query_idx] * embeddings[node_ids]).sum(1)
        # Keep k + 1 duplicates per node: only the lowest ids can rank, and one may be a self-match.
        hit_idx, duplicate_offsets = enumerate_lists(
            np.minimum(rows_per_node[node_ids], k + 1)
        )
        scored_pairs = (
            query_ids[query_idx[hit_idx]],
            vec_ids[first_row_idx[node_ids[hit_idx]] + duplicate_offsets],
            scores[hit_idx],
        )
        batch_results.append(
            vectors.top_k_per_query(
                *(
                    column[scored_pairs[0] != scored_pairs[1]]
                    for column in scored_pairs
                ),
                k,
            )
        )
    return tuple(map(np.concatenate, zip(*batch_results)))
