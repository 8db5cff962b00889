"""Exact top-k search by inner product, with columnar branch-and-bound.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Each shard
is stored by dimension. Scores accumulate one block of dimensions at a time, and a candidate is
pruned once the upper bound from its residual norm falls below the query's current k-th best score.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from ordercast.llm import vectors

SHARD_ROWS = 16_384
DIMENSION_BLOCKS = 8
QUERY_BATCH_SIZE = 128
MAX_CANDIDATE_BATCH_SIZE = 2048

# While more than this fraction of pairs remain, a dense matrix product is faster than a pair list.
DENSE_THRESHOLD = 0.03
# Residual norms are padded by this fraction of the full norm to cover any rounding error.
PRUNING_TOLERANCE = 1e-5
MAX_SCORE = np.iinfo(np.int64).max


def quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` component ``x`` to ``floor(scale * x)``, or null if not finite."""

    def quantise(component):
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return df.withColumn("embedding", transform("embedding", quantise))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = vectors.QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and are filtered with
    ``vectors.filter_valid_vectors``. Matches on the query's own id are excluded, ties go to the
    lower id, and missing components count as 0. Integer vectors get exact long scores that saturate
    on overflow; others get doubles. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    dtypes = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    num_shards = vectors.estimate_num_partitions(candidates, shard_rows)
    return vectors.search_in_tiles(
        vectors.filter_valid_vectors(queries),
        vectors.estimate_num_partitions(queries, block_rows),
        vectors.filter_valid_vectors(candidates).withColumn(
            "shard", vectors.hash_partition_id("vec_id", num_shards)
        ),
        num_shards,
        partial(_search_shard, k=k),
        k=k,
        score_type=(
            "long"
            if all(isinstance(dtype, IntegralType) for dtype in dtypes)
            else "double"
        ),
    )


class Columns:
    """Vectors in columnar layout: each dimension block's values and the residual norm after it."""

    def __init__(self, values: list[np.ndarray], residual_norms: np.ndarray) -> None:
        self.values = values
        self.remaining = residual_norms

    @classmethod
    def of(cls, matrix: np.ndarray, blocks: list[np.ndarray]) -> "Columns":
        """Convert row vectors to columnar layout; ``blocks`` lists the dimensions of each block."""
        values = [
            np.ascontiguousarray(matrix[:, block].T, np.float64) for block in blocks
        ]
        squared_norms = [
            *((block * block).sum(0) for block in values),
            np.zeros(len(matrix)),
        ]
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        return cls(values, suffix_norms[1:] + PRUNING_TOLERANCE * suffix_norms[0])

    def __getitem__(self, key: slice) -> "Columns":
        return Columns([block[:, key] for block in self.values], self.remaining[:, key])


def prune_candidates(
    queries: Columns, candidates: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query and candidate indices of pairs whose score can reach the query's threshold."""
    blocks = zip(
        queries.values, candidates.values, queries.remaining, candidates.remaining
    )
    active_idx = np.arange(candidates.remaining.shape[1])
    margin = np.repeat(-thresholds[:, None], len(active_idx), axis=1)
    for query_values, candidate_values, query_norms, candidate_norms in blocks:
        margin += query_values.T @ candidate_values[:, active_idx]
        pair_mask = margin >= np.multiply.outer(
            -query_norms, candidate_norms[active_idx]
        )
        if not (is_active := pair_mask.any(0)).all():
            active_idx = active_idx[is_active]
            margin = margin[:, is_active]
            pair_mask = pair_mask[:, is_active]
        if np.count_nonzero(pair_mask) <= DENSE_THRESHOLD * pair_mask.size:
            break
    query_idx, column_idx = np.nonzero(pair_mask)
    candidate_idx = active_idx[column_idx]
    margin = margin[query_idx, column_idx]
    for query_values, candidate_values, query_norms, candidate_norms in blocks:
        margin += np.einsum(
            "dp,dp->p", query_values[:, query_idx], candidate_values[:, candidate_idx]
        )
        pair_mask = margin >= -query_norms[query_idx] * candidate_norms[candidate_idx]
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        margin = margin[pair_mask]
    return query_idx, candidate_idx


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = vectors.as_matrices(block["query"], shard["embedding"])
    energy = np.square(queries, dtype=float).sum(0) * np.square(
        candidates, dtype=float
    ).sum(0)
    blocks_by_energy = np.array_split(
        np.argsort(-energy), min(DIMENSION_BLOCKS, len(energy))
    )
    query_cols = Columns.of(queries, blocks_by_energy)
    candidate_cols = Columns.of(candidates, blocks_by_energy)

    results = []
    for query_start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + QUERY_BATCH_SIZE)
        thresholds = np.full(len(queries[query_slice]), -np.inf)
        top_matches = np.zeros((3, 0), np.int64)
        start = 0
        # Candidate batches double in size, so each is pruned with a nearly up-to-date threshold.
        while start < len(candidates):
            stop = start + min(max(start, k + 1), MAX_CANDIDATE_BATCH_SIZE)
            query_idx, candidate_idx = prune_candidates(
                query_cols[query_slice], candidate_cols[start:stop], thresholds
            )
            not_self_match = (
                query_ids[query_start + query_idx] != vec_ids[start + candidate_idx]
            )
            query_idx = query_idx[not_self_match]
            candidate_idx = start + candidate_idx[not_self_match]
            matches = (
                query_idx,
                vec_ids[candidate_idx],
                _exact_scores(
                    queries[query_start + query_idx], candidates[candidate_idx]
                ),
            )
            top_matches = vectors.top_k_per_query(
                *map(np.concatenate, zip(top_matches, matches)), k
            )
            counts = np.bincount(top_matches[0], minlength=len(thresholds))
            thresholds[counts == k] = top_matches[2][np.cumsum(counts)[counts == k] - 1]
            start = stop
        results.append((query_ids[query_start + top_matches[0]], *top_matches[1:]))
    return tuple(map(np.concatenate, zip(*results)))


def _exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = (left * right).sum(1)
    if scores.dtype.kind == "i":
        approx_scores = np.einsum("pd,pd->p", left, right, dtype=float)
        overflow_mask = np.abs(approx_scores) >= MAX_SCORE
        scores[overflow_mask] = np.where(
            approx_scores[overflow_mask] > 0, MAX_SCORE, -MAX_SCORE
        )
    return scores
