"""Exact n-gram Jaccard self-join using parity sketches, and near-duplicate removal built on it.

1. Sketch every text once. Texts with identical shingle sets share one representative.
2. Prune texts that share none of their fullest segments with another text, since they cannot
   match. This eliminates most texts.
3. Sketch the remaining texts at a finer granularity and prune again. Bucket the candidates by
   their *rarest* segments, so that a passage common to many documents does not group them. Merge
   buckets with the same minimum document id into one cell, because near-duplicates collide in many
   buckets.
4. Split cells into tiles of bounded size, where pairs are filtered by Hamming distance and then
   verified. Candidate pairs are never materialized as rows. In an oversized cell, skip tiles whose
   texts are already connected or each have too many unique shingles.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ordercast.llm.batches import list_column, map_texts
from ordercast.llm.parity_sketch import BANDS_TYPE, SimilarityRule, Tile, band_keys
from ordercast.llm.selection import semi_join_keys, anti_join_keys
from ordercast.operators.graph import find_connected_components
from ordercast.operators.joins import LookupTable
from ordercast.session import materialize

# Segments per sketch, as a multiple of the minimum required by the pigeonhole principle. Coarse
# segments rarely collide by chance; fine ones offer more rare segments to choose from.
COARSE, FINE = 1.25, 2.5

# A tile holds two blocks. A block holds about BLOCK_TEXTS texts, or fewer if they are long.
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 500_000

# Match status of a text in an oversized cell. SETTLED texts belong to the largest component. Of the
# rest, LONE texts cannot match each other, while OPEN texts may match any text.
MATCH_STATUSES = LONE, OPEN, SETTLED = ["lone", "open", "settled"]
# Up to this many OPEN blocks, comparing all pairs is cheaper than identifying LONE texts.
FEW_BLOCKS = 8

_DIGEST_COLUMNS = ["xor_of_set", "sum_of_set"]

Solver = Callable[[Tile, np.ndarray], pa.Table]


class JaccardJoin:
    """Similarity self-join of ``docs`` (``doc_id``, ``text``) under a given rule.

    Words are split on ASCII whitespace, and shingles are compared by 64-bit hash. No match is
    missed, regardless of group size. Null texts, texts without words and rows with a null
    ``doc_id`` never match. Rows that share a ``doc_id`` are treated as one document, which can
    match through any of its texts. Other columns are ignored. Texts are never truncated, and empty
    input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        rule: SimilarityRule = SimilarityRule(),
        *,
        block_texts: int = BLOCK_TEXTS,
    ) -> None:
        self._rule, self._block_texts = rule, block_texts
        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        schema = (
            f"n_shingles long, xor_of_set long, sum_of_set long, bands {BANDS_TYPE}"
        )
        sketched = map_texts(
            texts, partial(_coarse_sketches, rule), schema, keep=["doc_id"]
        )
        self._sketched = materialize(
            sketched.withColumn("keys", flatten("bands.keys")).drop("bands")
        )
        self._linkable = self._sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = self._linkable.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("representative"),
            count("*").alias("copies"),
            F.max(size("keys")).alias("n_keys"),
        )
        self._sets = LookupTable(distinct_sets, _DIGEST_COLUMNS, weight="copies")

        thresholds = self._sets.rows.select("representative", "n_keys")
        candidate_ids = materialize(
            _find_candidate_ids(self._linkable.select("doc_id", "keys"), thresholds)
        )
        self._texts = materialize(semi_join_keys(texts, candidate_ids).distinct())

        self._members = materialize(self._cell_members())
        cells = self._members.groupBy("cell").agg(
            count("*").alias("texts"), ceil(F.sum("blocks") / 2).alias("parts")
        )
        self._cells = LookupTable(cells.filter("texts > 1"), ["cell"], weight="texts")

    def membership(self) -> DataFrame:
        """Map ``doc_id`` to ``representative``, the lowest id with the same non-empty shingle set."""
        matched = self._sets.attach(
            self._linkable.drop("keys"), spread_by=["doc_id"], how="inner"
        )
        return matched.select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives.

        The columns are ``low_id``, ``high_id``, ``n_common`` and ``n_union``. Unlike
        ``components``, the output is quadratic in the size of a near-duplicate group.
        """
        members = self._cells.attach(self._members, spread_by=["doc_id"], how="inner")
        block = _hash_bucket(col("parts"))
        tiled = members.withColumns(
            {
                "label": col("doc_id"),
                "tiles": _tiles_for_block(block, lit(0), col("parts")),
            }
        )
        schema = "low_id long, high_id long, n_common long, n_union long"
        return self._in_tiles(tiled, _all_edges, schema).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id)."""
        return self._sketched.join(self.followers(), "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def followers(self) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for documents connected to a lower id.

        A cell too large for one tile is first hash-partitioned into tiles with two different seeds,
        which connects a near-duplicate group in linear time. Pairs that could still merge
        components are then compared in a further tiled pass.
        """
        members = self._cells.attach(self._members, spread_by=["doc_id"], how="inner")
        seeds = sequence(lit(0), (col("parts") > 1).cast("int"))
        tiles = transform(
            seeds, lambda seed: _tile(seed, _hash_bucket(col("parts"), seed))
        )
        edges = self._connect(
            members.withColumns({"label": col("doc_id"), "tiles": tiles})
        )
        roots = find_connected_components(edges.union(self.membership()))
        if not self._cells.rows.filter("parts > 1").isEmpty():
            roots = self._completed(roots, members.filter("parts > 1"))
        return roots.toDF("doc_id", "component_id")

    def _cell_members(self) -> DataFrame:
        """Assign documents to cells so that every matching pair shares a cell.

        Return ``cell``, ``doc_id`` and ``blocks``, the fraction of a block the document occupies.
        """
        schema = f"n_shingles long, bands {BANDS_TYPE}"
        block_fraction = greatest(
            lit(1 / self._block_texts), col("n_shingles") / BLOCK_SHINGLES
        )
        sketches = materialize(
            map_texts(
                self._texts,
                partial(_fine_sketches, self._rule),
                schema,
                keep=["doc_id"],
            )
            .select(
                "doc_id",
                least(block_fraction, lit(1.0)).alias("blocks"),
                inline("bands"),
            )
            .withColumn("sketch", monotonically_increasing_id())
        )
        thresholds = sketches.select("sketch", size("keys") - col("spare"))
        candidate_ids = _find_candidate_ids(
            sketches.select("sketch", "keys"), thresholds
        )
        segments = materialize(
            sketches.join(candidate_ids, "sketch", "left_semi")
        ).select("sketch", "doc_id", "blocks", "spare", explode("keys").alias("key"))
        buckets = segments.groupBy("key").agg(
            count("*").alias("holders"), F.min("doc_id").alias("cell")
        )
        shared_buckets = LookupTable(
            buckets.filter("holders > 1"), ["key"], weight="holders"
        )
        frequency_window = Window.partitionBy("doc_id", "sketch").orderBy(
            desc("holders"), "key"
        )
        return (
            shared_buckets.attach(segments, spread_by=["doc_id"], how="inner")
            .repartition("doc_id")
            .withColumn("place", row_number().over(frequency_window))
            .filter("place > spare")
            .select("cell", "doc_id", "blocks")
            .distinct()
        )

    def _completed(self, roots: DataFrame, members: DataFrame) -> DataFrame:
        """Update ``roots`` by comparing all pairs in these cells that could merge two components."""
        labelled = materialize(
            members.join(roots, col("doc_id") == col("node"), "left").select(
                "cell", "doc_id", "blocks", coalesce("root", "doc_id").alias("label")
            )
        )
        components = labelled.groupBy("cell", "label").agg(
            F.sum("blocks").alias("blocks")
        )
        cells = components.groupBy("cell").agg(
            max_by("label", "blocks").alias("largest"),
            lit(0).alias(LONE),
            ceil(F.sum("blocks") - F.max("blocks")).alias(OPEN),
            ceil(F.max("blocks")).alias(SETTLED),
            F.sum("blocks").alias("weight"),
        )
        unresolved_cells = LookupTable(
            cells.filter(col(OPEN) > 0), ["cell"], weight="weight"
        )
        (max_open_blocks,) = unresolved_cells.rows.agg(F.max(OPEN)).first()
        if not max_open_blocks:
            return roots
        status = when(col("label") == col("largest"), SETTLED).otherwise(OPEN)
        members = unresolved_cells.attach(labelled, spread_by=["doc_id"], how="inner")
        members = members.withColumn("standing", status).drop("weight")
        if max_open_blocks > FEW_BLOCKS:
            members = self._with_lone_texts(members)
        edges = materialize(self._connect(members.withColumn("tiles", _assign_tiles())))
        return (
            roots if edges.isEmpty() else find_connected_components(roots.union(edges))
        )

    def _with_lone_texts(self, members: DataFrame) -> DataFrame:
        """Mark OPEN texts that cannot match each other as LONE, and recount blocks per status."""
        is_open = col("standing") == OPEN
        candidate_ids = self._may_link_among(members.filter(is_open).select("doc_id"))
        status = when(is_open & col("hopeful").isNull(), LONE).otherwise(
            col("standing")
        )
        members = materialize(
            members.drop(*MATCH_STATUSES)
            .join(candidate_ids.withColumn("hopeful", lit(True)), "doc_id", "left")
            .withColumn("standing", status)
        )
        block_counts = [
            ceil(F.sum(col("blocks") * (col("standing") == name).cast("int"))).alias(
                name
            )
            for name in MATCH_STATUSES
        ]
        cell_sizes = members.groupBy("cell").agg(
            *block_counts, F.sum("blocks").alias("weight")
        )
        cells = LookupTable(cell_sizes, ["cell"], weight="weight")
        return cells.attach(members, spread_by=["doc_id"], how="inner")

    def _may_link_among(self, ids: DataFrame) -> DataFrame:
        """Return a subset of ``ids`` containing at least one side of every match among them.

        The excluded texts have too many unique shingles, e.g. forms filled in from one template.
        """
        texts = semi_join_keys(self._texts, ids)
        schema = "keys array<long>, too_many long"
        shingled = map_texts(
            texts, partial(_full_shingle_sets, self._rule), schema, keep=["doc_id"]
        )
        sets = materialize(shingled.withColumn("set_id", monotonically_increasing_id()))
        candidate_ids = _find_candidate_ids(
            sets.select("set_id", "keys"), sets.select("set_id", "too_many")
        )
        return (
            sets.join(candidate_ids, "set_id", "left_semi").select("doc_id").distinct()
        )

    def _connect(self, tiled: DataFrame) -> DataFrame:
        return self._in_tiles(tiled, _spanning_edges, "node long, root long")

    def _in_tiles(self, tiled: DataFrame, solver: Solver, schema: str) -> DataFrame:
        """Replicate each member's text and ``label`` to its ``tiles`` and run ``solver`` per tile."""
        rule = self._rule

        def solve_tile(rows: pa.Table) -> pa.Table:
            return solver(
                Tile(rows["text"].combine_chunks(), rule), rows["label"].to_numpy()
            )

        texts = tiled.join(self._texts, "doc_id")
        exploded = texts.select("cell", inline("tiles"), "label", "text")
        return exploded.groupBy("cell", "row", "column").applyInArrow(
            solve_tile, schema
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest ``doc_id`` in each near-duplicate component.

    All columns are preserved. Unmatched rows, including empty texts, are kept, as are all rows of a
    retained ``doc_id``.
    """
    return anti_join_keys(docs, JaccardJoin(docs, rule).followers().select("doc_id"))


def _coarse_sketches(rule: SimilarityRule, texts: pa.Array) -> list:
    sets = rule.shingle_sets(texts)
    digest = [
        sets.reduce(operation).view(np.int64) for operation in (np.bitwise_xor, np.add)
    ]
    return [sets.sizes, *digest, band_keys(sets, rule, spread=COARSE, with_spare=False)]


def _fine_sketches(rule: SimilarityRule, texts: pa.Array) -> list:
    sets = rule.shingle_sets(texts)
    return [sets.sizes, band_keys(sets, rule, spread=FINE, with_spare=True)]


def _full_shingle_sets(rule: SimilarityRule, texts: pa.Array) -> list:
    sets = rule.shingle_sets(texts)
    return [
        list_column(sets.values.view(np.int64), sets.bounds),
        rule.most_own(sets.sizes) + 1,
    ]


def _find_candidate_ids(keys_by_id: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the ids with too few unique keys to rule out a match.

    ``keys_by_id`` has an id and its ``keys``. ``thresholds`` has an id and the number of unique
    (unshared) keys at which a match becomes impossible. Counting unique keys needs no join, so hot
    keys add no cost.
    """
    id_col, _ = keys_by_id.columns
    unique_keys = (
        keys_by_id.select(id_col, explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min(id_col).alias(id_col), count("*").alias("holders"))
        .filter("holders = 1")
        .select(id_col, lit(-1).alias("lacking"))
    )
    margins = (
        unique_keys.union(thresholds)
        .groupBy(id_col)
        .agg(F.sum("lacking").alias("lacking"))
    )
    return margins.filter("lacking > 0").select(id_col)


def _hash_bucket(n_buckets: Column, *seed: Column) -> Column:
    return pmod(xxhash64("doc_id", *seed), n_buckets)


def _tile(row: Column, column: Column) -> Column:
    return struct(row.alias("row"), column.alias("column"))


def _tiles_for_block(block: Column, start: Column, stop: Column) -> Column:
    """Return the tiles that pair ``block`` with each block of its cell in ``[start, stop)``."""
    return transform(
        sequence(start, stop - 1),
        lambda other: _tile(least(block, other), greatest(block, other)),
    )


def _assign_tiles() -> Column:
    """Return a member's tiles according to its match status.

    OPEN blocks pair with every block in the cell; LONE and SETTLED blocks pair only with blocks of
    a different status. Blocks are numbered in ``MATCH_STATUSES`` order, and the column named after
    each status holds its block count.
    """
    n_lone, n_open, n_settled = map(col, MATCH_STATUSES)
    start = lit(0)
    n_unsettled = n_lone + n_open
    n_total = n_lone + n_open + n_settled
    return (
        when(
            col("standing") == LONE,
            _tiles_for_block(_hash_bucket(n_lone), n_lone, n_total),
        )
        .when(
            col("standing") == OPEN,
            _tiles_for_block(n_lone + _hash_bucket(n_open), start, n_total),
        )
        .otherwise(
            _tiles_for_block(n_unsettled + _hash_bucket(n_settled), start, n_unsettled)
        )
    )


def _spanning_edges(tile: Tile, labels: np.ndarray) -> pa.Table:
    """Link each label to the lowest label in its component, yielding fewer edges than texts."""
    roots = labels.copy()
    for low, high, _, _ in tile.links(roots):
        roots[roots == high] = low
    changed = roots != labels
    return pa.table({"node": labels[changed], "root": roots[changed]})


def _all_edges(tile: Tile, labels: np.ndarray) -> pa.Table:
    edges = np.array(list(tile.links(labels)), np.int64).reshape(-1, 4)
    return pa.table(list(edges.T), names=["low_id", "high_id", "n_common", "n_union"])
