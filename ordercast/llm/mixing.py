"""Mix data sources into a single training order using time-varying sampling weights.

A schedule is a source's weight at evenly spaced points from the start of training to the end,
linearly interpolated. Its integral gives the source's overall weight and, scaled to the source's
target, its cumulative word demand at each point. Each source's documents are shuffled and repeated
across epochs, and each document is positioned where cumulative demand reaches its midpoint.

Only built-in Spark functions are used. Only single-row aggregates are collected to the driver, and
sources of any size are range-partitioned across tasks.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordercast.operators.joins import LookupTable
from ordercast.operators.ordering import with_row_number, with_running_total
from ordercast.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SORT_COLUMNS = ["position", "source_key", "doc_id", "epoch"]


def _source_key(source_col: str = "source") -> Column:
    """Return a fixed-width hash key for a source. Null is treated as a distinct source."""
    return unhex(md5(coalesce(concat(lit("="), source_col), lit(""))))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", lit(0).alias("all")).distinct()
    numbered = with_row_number(
        sources, "turn", ["all"], [asc_nulls_last("source")], start=0
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return numbered.select(
        "source", schedule_array[col("turn") % len(schedules)].alias("schedule")
    )


class SourceMixer:
    """Compute the training order of ``docs`` (``doc_id``, ``text``, ``source``) from ``schedules``.

    ``schedules`` has the columns ``source`` and ``schedule``, an array of weights. The word budget
    is ``share`` times the total word count, allocated to sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half a document.

    Missing schedules and null or negative weights count as zero weight. Null and empty texts have
    size 0 and are never sampled. Rows with the same ``doc_id`` and ``source`` (null-safe) form one
    document: their sizes are summed and they stay together. The same ``seed`` gives the same mix on
    any cluster. Position ties are broken by source key and ``doc_id``. Other columns do not affect
    the order. Texts are never truncated, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        *,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 1:
            raise ValueError("share must not be negative, and max_epochs at least 1")
        self._docs, self._max_epochs = docs, max_epochs
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        doc_sizes = materialize(
            docs.select(
                "doc_id", _source_key().alias("source_key"), word_count.alias("size")
            )
            .groupBy("doc_id", "source_key")
            .agg(F.sum("size").alias("size"))
        )
        targets = _with_targets(
            _compute_source_weights(doc_sizes, schedules), share, max_epochs
        )
        random_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
        running_totals = with_running_total(
            doc_sizes, "served", "size", ["source_key"], random_order
        )
        target_lookup = LookupTable(targets, ["source_key"], weight="documents")
        self._queued = target_lookup.attach(
            running_totals, spread_by=["doc_id"], how="inner"
        )

    def order(self) -> DataFrame:
        """Return one row per sample: ``step``, ``position``, ``doc_id``, ``epoch``, ``size``.

        ``step`` is 0-based, and ``position`` is the training progress, from 0 to 1.
        """
        return self._steps().select("step", "position", "doc_id", "epoch", "size")

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``taken`` and ``steps`` per ``doc_id``."""
        samples = self._steps().select("doc_id", "source_key", "step")
        stat_cols = ["size", "source_size", "target"]
        return (
            self._queued.select("doc_id", "source_key", *stat_cols)
            .unionByName(samples, allowMissingColumns=True)
            .groupBy("doc_id", "source_key")
            .agg(
                *(F.max(name).alias(name) for name in stat_cols),
                (F.max("size") * count("step")).alias("taken"),
                sort_array(collect_list("step")).alias("steps"),
            )
            .drop("source_key")
        )

    def documents(self) -> DataFrame:
        """Return the full rows of ``docs``, once per sample, globally sorted by position."""
        join_condition = col("doc.doc_id").eqNullSafe(col("use.doc_id"))
        join_condition &= _source_key("doc.source") == col("use.source_key")
        joined = self._docs.alias("doc").join(
            materialize(self._uses()).alias("use"), join_condition
        )
        return joined.orderBy(*(f"use.{name}" for name in _SORT_COLUMNS)).select(
            "doc.*"
        )

    def _steps(self) -> DataFrame:
        samples = self._uses().withColumn("all", lit(0))
        return with_row_number(samples, "step", ["all"], _SORT_COLUMNS, start=0)

    def _uses(self) -> DataFrame:
        midpoint = col("epoch") * col("source_size") + col("served") - col("size") / 2
        return (
            self._queued.filter("size > 0")
            .withColumn("epoch", explode(sequence(lit(0), lit(self._max_epochs - 1))))
            .filter(midpoint < col("target"))
            .withColumn("position", _inverse_demand_cdf(midpoint / col("target")))
            .select(*_SORT_COLUMNS, "size")
        )


def with_training_order(mixed_docs: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive ``training_order`` to saved ``SourceMixer.documents`` rows.

    Rows that are not read directly from Parquet files are numbered in their current order.
    """
    try:
        metadata = mixed_docs.metadataColumn("_metadata")
        part_number = concat(
            lit("0"), regexp_extract(metadata["file_name"], r"^part-(\d{1,9})", 1)
        )
        return mixed_docs.withColumn(
            "training_order", part_number.cast("long") * 2**33 + metadata["row_index"]
        )
    except AnalysisException:
        return mixed_docs.withColumn("training_order", monotonically_increasing_id())


def _compute_source_weights(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, ``schedule``, cumulative ``integral`` and overall ``weight``."""
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    source_schedules = (
        schedules.filter(size("schedule") > 0)
        .groupBy(_source_key().alias("source_key"))
        .agg(F.max(weights).alias("schedule"))
    )
    schedule = coalesce("schedule", lit([0.0]))
    knots = col("schedule")

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return array_append(acc, acc[i] + (knots[i] + knots[i + 1]) / 2)

    intervals = sequence(lit(0), size(knots) - 2)
    return materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(source_schedules, "source_key", "left")
        .withColumn(
            "schedule",
            when(size(schedule) > 1, schedule).otherwise(concat(schedule, schedule)),
        )
        .withColumn("integral", aggregate(intervals, lit([0.0]), add_trapezoid))
        .withColumn("weight", element_at("integral", -1) / size(intervals))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        demand = col("weight") * words_per_weight
        is_capped = cap < demand
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap.cast("double"), demand))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the position (0 to 1) at which a source's demand reaches ``fraction`` of its target.

    The weight is linear within each schedule interval, so cumulative demand is quadratic. The form
    of the quadratic formula used here remains valid when the weight is constant.
    """
    integral = col("integral")
    knots = col("schedule")
    num_intervals = size(knots) - 1
    demand = fraction * integral[num_intervals]
    i = size(F.filter(integral, lambda x: x < demand)) - 1
    remaining = demand - integral[i]
    weight = knots[i]
    slope = knots[i + 1] - knots[i]
    sqrt_discriminant = sqrt(
        greatest(weight * weight + 2 * slope * remaining, lit(0.0))
    )
    return (i + 2 * remaining / (weight + sqrt_discriminant)) / num_intervals
