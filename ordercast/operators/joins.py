"""Size-aware joins that broadcast small tables and salt hot keys for larger ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordercast.operators.task_sizes import repartition_by_keys
from ordercast.session import materialize

# Hash table overhead per row, in addition to the row's values.
ROW_OVERHEAD_BYTES = 24

# Split hot keys into salt buckets a quarter the size of an average task to balance the load.
PIECES_PER_TASK = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _choose_join_strategy(df: DataFrame, row_count: int, tasks: int) -> str:
    """Return the hint for the cheapest safe join to a table of fixed-width columns.

    Use a broadcast join if the whole table fits within the session's broadcast threshold, or a
    shuffle hash join if each partition does, which still avoids sorting the other side. Otherwise
    use a sort-merge join, which can spill to disk.
    """
    size_bytes = row_count * (df._jdf.schema().defaultSize() + ROW_OVERHEAD_BYTES)
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if size_bytes <= threshold:
        return "broadcast"
    return (
        "shuffle_hash"
        if size_bytes <= threshold * (tasks or get_shuffle_partitions(df))
        else "merge"
    )


def with_join_hint(
    df: DataFrame, row_count: int, keys: Sequence[str] = (), tasks: int = 0
) -> DataFrame:
    """Add a join strategy hint to a DataFrame known to have at most ``row_count`` rows.

    Unless it is broadcast, a join on ``keys`` runs in at least ``tasks`` tasks.
    """
    strategy = _choose_join_strategy(df, row_count, tasks)
    return (
        df if strategy == "broadcast" else repartition_by_keys(df, tasks, *keys)
    ).hint(strategy)


def materialize_for_join(
    df: DataFrame, keys: Sequence[str] = (), tasks: int = 0
) -> DataFrame:
    """Materialize the smaller side of a join and choose the join strategy from its actual size.

    Knowing the size in advance avoids the shuffle of the other side that adaptive execution would
    start before it had statistics. A table too large to broadcast is joined by reshuffling both
    sides, the only plan shape in which adaptive execution splits skewed partitions.
    """
    df = materialize(df)
    return with_join_hint(df, df.count(), keys, tasks)


class LookupTable:
    """A lookup table with one row per key, for joining to fact tables with skewed keys.

    It is materialized and counted once. A small table is broadcast. Otherwise each hot key is
    salted across several tasks and its lookup row is replicated for each salt. The ``weight``
    column estimates the number of fact rows per key; it affects load balance, never the result.
    """

    def __init__(self, rows: DataFrame, keys: list[str], *, weight: str) -> None:
        self.rows = materialize(rows)
        self.keys = keys
        self._row_count, total_weight = self.rows.agg(count("*"), F.sum(weight)).first()
        self._share = col(weight) / (total_weight or 1)

    def attach(
        self,
        facts: DataFrame,
        *,
        spread_by: list[str],
        how: str = "left",
        tasks: int = 0
    ) -> DataFrame:
        """Join the table to ``facts``, salting on ``spread_by`` columns that vary within a key.

        If a shuffle is needed and ``tasks`` is given, it sets the number of partitions.
        """
        strategy = _choose_join_strategy(self.rows, self._row_count, tasks)
        if strategy == "broadcast":
            return facts.join(broadcast(self.rows), self.keys, how)

        num_buckets = PIECES_PER_TASK * (tasks or get_shuffle_partitions(facts))
        num_salts = greatest(ceil(self._share * num_buckets), lit(1))
        # Safe to broadcast: fewer than ``num_buckets`` keys can exceed one bucket's weight.
        hot_keys = self.rows.select(*self.keys, num_salts.alias("_salts")).filter(
            "_salts > 1"
        )
        with_salt_counts = facts.join(broadcast(hot_keys), self.keys, "left")
        salt = pmod(xxhash64(*spread_by), coalesce("_salts", lit(1)))
        salted = repartition_by_keys(
            with_salt_counts, tasks, *self.keys, salt
        ).withColumn("_salt", salt)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        joined = salted.join(replicated.hint(strategy), [*self.keys, "_salt"], how)
        return joined.drop("_salt", "_salts")
