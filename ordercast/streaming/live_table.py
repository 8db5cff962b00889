"""A merge-on-read table that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordercast.sources.parquet import BatchTable

SNAPSHOT_INTERVAL = 32

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class LiveTable:
    """Stores each batch's changed rows and resolves the latest version per key at read time.

    Batch IDs are consecutive from 0. A full snapshot is written every ``snapshot_every`` batches,
    so a read never scans more batches than that. Batches before the latest snapshot can be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        self.batches = BatchTable(spark, path, schema, partition_by)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def update(
        self,
        updates_df: DataFrame,
        batch_id: int,
        retention_filter: RowFilter = _identity,
    ) -> None:
        """Upsert rows as batch ``batch_id``. ``retention_filter`` applies only to snapshots."""
        if batch_id and batch_id % self.snapshot_every == 0:
            versioned_df = updates_df.withColumn("batch", lit(batch_id))
            updates_df = retention_filter(
                self._newest(self._versions(before=batch_id).unionByName(versioned_df))
            )
        self.batches.write(batch_id, updates_df)

    def read(
        self, before: int | None = None, among: RowFilter = _identity
    ) -> DataFrame:
        """Return the current rows, or the table's state just prior to batch ID ``before``.

        ``among`` filters the stored row versions before the shuffle. If it retains an older version
        of a key, it must also retain the latest one.
        """
        if before is None:
            before = next(self.batches.newest_first(), -1) + 1
        return self._newest(among(self._versions(before)))

    def _versions(self, before: int) -> DataFrame:
        """Read row versions from the preceding snapshot up to, but excluding, batch ``before``."""
        snapshot_id = max(before - 1, 0) // self.snapshot_every * self.snapshot_every
        return self.batches.read(list(range(snapshot_id, before)))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versions_df.columns if name not in (*self.key, "batch")
        ]
        latest_values = [
            expr(f"max_by({name}, batch) AS {name}") for name in value_columns
        ]
        return versions_df.groupBy(*self.key).agg(*latest_values)
