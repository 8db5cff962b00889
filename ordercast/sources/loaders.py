"""Persisted tables that ingest batches of raw lines.

Each table has its own directory, with a ``quarantine`` table for rejected lines. Loads are
idempotent: replaying a batch or restarting an interrupted load is safe. Each directory supports
only one writer at a time.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from ordercast.functions.dates import year_month
from ordercast.functions.measures import sum_columns
from ordercast.operators.counts import daily_counts
from ordercast.operators.joins import LookupTable
from ordercast.operators.merge import upsert
from ordercast.schemas import CANDIDATE_KEY, COUNT_COLUMNS, TABLES, get_column_names
from ordercast.session import materialize
from ordercast.sources import files
from ordercast.sources.csv_files import read_lines_with_location
from ordercast.sources.feeds import ACTION_FEED, FEEDS, REVIEW_FEED, Feed
from ordercast.sources.parquet import (
    BatchTable,
    is_finished,
    write_partitions,
    write_table,
)
from ordercast.sources.versions import IN_PROGRESS, SourceVersion

BY_MONTH = ("action_month",)

# Source file metadata recorded in each receipt; null when loading from a table of raw lines.
FILE_FACTS = ["length", "modified", "line_count", "digest"]
RECEIPT_SCHEMA = ", ".join(
    ["file_name STRING", *(f"{n} BIGINT" for n in ["line_id", *FILE_FACTS])]
)


def _get_quarantine_table(spark: SparkSession, folder: str, feed: Feed) -> BatchTable:
    return BatchTable(spark, f"{folder}/quarantine", feed.rejected_schema)


def _next_batch_number(table: BatchTable) -> int:
    return max(table.numbers(), default=0) + 1


class ActionLoader(ABC):
    """Base class for exactly-once ingestion of actions. Identical lines are distinct actions.

    Line IDs increase in arrival order, so the highest loaded ID serves as a high watermark. It is
    stored in a commit log (``receipts``) that is written last: a load that fails before then is
    retried under the same batch number, overwriting any partial output. Files are assigned line
    IDs at load time, so do not mix file input and raw line tables for the same target table.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.table = BatchTable(
            spark, f"{folder}/rows", f"{schema}, action_month STRING", BY_MONTH
        )
        self.quarantine = _get_quarantine_table(spark, folder, ACTION_FEED)
        self.receipts = BatchTable(spark, f"{folder}/receipts", RECEIPT_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Load the raw lines whose ``line_id`` is above the high watermark."""
        watermark = self._last_line_id()
        if watermark is not None:
            lines = lines.filter(col("line_id") > watermark)
            if lines.isEmpty():
                return
        batch_number = _next_batch_number(self.receipts)
        self.write_batch(lines, batch_number)
        max_line_ids = lines.groupBy("file_name").agg(F.max("line_id").alias("line_id"))
        null_metadata = dict.fromkeys(FILE_FACTS, lit(None).cast("bigint"))
        self.receipts.write(batch_number, max_line_ids.withColumns(null_metadata))

    def load_files(self, folder: str) -> None:
        """Incrementally load CSV files with headers from ``folder`` and its subdirectories.

        Files are identified by relative path. For a known file, only appended lines are loaded.
        If previously loaded lines have changed, raise ``ValueError`` without loading anything.
        """
        pending_files = materialize(
            self._new_or_changed(files.list_files_with_names(self.spark, folder))
        )
        paths = [
            files.escape_glob(row.path)
            for row in pending_files.select("path").collect()
        ]
        if not paths:
            return
        watermark = self._last_line_id() or 0
        file_key = xxhash64("uri").alias("file_key")
        file_lookup = LookupTable(
            pending_files.select(file_key, "loaded", "length"),
            ["file_key"],
            weight="length",
        )
        lines = read_lines_with_location(
            self.spark, paths, ACTION_FEED, watermark
        ).select("*", file_key)
        lines = file_lookup.attach(lines, spread_by=["line_id"])
        is_new = col("line_number") > col("loaded")
        line_hash = xxhash64("line_number", "raw_line")
        file_stats = lines.groupBy("uri").agg(
            F.max("line_id").alias("line_id"),
            count("*").alias("line_count"),
            bit_xor(line_hash).alias("digest"),
            bit_xor(when(~is_new, line_hash)).alias("digest_of_old"),
        )
        receipts = materialize(
            pending_files.join(file_stats, "uri", "left").fillna({"line_id": watermark})
        )
        if modified_file := receipts.filter(
            "NOT digest_of_old <=> loaded_digest"
        ).first():
            raise ValueError(
                f"lines of {modified_file.path} have changed since they were loaded"
            )
        batch_number = _next_batch_number(self.receipts)
        self.write_batch(
            lines.filter(is_new).select(*get_column_names("action_lines")), batch_number
        )
        self.receipts.write(batch_number, receipts)

    def write_batch(self, lines: DataFrame, number: int) -> None:
        """Write raw lines as the given batch, for callers that track their own progress."""
        self.quarantine.write(number, ACTION_FEED.rejected(lines))
        self.table.write(number, self._rows_of(ACTION_FEED.accepted(lines)))

    @abstractmethod
    def _rows_of(self, actions: DataFrame) -> DataFrame:
        """Transform valid actions into the rows to write, including ``action_month``."""

    def _new_or_changed(self, files_df: DataFrame) -> DataFrame:
        """Return files that differ from their latest receipt, with their ``loaded`` line count."""
        latest_receipt = max_by(struct(*FILE_FACTS), "batch").alias("was")
        return (
            files_df.join(
                self.receipts.read().groupBy("file_name").agg(latest_receipt),
                "file_name",
                "left",
            )
            .filter("NOT (length <=> was.length AND modified <=> was.modified)")
            .withColumn("loaded", coalesce("was.line_count", lit(0)))
            .withColumn("loaded_digest", col("was.digest"))
            .drop("was")
        )

    def _last_line_id(self) -> int | None:
        latest = self.receipts.numbers()[-1:]
        return (
            self.receipts.read(latest).agg(F.max("line_id")).first()[0]
            if latest
            else None
        )


class ActionTable(ActionLoader):
    """Ingested actions as typed rows, partitioned by event month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ACTION_FEED.accepted_schema)

    def read(self) -> DataFrame:
        """Return all loaded actions, with ``line_id`` and ``action_month``."""
        return self.table.read().drop("batch")

    def _rows_of(self, actions: DataFrame) -> DataFrame:
        return actions.withColumn("action_month", year_month("action_time"))


class DailyCountTable(ActionLoader):
    """The six action counts per day and candidate, from which every feature can be built.

    Late-arriving actions span all days, so merging them in place would rewrite the whole table.
    Instead, each batch appends partial counts, and ``read`` sums them.
    """

    MEASURES = (*COUNT_COLUMNS, "late_actions")
    LOG_BATCH = 0

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key_schema = (
            "action_day DATE, user_id BIGINT, sku_id BIGINT, cate INT, brand INT"
        )
        super().__init__(
            spark,
            folder,
            ", ".join([key_schema, *(f"{m} BIGINT" for m in self.MEASURES)]),
        )
        self._log_note = f"{folder}/_LOG"

    @classmethod
    def within(cls, spark: SparkSession, output_dir: str) -> "DailyCountTable":
        """Open the table under a job's output directory."""
        return cls(spark, f"{output_dir}/daily_counts")

    def covers(self, actions: DataFrame) -> bool:
        """Return whether the counts were initialized from this version of the action log."""
        stored_version = files.read_text_file(self.spark, self._log_note)
        return (
            stored_version is not None
            and stored_version == SourceVersion.of(actions).through()
        )

    def start_from(self, actions: DataFrame) -> None:
        """Build the base counts from the log if missing or stale, keeping incremental batches."""
        if not self.covers(actions):
            version = SourceVersion.of(actions).through()
            counts = daily_counts(actions, lit(0).cast("bigint").alias("late_actions"))
            files.write_text_file(self.spark, self._log_note, IN_PROGRESS)
            self.table.write(self.LOG_BATCH, self._laid_out(counts))
            files.write_text_file(self.spark, self._log_note, version)

    def read(self) -> DataFrame:
        """Return one row per day and candidate; ``late_actions`` counts its late-arriving lines."""
        return (
            self.as_actions()
            .groupBy("action_day", *CANDIDATE_KEY)
            .agg(*sum_columns(self.MEASURES))
        )

    def as_actions(self) -> DataFrame:
        """Return the unmerged partial counts, which feature operators accept instead of the log."""
        return self.table.read().drop("batch")

    def _rows_of(self, actions: DataFrame) -> DataFrame:
        return self._laid_out(daily_counts(actions, count("*").alias("late_actions")))

    @staticmethod
    def _laid_out(counts: DataFrame) -> DataFrame:
        """Add ``action_month`` and cluster rows by day so that date filters can skip row groups."""
        counts_with_month = counts.withColumn("action_month", year_month("action_day"))
        return counts_with_month.sortWithinPartitions("action_month", "action_day")


class DimensionTable:
    """A versioned user profile or product table. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        _, self.feed = FEEDS[table]
        self.versions = BatchTable(
            spark, f"{folder}/versions", f"{TABLES[table]}, outcome STRING"
        )
        self.quarantine = _get_quarantine_table(spark, folder, self.feed)

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial version if no version exists."""
        if not self.versions.numbers():
            self.versions.write(0, df.withColumn("outcome", lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert valid lines to create a new version, and quarantine the rest."""
        batch_number = _next_batch_number(self.versions)
        self.quarantine.write(batch_number, self.feed.rejected(lines))
        self.versions.write(
            batch_number, upsert(self.read(), self.feed.accepted(lines), self.feed.key)
        )

    def read(self) -> DataFrame:
        """Return the latest version, with each row's ``outcome`` from the merge that created it."""
        return self.versions.read(self.versions.numbers()[-1:]).drop("batch")


class ReviewTable:
    """Review snapshots partitioned by date. A merge overwrites only the affected partitions.

    Partition overwrites are not atomic, so merged partitions are staged first and the quarantine
    is written last. A staged batch with no quarantine batch was interrupted and is republished.
    """

    SCHEMA = f"{TABLES['comment_snapshots']}, outcome STRING"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/rows"
        self.staged = BatchTable(spark, f"{folder}/staged", self.SCHEMA)
        self.quarantine = _get_quarantine_table(spark, folder, REVIEW_FEED)

    def start_from(self, snapshots: DataFrame) -> None:
        """Initialize the table from ``snapshots`` unless it has already been written."""
        if not is_finished(self.spark, self.path):
            write_table(snapshots.withColumn("outcome", lit("kept")), self.path, "dt")

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert raw lines and return the full table with each row's ``outcome`` for this merge."""
        batch_number = _next_batch_number(self.quarantine)
        if batch_number in self.staged.numbers():
            self._publish(batch_number)
        updates = REVIEW_FEED.accepted(lines)
        is_affected = col("dt").isin(
            [row.dt for row in updates.select("dt").distinct().collect()]
        )
        self.staged.write(
            batch_number,
            upsert(self.read().filter(is_affected), updates, REVIEW_FEED.key),
        )
        self._publish(batch_number)
        self.quarantine.write(batch_number, REVIEW_FEED.rejected(lines))
        outcome = when(is_affected, col("outcome")).otherwise("kept")
        return self.read().withColumn("outcome", outcome)

    def read(self) -> DataFrame:
        """Return all snapshots, with each row's ``outcome`` from its partition's latest merge."""
        snapshots = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return snapshots.select(*get_column_names("comment_snapshots"), "outcome")

    def _publish(self, number: int) -> None:
        write_partitions(self.staged.read([number]).drop("batch"), self.path, "dt")
