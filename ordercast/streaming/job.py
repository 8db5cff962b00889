"""Base class for streaming jobs, covering output location, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordercast.session import SETTINGS_LOCK, session_settings
from ordercast.sources import files

# State grows with key cardinality, so store it on disk. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one shared directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        # Streaming queries cannot adaptively coalesce shuffle partitions, so use one per core.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        defaults = {**STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": num_cores}
        settings = {
            key: self.spark.conf.get(key, default) for key, default in defaults.items()
        }
        with SETTINGS_LOCK, session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def has_started(self) -> bool:
        """Return whether a checkpoint exists to resume from."""
        return files.exists(self.spark, self.checkpoint)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, where Spark manages state."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""
