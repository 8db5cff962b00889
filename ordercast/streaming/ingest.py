"""Streaming ingestion of raw action lines."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.sources.loaders import ActionTable
from ordercast.streaming.job import StreamJob


class ActionIngest(StreamJob):
    """Appends valid lines to a typed table partitioned by month and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.actions = ActionTable(spark, folder)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.actions.write_batch(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.actions.read()
