"""Idempotent Parquet writes that are safe to retry after a failure."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ordercast.sources import files


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed ``write_table``."""
    return files.exists(spark, f"{path}/_SUCCESS")


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Overwrite the entire table and write a ``_SUCCESS`` marker."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**options)
        .partitionBy(list(partition_by))
        .parquet(path)
    )


def write_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_cutoffs(rows: DataFrame, path: str, cutoffs: Sequence[date]) -> None:
    """Overwrite the cutoff partitions in ``rows``, truncating any of ``cutoffs`` with no rows."""
    spark = rows.sparkSession
    partition_dirs = [f"{path}/cutoff={cutoff}" for cutoff in cutoffs]
    previous_files = {
        directory: files.list_names(spark, directory) for directory in partition_dirs
    }
    write_partitions(rows, path, "cutoff")
    for directory, file_names in previous_files.items():
        # Dynamic overwrite skips partitions with no incoming rows, so truncate them explicitly.
        if file_names == files.list_names(spark, directory) and files.exists(
            spark, directory
        ):
            write_table(rows.drop("cutoff").limit(0), directory)


def _read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire table and read it back."""
    write_table(rows, path)
    return _read_with_schema_of(rows, path)


def write_and_read_cutoffs(
    rows: DataFrame, path: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Call ``write_cutoffs`` and read back the given cutoffs, or all if ``cutoffs`` is empty."""
    write_cutoffs(rows, path, cutoffs)
    stored_df = _read_with_schema_of(rows, path)
    return stored_df.filter(col("cutoff").isin(*cutoffs)) if cutoffs else stored_df


@dataclass(frozen=True)
class BatchTable:
    """A table written in numbered batches, each in its own ``batch=<number>`` partition.

    Reusing a batch number overwrites that batch, so retries never create duplicates. Readers see
    only committed batches, so partial output from an interrupted write is never visible.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def write(self, batch_number: int, rows: DataFrame, **options: object) -> None:
        """Write or overwrite one batch."""
        columns = StructType.fromDDL(self.schema).names
        write_table(
            rows.select(*columns),
            self._folder(batch_number),
            *self.partition_by,
            **options,
        )

    def is_finished(self, batch_number: int) -> bool:
        """Return whether the batch has been committed."""
        return is_finished(self.spark, self._folder(batch_number))

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(self.newest_first())

    def newest_first(self) -> Iterator[int]:
        """Iterate over committed batch numbers, newest first, checking each only when needed."""
        names = files.list_names(self.spark, self.path)
        batch_numbers = sorted(
            (int(name.removeprefix("batch=")) for name in names), reverse=True
        )
        return filter(self.is_finished, batch_numbers)

    def read(self, batch_numbers: list[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_numbers = self.numbers() if batch_numbers is None else batch_numbers
        schema = f"{self.schema}, batch BIGINT"
        if not batch_numbers:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_numbers)).select(
            *StructType.fromDDL(schema).names
        )

    def _folder(self, batch_number: int) -> str:
        return f"{self.path}/batch={batch_number}"
