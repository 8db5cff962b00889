"""Replay stored data through a streaming job to bring its tables up to date.

An interrupted replay resumes from the job's checkpoint on the next run.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from ordercast.schemas import TABLES
from ordercast.session import materialize
from ordercast.sources import files
from ordercast.sources.parquet import BatchTable, is_finished, write_table
from ordercast.sources.tables import read_table, table_path
from ordercast.streaming.job import StreamJob

# Below this row count, per-file overhead outweighs the benefit of parallel reads.
MIN_FILE_ROWS = 50_000

# By default, Spark ignores new files that are over a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# A span is one file's row range within a delivery (micro-batch). ``position`` orders the spans.
SPAN_SCHEMA = (
    "delivery BIGINT, position BIGINT, file_name STRING, length BIGINT, "
    "first_row BIGINT, end_row BIGINT"
)


def replay_table(
    job: StreamJob, data_dir: str, table_name: str, num_batches: int
) -> DataFrame:
    """Stream a source table's unprocessed files through the job and return its result.

    The full table yields at least ``num_batches`` micro-batches, oldest files first. Micro-batches
    read whole files, so a table that initially has too few is split into smaller files, staged in
    the job's directory with rows unchanged. Files added to it later are split too. Each file is
    processed once, tracked by name; the job fails if a processed file has changed size.
    """
    spark = job.spark
    source_path = table_path(data_dir, table_name)
    staging_table = BatchTable(spark, f"{job.folder}/pieces", TABLES[table_name])
    manifest = BatchTable(
        spark, f"{job.folder}/taken", "file_name STRING, length BIGINT"
    )
    batch_id = len(manifest.numbers())
    source_df = read_table(spark, data_dir, table_name)
    should_split = bool(staging_table.numbers()) or (
        batch_id == 0 and len(source_df.inputFiles()) <= num_batches
    )

    files_df = files.list_files_with_names(spark, source_path)
    new_files_df = (
        _find_unprocessed_files(files_df, manifest.read()) if batch_id else files_df
    )
    if should_split and (
        paths := [
            files.escape_glob(row.path) for row in new_files_df.select("path").collect()
        ]
    ):
        new_rows_df = spark.read.schema(TABLES[table_name]).parquet(*paths)
        rows_per_batch = ceil(new_rows_df.count() / num_batches)
        rows_per_core = max(
            rows_per_batch // spark.sparkContext.defaultParallelism, MIN_FILE_ROWS
        )
        staging_table.write(
            batch_id, new_rows_df, maxRecordsPerFile=min(rows_per_batch, rows_per_core)
        )
    # Commit the manifest first so the stream never reads staged files that a restart would rewrite.
    if batch_id == 0 or not new_files_df.isEmpty():
        manifest.write(batch_id, new_files_df)

    reader = spark.readStream.schema(source_df.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if staging_table.numbers():
        source_path = staging_table.path
        source_df = staging_table.read()
        reader = reader.schema(TABLES[table_name]).option("recursiveFileLookup", True)
    files_per_batch = max(len(source_df.inputFiles()) // num_batches, 1)
    job.catch_up(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    )
    return job.read()


def _find_unprocessed_files(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    new_files_df = materialize(
        files_df.join(manifest_df, ["file_name", "length"], "left_anti")
    )
    if modified_file := new_files_df.join(
        manifest_df, "file_name", "left_semi"
    ).first():
        raise ValueError(
            f"{modified_file.path} has changed since it was streamed; add rows as new files"
        )
    return new_files_df


def replay_by_arrival(
    job: StreamJob, data_dir: str, table_name: str, num_batches: int
) -> DataFrame:
    """Like ``replay_table``, for jobs whose result depends on arrival order.

    Rows are ordered by file name (natural sort), then by position within the file. Unprocessed
    files are split into at most ``num_batches`` contiguous row ranges, and each range is streamed
    before the next is written. The order is independent of file modification times and of how
    Spark partitions the scan.
    """
    spark = job.spark
    inbox_dir = f"{job.folder}/inbox"
    files_df = materialize(
        files.list_files_with_names(spark, table_path(data_dir, table_name))
    )
    source_df = read_table(spark, data_dir, table_name)
    manifest = BatchTable(spark, f"{job.folder}/taken", SPAN_SCHEMA)

    new_files = _find_unprocessed_files(files_df, manifest.read()).collect()
    is_new = col("_metadata.file_path").isin([file.uri for file in new_files])
    row_counts = dict(
        source_df.filter(is_new).groupBy("_metadata.file_path").count().collect()
    )
    # Save the spans before streaming so a restart reuses them even if ``num_batches`` changes.
    if row_counts:
        next_batch_id = manifest.read().select("delivery").dropna().distinct().count()
        spans = list(
            _split_into_spans(
                new_files, row_counts, num_batches, first_delivery=next_batch_id
            )
        )
        manifest.write(
            len(manifest.numbers()),
            spark.createDataFrame(spans, SPAN_SCHEMA).coalesce(1),
        )

    uris_by_name = dict(files_df.select("file_name", "uri").collect())
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    last_started_id = len(files.list_names(spark, inbox_dir)) - 1
    pending_spans = sorted(
        manifest.read().filter(col("delivery") >= last_started_id).collect()
    )
    for batch_id, spans in groupby(pending_spans, lambda span: span.delivery):
        if not is_finished(spark, f"{inbox_dir}/{batch_id}"):
            write_table(
                source_df.filter(_is_in_spans(list(spans), uris_by_name)),
                f"{inbox_dir}/{batch_id}",
            )
        job.catch_up(reader.parquet(f"{inbox_dir}/*"))
    return job.read()


def _split_into_spans(
    new_files: list[Row],
    row_counts: dict[str, int],
    num_batches: int,
    first_delivery: int,
) -> Iterator[tuple]:
    """Split files into row ranges matching ``SPAN_SCHEMA``. ``row_counts`` is keyed by file URI."""
    rows_per_batch = ceil(sum(row_counts.values()) / num_batches)
    position = 0
    for file in sorted(new_files, key=lambda file: _natural_sort_key(file.file_name)):
        start, row_count = 0, row_counts.get(file.uri, 0)
        while start < row_count:
            batch_index, batch_offset = divmod(position, rows_per_batch)
            end = min(start + rows_per_batch - batch_offset, row_count)
            yield first_delivery + batch_index, position, file.file_name, file.length, start, end
            start, position = end, position + end - start


def _natural_sort_key(name: str) -> tuple[list, str]:
    parts = re.split("([0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], name


def _is_in_spans(spans: list[Row], uris_by_name: dict[str, str]) -> Column:
    """Build a row predicate for consecutive spans. Only the first and last may be partial files."""
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    span_uris = [uris_by_name[span.file_name] for span in spans]
    at_or_after_start = (file_path != span_uris[0]) | (row_index >= spans[0].first_row)
    before_end = (file_path != span_uris[-1]) | (row_index < spans[-1].end_row)
    return file_path.isin(span_uris) & at_or_after_start & before_end


def replay_in_order(job: StreamJob, batch_dfs: Sequence[DataFrame]) -> DataFrame:
    """Stream each DataFrame as one micro-batch, for jobs whose result depends on arrival order."""
    for batch_id, batch_df in enumerate(batch_dfs):
        batch_dir = f"{job.folder}/inbox/{batch_id}"
        if not is_finished(job.spark, batch_dir):
            write_table(batch_df, batch_dir)
        job.catch_up(
            job.spark.readStream.schema(batch_df.schema).parquet(
                f"{job.folder}/inbox/*"
            )
        )
    return job.read()
