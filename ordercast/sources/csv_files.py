"""Read CSV files with headers as raw lines for validation, or directly as typed DataFrames."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from ordercast.functions.dates import year_month
from ordercast.functions.fields import strip_fraction
from ordercast.operators.joins import materialize_for_join
from ordercast.operators.ordering import with_running_total
from ordercast.operators.periods import filter_date_range
from ordercast.schemas import TABLES
from ordercast.session import materialize, unsorted_writes
from ordercast.sources import files
from ordercast.sources.feeds import ACTION_FEED, Feed
from ordercast.sources.parquet import create_empty_df

MONTH_PARTITION_FORMAT = "action_month=%Y-%m"

# With a single writer, a task would have to buffer and sort all of its rows by month.
_MAX_CONCURRENT_WRITERS = 120


def _decode_uri(col_name: str) -> Column:
    return url_decode(replace(col(col_name), lit("+"), lit("%2B")))


def _natural_sort_key(name: Column) -> Column:
    """Zero-pad digit sequences to a fixed width so that ``_10`` sorts after ``_2``."""
    padded = regexp_replace(name, "([0-9]+)", "0" * 20 + "$1")
    return regexp_replace(padded, "0*([0-9]{20})", "$1")


def read_lines(
    spark: SparkSession, paths: str | list[str], feed: Feed, *, after_line_id: int = 0
) -> DataFrame:
    """Read files or directories as raw lines, numbered by file path and position in the file.

    Paths use natural sort order, so embedded numbers compare numerically.
    """
    return read_lines_with_location(spark, paths, feed, after_line_id).drop(
        "uri", "line_number"
    )


def read_lines_with_location(
    spark: SparkSession, paths: str | list[str], feed: Feed, after_line_id: int
) -> DataFrame:
    """Read lines as in ``read_lines``, adding the source file ``uri`` and 1-based ``line_number``.

    Large files are read in parallel blocks. Each block is numbered independently and then offset
    by the number of lines in the preceding blocks.
    """
    block_keys = ["uri", "file_block_start"]
    lines = materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("uri"),
            "_metadata.file_block_start",
            _decode_uri("_metadata.file_name").alias("file_name"),
            monotonically_increasing_id().alias("serial"),
            col("value")
            .cast("binary" if feed.encoding else "string")
            .alias(feed.raw_column),
        )
    )
    blocks = lines.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    block_id = xxhash64(*block_keys).alias("block_id")
    sort_keys = [_natural_sort_key(_decode_uri("uri")), *block_keys]
    file_offset = F.min(col("through") - col("size")).over(Window.partitionBy("uri"))
    block_offsets = with_running_total(blocks, "through", "size", [], sort_keys).select(
        block_id, expr("through - last AS shift"), file_offset.alias("before_file")
    )
    return (
        lines.select("*", block_id)
        .join(materialize_for_join(block_offsets), "block_id")
        .selectExpr(
            f"serial + shift + {after_line_id:d} AS line_id",
            "file_name",
            feed.raw_column,
            "uri",
            "serial + shift - before_file AS line_number",
        )
    )


def split_into_lines(exports: DataFrame, feed: Feed) -> DataFrame:
    """Split files (``file_id``, ``file_name``, ``content``) into lines numbered by ``file_id``.

    As in ``read_lines``, lines end at LF, CRLF or CR, and a leading byte order mark is dropped.
    """
    # Latin-1 maps bytes to characters one-to-one, so the round trip is lossless for any encoding.
    text = regexp_replace(decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    lines = regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"))
    raw_bytes = encode("line", "ISO-8859-1")
    exploded_df = exports.select(
        "file_id", "file_name", posexplode(lines).alias("place", "line")
    )
    return exploded_df.select(
        (col("file_id").cast("decimal(20)") * 2**31 + col("place")).alias("line_id"),
        "file_name",
        (
            raw_bytes if feed.encoding else make_valid_utf8(raw_bytes.cast("string"))
        ).alias(feed.raw_column),
    )


def read_csv(spark: SparkSession, paths: str | list[str], feed: Feed) -> DataFrame:
    """Read trusted UTF-8 exports as a typed DataFrame, failing fast on malformed values.

    IDs and codes are read as strings and cast afterwards, because exports write ``17.0`` for 17,
    which Spark's CSV reader cannot parse as an integer.
    """
    if feed.encoding:
        raise ValueError(
            f"{feed.encoding} files are read with read_lines and Feed.accepted"
        )
    column_defs = [
        f"{f.name} {'STRING' if f.is_whole_number else f.sql_type}" for f in feed.fields
    ]
    df = spark.read.csv(
        paths, schema=", ".join(column_defs), header=True, mode="FAILFAST"
    )
    integer_fields = [field for field in feed.fields if field.is_whole_number]
    return df.withColumns(
        {f.name: strip_fraction(col(f.name)).cast(f.sql_type) for f in integer_fields}
    )


def write_monthly_actions(actions: DataFrame, output_dir: str) -> None:
    """Write actions as CSV with headers in the action feed format, partitioned by month.

    Concurrent writers avoid a sort unless a single task writes ten years of monthly partitions.
    """
    columns = [
        col(f.name).cast("string").alias(f.heading or f.name)
        for f in ACTION_FEED.fields
    ]
    export_df = actions.select(
        *columns, year_month("action_time").alias("action_month")
    )
    with unsorted_writes(actions.sparkSession, _MAX_CONCURRENT_WRITERS):
        export_df.write.partitionBy("action_month").csv(output_dir, header=True)


def read_monthly_actions(
    spark: SparkSession,
    input_dir: str,
    start: date,
    end: date,
    month_format: str = MONTH_PARTITION_FORMAT,
) -> DataFrame:
    """Read actions in ``[start, end)`` without ``model_id``, pruning months outside the range.

    ``month_format`` is the ``strftime`` pattern for a month's file or subdirectory, such as
    ``actions_%Y%m.csv``.
    """
    days = (start + timedelta(offset) for offset in range((end - start).days))
    month_paths = sorted({f"{input_dir}/{day.strftime(month_format)}" for day in days})
    paths = [path for path in month_paths if files.exists(spark, path)]
    if not paths:
        return create_empty_df(spark, TABLES["user_actions"]).drop("model_id")
    return filter_date_range(read_csv(spark, paths, ACTION_FEED), start, end).drop(
        "model_id"
    )
