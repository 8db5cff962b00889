"""Data quality reports for raw input lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    replace,
    when,
)

from ordercast.functions.dates import year_month
from ordercast.sources.feeds import ACTION_FEED, Feed

REASON_COLUMNS = {
    "blank": "blank_lines",
    "header": "header_lines",
    "bad_shape": "bad_shape",
    "bad_time": "bad_time",
    "bad_number": "bad_number",
}


def count_validation_results(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Count lines by file and validation status (``accepted`` or a rejection reason)."""
    status = coalesce("reason", lit("accepted")).alias("verdict")
    return (
        feed.classify(lines_df)
        .groupBy("file_name", status)
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def validate_action_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by status, plus accepted lines that are misfiled or duplicated.

    Identical lines are grouped first, so each distinct line in a file is parsed only once.
    """
    distinct_lines_df = lines_df.groupBy("file_name", "raw_line").agg(
        count("*").alias("copies")
    )
    copies, reason = col("copies"), col("reason")
    is_accepted = reason.isNull()
    month_tag = format_string("_%s_", replace(year_month("action_time"), lit("-")))
    conditions = {
        **{column: reason == name for name, column in REASON_COLUMNS.items()},
        "accepted": is_accepted,
        "misfiled": is_accepted & ~col("file_name").contains(month_tag),
    }
    return (
        ACTION_FEED.classify(distinct_lines_df)
        .groupBy("file_name")
        .agg(
            F.sum(copies).alias("line_count"),
            *[
                F.sum(when(conditions[name], copies).otherwise(0)).alias(name)
                for name in conditions
            ],
            F.sum(when(is_accepted, copies - 1).otherwise(0)).alias("repeated"),
        )
    )
