"""Exact column profiling with one scan per table.

Each table is unpivoted and counted by column and distinct value. Counts are partially aggregated
before the shuffle, so frequent values cause no skew and no column is processed by a single task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lit, nanvl
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from ordercast.operators.joins import LookupTable
from ordercast.session import materialize

# Value columns of the unpivoted table, one per type family, mapped to their SQL types.
VALUE_COLUMN_TYPES = {
    "whole": "BIGINT",
    "fraction": "DOUBLE",
    "moment": "TIMESTAMP_NTZ",
    "text": "STRING",
}


def _get_value_column(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, FractionalType):
        return "fraction"
    return "moment" if isinstance(data_type, DateType | TimestampNTZType) else "text"


def _unpivot(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column ``position`` and its value in a typed column."""
    target_cols = [_get_value_column(field.dataType) for field in df.schema]
    value_cols = [col for col in VALUE_COLUMN_TYPES if col in target_cols]
    stack_rows = []
    for position, (name, target) in enumerate(zip(df.columns, target_cols)):
        values = [
            f"CAST({name if col == target else 'NULL'} AS {VALUE_COLUMN_TYPES[col]})"
            for col in value_cols
        ]
        stack_rows.append(", ".join([str(position), *values]))
    return df.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").toDF(
        "position", *value_cols
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each column and value, including null."""
    unpivoted = _unpivot(df)
    # Add a zero-count null row per column so that an empty table's columns stay in the result.
    null_cols = [
        lit(None).cast(sql_type).alias(col)
        for col, sql_type in VALUE_COLUMN_TYPES.items()
    ]
    positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("position")
    placeholder_rows = positions.select(
        "position", *null_cols, lit(0).alias("row_count")
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(count("*").alias("row_count"))
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .select(
            lit(table_name).alias("table_name"),
            lit(df.columns)[F.col("position")].alias("column_name"),
            *VALUE_COLUMN_TYPES,
            "row_count",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and min/max for every column. NaN counts as null."""
    counts = reduce(
        DataFrame.union, [_count_values(name, df) for name, df in tables.items()]
    )
    is_null = " AND ".join(f"{col} IS NULL" for col in VALUE_COLUMN_TYPES)
    numeric_value = coalesce("fraction", F.col("whole").cast("double"))
    return (
        counts.withColumn("fraction", nanvl("fraction", lit(None).cast("double")))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(f"sum(if({is_null}, row_count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("moment").alias("min_time"),
            F.max("moment").alias("max_time"),
        )
    )


def _count_string_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and non-null value, with the value cast to a string."""
    string_casts = {
        field.name: F.col(field.name).cast("string")
        for field in df.schema
        if _get_value_column(field.dataType) != "whole"
    }
    value_text = coalesce("text", F.col("whole").cast("string")).alias("value_text")
    counts = _count_values(table_name, df.withColumns(string_casts))
    return counts.select("table_name", "column_name", value_text, "row_count").dropna()


def rank_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, share and frequency rank of every non-null value in every column.

    Ranks are computed over the distinct counts, at most sqrt(2N) for N rows, and joined back.
    This avoids sorting a high-cardinality column in a single task.
    """
    column_keys = ["table_name", "column_name"]
    counts_per_table = [_count_string_values(name, df) for name, df in tables.items()]
    counts = materialize(reduce(DataFrame.union, counts_per_table))
    column_window = Window.partitionBy(*column_keys)
    running_value_count = F.sum("tied").over(column_window.orderBy(desc("row_count")))
    non_null_count = F.sum(F.col("tied") * F.col("row_count")).over(column_window)
    ranks = (
        counts.groupBy(*column_keys, "row_count")
        .agg(count("*").alias("tied"))
        .withColumn("row_share", F.col("row_count") / non_null_count)
        .withColumn(
            "frequency_rank", (running_value_count - F.col("tied") + 1).cast("int")
        )
    )
    rank_lookup = LookupTable(ranks, [*column_keys, "row_count"], weight="tied")
    ranked = rank_lookup.attach(counts, spread_by=["value_text"], how="inner")
    return ranked.select(*counts.columns, "row_share", "frequency_rank")
