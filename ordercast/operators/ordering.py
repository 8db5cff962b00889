"""Exact row numbers and running totals within groups of any size.

A window function sends each group to a single task. Here the rows are range-partitioned by group
*and* sort keys instead, so that a large group spans many equally sized partitions. Each partition
is numbered independently, and one summary row per group and partition provides its offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordercast.functions.measures import sum_columns
from ordercast.operators.joins import LookupTable
from ordercast.session import materialize

SortOrder = Sequence[Column | str]


def _range_partition(
    df: DataFrame, group_cols: list[str], order_by: SortOrder, tasks: int = 0
) -> DataFrame:
    """Range-partition and sort rows, adding a partition id ``_slice`` and an increasing ``_serial``.

    Range bounds are sampled, so the result is materialized to keep readers and retries consistent.
    """
    keys = [*group_cols, *order_by]
    partitioned = (
        df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    )
    sorted_df = partitioned.sortWithinPartitions(*keys)
    id_exprs = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_exprs))


def _partition_offset(column: str, group_cols: list[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*group_cols).orderBy("_slice")) - col(
        column
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: list[str],
    order_by: SortOrder,
    *,
    start: int = 1,
    group_sums: Sequence[str] = (),
    tasks: int = 0,
) -> DataFrame:
    """Number the rows of each group consecutively from ``start``.

    Group columns must not be null, and ``order_by`` should leave no ties. For each column in
    ``group_sums``, its group total is added as ``group_<column>``.
    ``tasks`` sets the number of partitions; by default the session chooses it.
    """
    partitioned = _range_partition(df, group_cols, order_by, tasks)
    partition_stats = partitioned.groupBy("_slice", *group_cols).agg(
        count("*").alias("_rows"),
        F.min("_serial").alias("_first"),
        *sum_columns(group_sums),
    )
    totals = {
        f"group_{c}": F.sum(c).over(Window.partitionBy(*group_cols)) for c in group_sums
    }
    offsets = partition_stats.withColumns(
        {
            "_shift": start + _partition_offset("_rows", group_cols) - col("_first"),
            **totals,
        }
    ).select("_slice", *group_cols, "_rows", "_shift", *totals)
    offset_lookup = LookupTable(offsets, ["_slice", *group_cols], weight="_rows")
    return offset_lookup.attach(
        partitioned, spread_by=["_serial"], how="inner", tasks=tasks
    ).select(*df.columns, (col("_serial") + col("_shift")).alias(output_col), *totals)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: list[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned = _range_partition(df, group_cols, order_by)
    offsets = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(*sum_columns([value_col]))
        .select(
            "_slice",
            *group_cols,
            _partition_offset(value_col, group_cols).alias("_carried"),
        )
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy("_slice", *group_cols).orderBy("_serial")
    )
    return partitioned.join(offsets, ["_slice", *group_cols]).select(
        *df.columns, (col("_carried") + local_total).alias(output_col)
    )
