"""Partition sizing for wide rows, based on their estimated size in memory.

Adaptive query execution sizes partitions by compressed shuffle bytes. Rows of counts are mostly
zeros and are many times larger in a hash table or a sort, so they are sized by row count instead.
Passing ``tasks=0`` leaves partitioning to the session. The partition count never affects results.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# Target in-memory size per task when a table reaches the upper bound on its row count.
TASK_BYTES = 512 * 2**20
VALUE_BYTES = 8


def estimate_num_partitions(spark: SparkSession, row_count: int, columns: int) -> int:
    """Estimate partitions for up to ``row_count`` rows, as a multiple of the cores; 0 if one suffices."""
    min_partitions = ceil(row_count * columns * VALUE_BYTES / TASK_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * ceil(min_partitions / num_cores) if min_partitions > 1 else 0


def repartition_by_keys(df: DataFrame, tasks: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions. No-op if ``tasks`` is 0."""
    return df.repartition(tasks, *keys) if tasks else df
