"""Test helpers for building small DataFrames, running DuckDB queries and comparing results."""

import itertools
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, udf

from ordercast.schemas import TABLES
from tests.datasets import make_arrow_table

# Disable auto-broadcast joins and partition coalescing so small inputs get large-table plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stopped(Exception):
    """Simulates a job being killed mid-run."""


def fail_after(func: Callable, num_calls: int = 1) -> Callable:
    """Wrap ``func`` to run normally, then raise ``Stopped`` once ``num_calls`` calls complete."""
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        if next(counter) >= num_calls:
            raise Stopped

    return wrapper


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory; fail if there are none."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes
    return mtimes


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of a source table."""
    schema = TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> list:
    """Sort by exact values first so that floating-point rounding does not affect row order."""
    exact_values = [
        value
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return [repr(exact_values), repr(row)]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in _as_arrow(result).columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; (found, wanted): {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def track_scanned_rows(actions_df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same actions and an accumulator that counts the rows read across all scans."""
    rows_scanned = actions_df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    return actions_df.filter(count_row_udf()), rows_scanned


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
