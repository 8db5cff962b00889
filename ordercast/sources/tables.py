"""Read source tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.schemas import SHOP_TABLES, TABLES, ShopTables


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table, retaining any ``action_month`` partition column for pruning."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user action log."""
    return read_table(spark, data_dir, "user_actions")


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the action log, user profiles, product catalogue and review snapshots."""
    return ShopTables(
        *(read_table(spark, data_dir, table_name) for table_name in SHOP_TABLES)
    )
