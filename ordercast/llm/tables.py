"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``, a numeric array."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
