"""File utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, unix_millis, when


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded, glob-escaped path."""
    return escape_glob(unquote(uri))


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively list files with their ``path``, ``uri``, ``length`` and ``modified`` time.

    Hidden and empty files are skipped, as in Spark's readers. File contents are not read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    modified = unix_millis("modificationTime").alias("modified")
    return files_df.select(
        "path", col("_metadata.file_path").alias("uri"), "length", modified
    )


def list_files_with_names(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``list_files`` output with each path relative to ``directory`` as ``file_name``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    root = f"{fs.makeQualified(hadoop_path).toString()}/"
    path = col("path")
    file_name = when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(
        path
    )
    return list_files(spark, directory).withColumn("file_name", file_name)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
