"""Spark session helpers and shared temporary storage that survives executor loss."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# SQL settings are session-wide, so threads that temporarily override them must hold this lock.
SETTINGS_LOCK = threading.Lock()

# The concurrent writer limit is set for a whole write. A separate lock avoids blocking other jobs.
_OPEN_FILES_LOCK = threading.Lock()


def get_session(app_name: str = "ordercast") -> SparkSession:
    """Get or create the Spark session. Master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ordercast-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() <= sys.maxsize:
        return checkpointed_df
    # A checkpoint inherits its size estimate, and joins multiply estimates. In a loop the estimate
    # would soon have millions of digits and stall the planner, so discard unrealistic statistics.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool and return their results in order.

    Useful when each step is a sequence of short Spark jobs that would leave cores idle.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Enable concurrent partition writers. A task sorts only beyond the ``open_files`` limit."""
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}
    with _OPEN_FILES_LOCK, session_settings(spark, settings):
        yield
