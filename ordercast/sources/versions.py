"""Detect source file changes and reuse derived tables while their sources are unchanged."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, regexp_extract, xxhash64

from ordercast.sources import files
from ordercast.sources.parquet import write_cutoffs, write_table

STATE_FILE = "_STATE"
IN_PROGRESS = "in progress"


@dataclass(frozen=True)
class SourceVersion:
    """A digest of source file paths, sizes and modification times, computed without reading rows.

    Tables partitioned by month or date are hashed per month, so adding a month does not change the
    version of earlier ones. DataFrames that are not backed by files have no version.
    """

    by_month: Mapping[str, int]

    @classmethod
    def of(cls, *dfs: DataFrame) -> "SourceVersion":
        """Compute the version of the given DataFrames' input files."""
        uris = sorted({uri for df in dfs for uri in df.inputFiles()})
        if not uris:
            return cls({})
        month = regexp_extract(
            "path", r"/(?:action_month|dt)=(\d{4}-\d\d)[-\d]*/[^/]*$", 1
        )
        files_df = files.list_files(
            dfs[0].sparkSession, [files.uri_to_path(uri) for uri in uris]
        )
        digests_df = files_df.groupBy(month).agg(
            bit_xor(xxhash64("path", "length", "modified"))
        )
        return cls(dict(digests_df.collect()))

    def through(self, last_day: date = date.max) -> str:
        """Return the digest of files that may contain rows up to and including ``last_day``."""
        digests = (
            digest
            for month, digest in self.by_month.items()
            if month <= f"{last_day:%Y-%m}"
        )
        return f"{reduce(xor, digests, 0) % 2**64:016x}"


def get_or_build_table(
    spark: SparkSession,
    path: str,
    schema: str,
    state: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Read the table at ``path``, building it first unless a completed build matches ``state``."""
    state_path = f"{path}/{STATE_FILE}"
    if files.read_text_file(spark, state_path) != state:
        df = build()
        files.write_text_file(spark, state_path, IN_PROGRESS)
        write_table(df, path)
        files.write_text_file(spark, state_path, state)
    return spark.read.schema(schema).parquet(path)


def get_or_build_cutoffs(
    spark: SparkSession,
    path: str,
    schema: str,
    states: Mapping[date, str],
    build: Callable[[list[date]], DataFrame],
    rebuild: Sequence[date] = (),
) -> DataFrame:
    """Like ``get_or_build_table``, but per cutoff partition. Stale ones are rebuilt together."""
    partition_dirs = {cutoff: f"{path}/cutoff={cutoff}" for cutoff in sorted(states)}
    state_paths = {
        cutoff: f"{folder}/{STATE_FILE}" for cutoff, folder in partition_dirs.items()
    }
    stale_cutoffs = [
        cutoff
        for cutoff, state_path in state_paths.items()
        if cutoff in rebuild
        or files.read_text_file(spark, state_path) != states[cutoff]
    ]
    if stale_cutoffs:
        df = build(stale_cutoffs)
        for cutoff in stale_cutoffs:
            files.write_text_file(spark, state_paths[cutoff], IN_PROGRESS)
        write_cutoffs(df, path, stale_cutoffs)
        for cutoff in stale_cutoffs:
            files.write_text_file(spark, state_paths[cutoff], states[cutoff])
    stored_df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs.values())
    )
    return stored_df.selectExpr("cutoff", "* EXCEPT (cutoff)")
