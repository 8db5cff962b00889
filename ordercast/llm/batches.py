"""Apply vectorised functions to a text column in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordercast.shipping import distribute_package

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * SLICE_BYTES


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to workers and limit the Arrow batch size unless already configured.

    A batch of long texts has several off-heap copies, in both the JVM and Python.
    """
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    adds: str,
    *,
    keep: Sequence[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """Apply ``compute`` to ``column`` and append the results to the ``keep`` columns (default all).

    ``compute`` receives complete texts and returns one column per field of the DDL schema ``adds``.
    Nulls are passed as empty strings and invalid UTF-8 bytes as U+FFFD. An added column replaces
    any input column with the same name.
    """
    prepare_workers(rows.sparkSession)
    added_schema = StructType.fromDDL(adds)
    added_names = {name.lower() for name in added_schema.names}
    keep_cols = [
        n
        for n in (rows.columns if keep is None else keep)
        if n.lower() not in added_names
    ]
    input_cols = keep_cols if column in keep_cols else [*keep_cols, column]
    input_df = rows.select(
        *("`" + name.replace("`", "``") + "`" for name in input_cols)
    )
    schema = StructType(
        [*input_df.schema.fields[: len(keep_cols)], *added_schema.fields]
    )
    text_idx = input_cols.index(column)
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _iter_slice_bounds(batch.column(text_idx)):
                chunk = batch.slice(start, stop - start)
                results = map(
                    pa.array,
                    compute(_sanitize_utf8(chunk.column(text_idx))),
                    added_types,
                )
                yield pa.record_batch(
                    [*chunk.columns[: len(keep_cols)], *results], names=schema.names
                )

    renamed_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_cols))))
    return renamed_df.mapInArrow(process_batches, schema)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths) // SLICE_BYTES
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)])


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    # Arrow 23 widens the offsets of a sliced array incorrectly, so copy the slice into a new array
    # before casting.
    raw = pa.concat_arrays([texts]).cast(pa.large_binary()).fill_null(b"")
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in raw.to_pylist()]
        return pa.array(sanitized, pa.large_string())
