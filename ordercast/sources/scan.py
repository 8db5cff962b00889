"""Apply user-supplied pandas transformations during a table scan."""

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ordercast.shipping import distribute_package


def map_batches(
    df: DataFrame,
    transform: Callable[..., pd.DataFrame] | None = None,
    kwargs: Mapping | None = None,
) -> DataFrame:
    """Apply ``transform(batch, **kwargs)`` to each batch of rows on the executors.

    The transform may drop, add or modify rows, but must preserve the schema and must not depend on
    batch boundaries. Integers use pandas nullable dtypes, so nulls never coerce IDs to floats.
    If ``transform`` is None, ``df`` is returned unchanged. Logic that can be written with column
    expressions runs faster through ``DataFrame.transform``.
    """
    if transform is None:
        return df
    distribute_package(df.sparkSession)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nullable_dtypes = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}
        for batch in batches:
            pdf = transform(
                batch.to_pandas(types_mapper=nullable_dtypes.get), **(kwargs or {})
            )
            if len(pdf):
                yield pa.RecordBatch.from_pandas(
                    pdf, batch.schema, preserve_index=False
                )

    return df.mapInArrow(transform_batches, df.schema)
