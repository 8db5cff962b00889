"""Small helpers shared by the models."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, isnan, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build an assembler that combines the columns, in order and unscaled, into ``features``."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def with_dense_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a dense ``features`` vector. As with ``build_assembler``, null or NaN raises an error.

    VectorAssembler stores mostly-zero rows as sparse vectors, forcing a search at every tree node.
    """
    array_df = df.withColumn(
        "features", array(*[col(c).cast("double") for c in feature_cols])
    )
    has_missing = exists("features", lambda value: value.isNull() | isnan(value))
    check = when(has_missing, raise_error("a feature is null or NaN"))
    return array_df.withColumn(
        "features", array_to_vector(check.otherwise(col("features")))
    )


def with_log_counts(
    df: DataFrame, count_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add ``ln(1 + n)`` for each count column and return the DataFrame and new column names."""
    log_cols = [f"log_{c}" for c in count_cols]
    return (
        df.selectExpr(
            "*", *[f"log1p({c}) AS {name}" for c, name in zip(count_cols, log_cols)]
        ),
        log_cols,
    )


def order_probability() -> Column:
    """Extract the probability of label 1 from a classifier's output."""
    return vector_to_array("probability")[1]


def build_model_report(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame of metrics for a fitted model, such as its loss per iteration."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
