"""Deterministic candidate splits that do not depend on input order or partitioning."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from ordercast.operators.ordering import with_row_number
from ordercast.schemas import CANDIDATE_KEY

Half = Literal["even", "odd"]


def with_stratified_halves(
    labelled_df: DataFrame, num_partitions: int = 0
) -> DataFrame:
    """Split the candidates of each cutoff and label into two halves, alternating in key order.

    Adds a zero-based ``class_position`` and ``half``. The halves are complementary and both
    preserve the class ratio. The sort uses ``num_partitions`` partitions, if given.
    """
    if "label" not in labelled_df.columns:
        raise ValueError(
            "halves keep the class ratio, so the candidates need a 'label' column"
        )
    numbered_df = with_row_number(
        labelled_df,
        "class_position",
        ["cutoff", "label"],
        CANDIDATE_KEY,
        start=0,
        tasks=num_partitions,
    )
    return numbered_df.withColumn(
        "half", expr("if(class_position % 2 = 0, 'even', 'odd')")
    )


def take_half(labelled_df: DataFrame, half: Half, num_partitions: int = 0) -> DataFrame:
    """Return one half from ``with_stratified_halves``, keeping only the input columns."""
    if half not in ("even", "odd"):
        raise ValueError(f"half must be 'even' or 'odd', not {half!r}")
    return (
        with_stratified_halves(labelled_df, num_partitions)
        .filter(col("half") == half)
        .select(*labelled_df.columns)
    )


def with_train_validation_split(
    df: DataFrame, validation_share: float, seed: int
) -> DataFrame:
    """Add ``side``: ``validation`` with probability ``validation_share``, otherwise ``train``.

    Rows are assigned by hashing the seed and the row key, so task retries produce the same split.
    """
    uniform_hash = xxhash64(lit(seed), "cutoff", *CANDIDATE_KEY) / 2.0**64 + 0.5
    split = when(uniform_hash < validation_share, "validation").otherwise("train")
    return df.withColumn("side", split)
