"""Semi joins and anti joins against a key table that shuffle as few wide rows as possible.

The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. A row
whose bit is unset cannot match any key and is resolved map-side; only the remaining rows go through
the exact join. With very many keys the bitmap saturates and this degrades to a plain shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the bitmap, each holding one 64-bit word.
BITMAP_WORDS = 1 << 19


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, a materialized table containing only the join column."""
    return (
        _filter_by_bitmap(df, keys, is_set=True)
        .join(keys, keys.columns, "left_semi")
        .to(df.schema)
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes, including those with a null key."""
    false_positives = _filter_by_bitmap(df, keys, is_set=True).join(
        keys, keys.columns, "left_anti"
    )
    return _filter_by_bitmap(df, keys, is_set=False).unionByName(false_positives)


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key.cast("long"))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), mask


def _filter_by_bitmap(df: DataFrame, keys: DataFrame, *, is_set: bool) -> DataFrame:
    (key,) = keys.columns
    word_idx, mask = _bitmap_position(col(key))
    bitmap = (
        keys.groupBy(word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .alias("bitmap")
    )
    word_idx, mask = _bitmap_position(col(f"wide.{key}"))
    might_match = coalesce(col("bitmap.bits").bitwiseAND(mask) != 0, lit(False))
    joined = df.alias("wide").join(
        broadcast(bitmap), word_idx == col("bitmap.word"), "left"
    )
    return joined.filter(might_match == is_set).select("wide.*")
