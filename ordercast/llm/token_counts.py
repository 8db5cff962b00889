"""Token counting with a digest-keyed cache, so each text is tokenized only once per tokenizer.

Joins carry only digests. Texts are re-read only for distinct cache misses, and most are processed
without a shuffle.
"""

import hashlib
import json
import math
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from ordercast.llm.batches import map_texts
from ordercast.llm.bpe import token_ids
from ordercast.llm.selection import semi_join_keys, anti_join_keys
from ordercast.llm.transducer import MergeTransducer
from ordercast.llm.vocabulary import Vocabulary
from ordercast.operators.joins import LookupTable
from ordercast.session import materialize
from ordercast.sources import files
from ordercast.sources.parquet import create_empty_df

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}), 0x100)
}


@dataclass(frozen=True)
class CountCache:
    """Append-only Parquet cache of token counts for one tokenizer version.

    Each row is valid independently of the others, so partial or concurrent runs are safe.
    """

    spark: SparkSession
    path: str

    @classmethod
    def of(
        cls, spark: SparkSession, cache_dir: str, vocabulary: Vocabulary
    ) -> "CountCache":
        """Return the cache partition for this vocabulary and the installed library version."""
        library = LIBRARIES[vocabulary.suffix]
        cache_key = f"{library} {version(library)} {vocabulary.digest}"
        return cls(
            spark,
            f"{cache_dir}/tokenizer={hashlib.sha256(cache_key.encode()).hexdigest()}",
        )

    def read(self) -> DataFrame:
        """Read the cached ``n_tokens``, deduplicated by ``digest``."""
        schema = "digest binary, n_tokens long"
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        cached = self.spark.read.schema(schema).parquet(self.path)
        return cached.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        """Append distinct token counts to the cache."""
        counts.select("digest", "n_tokens").distinct().write.mode("append").parquet(
            self.path
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    ``tokenizer_path`` is a ``tokenizers`` .json or a ``sentencepiece`` .model file. No special
    tokens, truncation or padding are applied. Normalisation does not affect tokenization: null
    becomes the empty string and invalid UTF-8 becomes U+FFFD. Other columns are ignored. Texts of
    any length are counted in full, and empty input returns no rows.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    if vocabulary.suffix not in LIBRARIES:
        raise ValueError(f"a tokenizer file ends in one of {', '.join(LIBRARIES)}")
    cache = CountCache.of(docs.sparkSession, cache_dir, vocabulary)
    normalised = docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("row_key"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(normalised.select("doc_id", "row_key", _digest(), n_bytes))
    unique_digests = digests.groupBy("digest").agg(
        F.min("row_key").alias("row_key"), count("*").alias("copies")
    )
    misses = materialize(
        unique_digests.join(cache.read(), "digest", "left_anti").select("row_key")
    )
    if not misses.isEmpty():
        uncached_docs = _select_distinct_misses(normalised, digests, misses)
        cache.append(
            map_texts(
                uncached_docs.select(_digest(), "text"),
                lambda batch: [counter(vocabulary)(batch)],
                "n_tokens long",
                keep=["digest"],
            )
        )
    counts = unique_digests.drop("row_key").join(cache.read(), "digest")
    joined = LookupTable(counts, ["digest"], weight="copies").attach(
        digests, spread_by=["doc_id"]
    )
    return joined.select("doc_id", "n_bytes", "n_tokens")


def _select_distinct_misses(
    docs: DataFrame, digests: DataFrame, misses: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``docs`` whose ``row_key`` is in ``misses``.

    Only the smaller set of texts, selected or excluded, goes through a join, and only known
    duplicates are shuffled for deduplication.
    """
    miss_flags = misses.withColumn("missed", lit(True))
    keys = materialize(
        digests.groupBy("row_key")
        .count()
        .join(miss_flags, "row_key", "left")
        .fillna(False)
    )
    is_unique_miss = expr("missed AND count = 1")
    is_duplicate_miss = expr("missed AND count > 1")
    n_unique_misses, n_duplicate_misses, n_keys = keys.agg(
        count_if(is_unique_miss), count_if(is_duplicate_miss), count("*")
    ).first()
    if 2 * n_unique_misses <= n_keys:
        unique_rows = semi_join_keys(
            docs, keys.filter(is_unique_miss).select("row_key")
        )
    else:
        unique_rows = anti_join_keys(
            docs, keys.filter(~is_unique_miss).select("row_key")
        )
    if not n_duplicate_misses:
        return unique_rows
    duplicate_rows = semi_join_keys(
        docs, keys.filter(is_duplicate_miss).select("row_key")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


@lru_cache(maxsize=1)
def counter(vocabulary: Vocabulary) -> Callable[[pa.Array], np.ndarray | list[int]]:
    """Build a token-counting function. It is single-threaded, as Spark runs one task per core."""
    if vocabulary.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content.value
        )
        return lambda texts: list(
            map(len, model.encode(texts.to_pylist(), num_threads=1))
        )

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_with_library(texts: pa.Array) -> list[int]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return list(map(len, encodings))

    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(config):
        return count_with_library
    transducer = _compile_transducer(config["model"])
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def count_with_transducer(texts: pa.Array) -> np.ndarray:
        """Compute the same counts several times faster; texts with added tokens use the library."""
        counts = token_ids(transducer, texts).sizes
        needs_fallback = np.zeros(len(texts), bool)
        for added_token in added_tokens:
            needs_fallback |= pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
        counts[needs_fallback] = count_with_library(texts.filter(needs_fallback))
        return counts

    return count_with_transducer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies the standard regex split and byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set("".join(model["vocab"])) == _BYTE_OF.keys() <= model["vocab"].keys()
    )


def _compile_transducer(model: dict) -> MergeTransducer:
    tokens = {name: bytes(map(_BYTE_OF.get, name)) for name in model["vocab"]}
    ranks = {
        (tokens[left], tokens[right]): n
        for n, (left, right) in enumerate(model["merges"])
    }
    return MergeTransducer(
        {tokens[name]: token_id for name, token_id in model["vocab"].items()},
        lambda *pair: ranks.get(pair, math.inf),
        whole_pieces=model["ignore_merges"],
    )
