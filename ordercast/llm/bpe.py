"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

``ids`` is a binary column of little-endian unsigned 32-bit integers, the format that training
loaders memory-map. Each input row produces one output row, including duplicates and null keys, and
an output column replaces any input column with the same name. Texts are never truncated, and empty
input produces empty output.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ordercast.llm.batches import map_texts, prepare_workers
from ordercast.llm.pieces import SPLIT_PATTERN, split
from ordercast.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from ordercast.llm.vocabulary import Vocabulary
from ordercast.llm.words import Lists, to_byte_lists

ID_TYPE = np.dtype("<u4")
DECODE_WINDOW = 4096


class Codec:
    """BPE codec compiled from a rank file, which has one Base64 token and its rank per line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        unk_token = "\N{REPLACEMENT CHARACTER}".encode()
        tokens = [
            tokens_by_rank.get(rank, unk_token)
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._pattern = pattern
        self._transducer = MergeTransducer.from_ranks(ranks)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed token ids."""
        ids = token_ids(self._transducer, texts, self._pattern)
        return [ids.at(i).astype(ID_TYPE).tobytes() for i in range(len(texts))]

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token ids incrementally, yielding the text completed by each chunk."""
        decoder = IncrementalUtf8Decoder()
        for ids in chunks:
            tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.finish()

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids into text."""
        ids = np.frombuffer(
            packed + b"\xff" * (-len(packed) % ID_TYPE.itemsize), ID_TYPE
        )
        chunks = (
            ids[start : start + DECODE_WINDOW]
            for start in range(0, len(ids), DECODE_WINDOW)
        )
        return "".join(self.decode_stream(chunks))


def token_ids(
    transducer: MergeTransducer, texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> Lists:
    """Return the token ids of each text, encoding each distinct piece only once."""
    pieces, offsets = split(texts, pattern)
    dict_array = pieces.dictionary_encode()
    ids = transducer.encode(to_byte_lists(dict_array.dictionary)).take(
        dict_array.indices.to_numpy()
    )
    return Lists(ids.values, ids.bounds[offsets])


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary, pattern: str) -> Codec:
    """Return the worker's cached codec, so its determinised states are reused across tasks."""
    return Codec(vocabulary.content.value, pattern)


def encode(
    docs: DataFrame,
    rank_file: str,
    *,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``ids``.

    Nulls are treated as empty strings, and there are no special tokens. ``with_decoded`` also
    decodes the ids into a ``decoded`` column in the same pass.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, rank_file)

    def encode_texts(texts: pa.Array) -> list:
        codec = _get_codec(vocabulary, pattern)
        ids = codec.encode(texts)
        columns = [[len(packed) // ID_TYPE.itemsize for packed in ids], ids]
        return [*columns, list(map(codec.decode, ids))] if with_decoded else columns

    added_schema = "n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(docs, encode_texts, added_schema, keep=docs.drop("text").columns)


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. Null decodes to an empty string.

    Truncated or unknown ids and invalid UTF-8 sequences become U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    vocabulary = Vocabulary.load(encoded_df.sparkSession, rank_file)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary, SPLIT_PATTERN)
        return pa.array(
            [codec.decode(packed or b"") for packed in ids.to_pylist()], pa.string()
        )

    return encoded_df.drop("text").withColumn("text", decode_ids("ids")).drop("ids")
