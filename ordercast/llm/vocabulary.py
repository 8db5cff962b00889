"""Broadcast vocabulary files to executors that do not share a filesystem with the driver."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast vocabulary file. Identical files compare equal, so workers compile each once."""

    suffix: str
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a local file on the driver and broadcast it."""
        source = Path(path)
        if source.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        content = source.read_bytes()
        digest = hashlib.sha256(content).hexdigest()
        return cls(source.suffix, digest, spark.sparkContext.broadcast(content))
