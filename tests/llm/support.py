"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.support import make_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "word",
    "bits",
    "label",
    "position",
    "keys",
    "digest",
    "ids",
    "a.b`c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "It's 42 \x00 naïve cafés, 中文 and 🙂🙂  \n\n twice  <|endoftext|> \x1c\x85 done ",
    "a" * 30_000,
    " " * 5_000 + "x",
    "line\n" * 3_000,
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Sample words from a synthetic vocabulary of a few thousand, with skewed frequencies."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "ta",
        "ri",
        "vo",
        "é",
        "an",
        "ex",
        "ul",
        "po",
        "zi",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and ignore."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, a duplicate, a null ID, invalid UTF-8 and extra columns."""
    extra_df = make_df(
        spark,
        "doc_id BIGINT, text BINARY",
        [(3, b"one"), (None, b"two"), (99, b"a \xff b")],
    )
    df = documents(spark, EDGE_CASE_TEXTS).union(
        extra_df.withColumn("text", col("text").cast("string"))
    )
    return with_conflicting_columns(df)


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to a data directory as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ``doc_id``, replacing null texts with empty strings."""
    table = run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    return dict(zip(*(column.to_pylist() for column in table.columns)))
