"""Turn raw documents into tokens in training order: filter, deduplicate, pseudonymise, mix, encode.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input schema. A null or empty text has a quality score of 0, matches no other
document, contains no PII, adds no words to the mix and encodes to no tokens. Duplicate rows stay
together, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from ordercast.llm import bpe, jobs, pii
from ordercast.llm.jaccard_join import drop_near_duplicates
from ordercast.llm.mixing import (
    SourceMixer,
    assign_schedules_round_robin,
    with_training_order,
)
from ordercast.llm.parity_sketch import SimilarityRule
from ordercast.llm.tables import read_documents
from ordercast.llm.vocabulary import resolve_tokenizer_path
from ordercast.session import resolve_output_dir
from ordercast.sources.parquet import write_and_read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the data directory's quality model."""
    return jobs.quality_model(spark, sf_dir).keep_good(docs, jobs.QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest ``doc_id``."""
    return drop_near_duplicates(docs, SimilarityRule(width=5, percent=80))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in the text with format-preserving pseudonyms."""
    return pii.pseudonymise(docs, jobs.get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in curriculum order."""
    return SourceMixer(
        docs, assign_schedules_round_robin(docs, jobs.CURRICULUM)
    ).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, the packed ``ids`` and the SHA-256 of the decoded text.

    Spark does not guarantee file read order, so ``training_order`` records the order of the mix.
    """
    encoded_df = bpe.encode(
        with_training_order(docs),
        resolve_tokenizer_path(jobs.RANK_FILE),
        with_decoded=True,
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("pii", pseudonymise),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = write_and_read(
            stage(spark, docs, sf_dir), f"{output_root}/{stage_number}_{name}"
        )
    return docs
