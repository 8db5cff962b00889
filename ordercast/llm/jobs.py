"""Corpus jobs. Each takes a Spark session and a data directory, and processes its tables in full."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from ordercast.llm import bpe, exact_search, pii
from ordercast.llm.jaccard_join import JaccardJoin
from ordercast.llm.learning import is_held_out
from ordercast.llm.main_text import Extractor
from ordercast.llm.mixing import SourceMixer, assign_schedules_round_robin
from ordercast.llm.neighbour_index import NeighbourIndex
from ordercast.llm.parity_sketch import SimilarityRule
from ordercast.llm.quality import QualityModel
from ordercast.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from ordercast.llm.token_counts import count_tokens
from ordercast.llm.toxicity import ToxicityModel
from ordercast.llm.vocabulary import resolve_tokenizer_path
from ordercast.session import resolve_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3

# Source weights at the start, middle and end of training. They integrate to 5, 2 and 1: bulk
# sources are downweighted over time, while scarce sources are upweighted towards the end.
CURRICULUM = ((6.0, 5.5, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.ordercast.pseudonym.secret"
PUBLIC_KEY = "public key for trials only"


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster documents that share most of their word shingles, directly or transitively.

    Return one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in
    its connected component.
    """
    rule = SimilarityRule(shingle_words, percent)
    return JaccardJoin(read_documents(spark, data_dir), rule).components()


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_file: str = RANK_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again, to audit a tokenized corpus.

    Return one row per document: ``doc_id``, ``n_tokens``, and the SHA-256 hashes of the token ids
    and of the decoded text.
    """
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(
        texts, resolve_tokenizer_path(rank_file, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity model on the labels outside the 20% holdout set, and score every document.

    Return one row per document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and its toxic
    ``passages``.
    """
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        model.score(docs, keep=["doc_id"]), threshold, "passages"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix sources according to the curriculum, using each for at most ``max_epochs`` epochs.

    Return one row per document: ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, ``taken`` (words sampled, including repeats) and the training ``steps`` that use it.
    """
    docs = read_documents(spark, data_dir)
    schedules = assign_schedules_round_robin(docs, CURRICULUM)
    return SourceMixer(
        docs, schedules, share=share, max_epochs=max_epochs, seed=seed
    ).report()


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms, using the session's key.

    Return one row per document: ``doc_id``, the pseudonymised ``text`` and its PII ``findings``.
    """
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return pii.pseudonymise(texts, get_pseudonym_key(spark), findings="findings")


def exact_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find each query's exact top ``k`` neighbours by inner product over all quantised vectors.

    Queries are the rows whose id is a multiple of ``query_every``. Return ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    vectors = exact_search.quantise_embeddings(read_embeddings(spark, data_dir), scale)
    return exact_search.top_k(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality model on the labels outside the 20% holdout set, and score every document.

    Return one row per document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and
    ``good_share``.
    """
    scored = quality_model(spark, data_dir).score(
        read_documents(spark, data_dir), keep=["doc_id"]
    )
    return _select_predictions(scored, threshold, "good_share")


def approximate_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save a vector index, then find approximate top ``k`` neighbours by inner product.

    Queries are the rows whose id is a multiple of ``query_every``. Return ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    vectors = read_embeddings(spark, data_dir)
    index = NeighbourIndex.build(vectors).save(
        f"{resolve_output_dir(spark, output_dir)}/neighbour_index"
    )
    return index.search(vectors.filter(col("vec_id") % query_every == 0), k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each text. Reruns with the same ``output_dir`` encode only new texts.

    Return one row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag.
    """
    cache_dir = f"{resolve_output_dir(spark, output_dir)}/token_count_cache"
    tokenizer_path = resolve_tokenizer_path(tokenizer, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path, cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article, returning ``page_id``, ``url``, ``text`` and ``n_chars``."""
    pages = read_pages(spark, data_dir).select("page_id", "url", "html")
    return (
        Extractor.fit(pages)
        .extract(pages)
        .withColumn("n_chars", length("text").cast("long"))
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the documents in ``data_dir``, excluding held-out labels."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return QualityModel.fit(read_documents(spark, data_dir), labels)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's secret pseudonymisation key, or warn and use a publicly known default."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or PUBLIC_KEY).encode()


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return labels.select("doc_id", col(name).alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
