"""Test the end-to-end pipeline, every job on empty tables, and the CLI."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

import corpus_pipeline
from ordercast import cli
from ordercast.llm import bpe, jobs
from ordercast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    SCHEMAS,
    make_edge_case_documents,
    run_sql,
    read_texts,
    write_corpus,
)
from tests.llm.test_jaccard_join import reference_jaccard_pairs, reference_shingle_sets
from tests.support import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(spark, tiny_dir, output_dir=str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(tmp_path.iterdir())[:-1]
    ]
    assert all(df.columns == SCHEMAS["documents"].names for df in stage_dfs)
    filtered, deduplicated, masked, mixed = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    assert set(filtered) < set(read_texts(tiny_dir).items())
    labels = collect_sorted_rows(
        run_sql(tiny_dir, "SELECT doc_id, quality FROM labels")
    )
    assert sum((doc_id in dict(filtered)) != quality for doc_id, quality in labels) <= 1

    doc_ids, texts = zip(*sorted(filtered))
    pairs = reference_jaccard_pairs(
        reference_shingle_sets([text.encode().lower().decode() for text in texts], 5),
        80,
    )
    assert pairs and set(dict(deduplicated)) == set(doc_ids) - {
        doc_ids[right] for _, right, *_ in pairs
    }

    emails = [
        set(re.findall(r"\S+@\S+", " ".join(dict(rows).values())))
        for rows in (deduplicated, masked)
    ]
    assert dict(masked).keys() == dict(deduplicated).keys()
    assert emails[0] and not emails[0] & emails[1]

    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 3
    assert_rows_equal(
        bpe.decode(encoded_df, resolve_tokenizer_path(jobs.RANK_FILE)).select(
            "doc_id", "text"
        ),
        mixed,
    )
    parts = [pq.read_table(part) for part in sorted(tmp_path.glob("4_*/part-*"))]
    ordered_ids = encoded_df.orderBy("training_order").toArrow()["doc_id"]
    assert ordered_ids.to_pylist() == pa.concat_tables(parts)["doc_id"].to_pylist()


def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, tiny_dir):
    edge_case_df = make_edge_case_documents(spark).withColumn(
        "source", when(col("doc_id") > 3, "web")
    )

    def run_stage(stage, docs):
        result = stage(spark, docs, tiny_dir)
        return (
            result.columns == docs.columns,
            result.filter(xxhash64("*").isNotNull()).isEmpty(),
        )

    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(run_stage, stage, docs)
            for docs in (edge_case_df, edge_case_df.limit(0))
            for _, stage in corpus_pipeline.STAGES
        ]
    expected = [
        (same_columns, is_empty)
        for is_empty in (False, True)
        for same_columns in [True] * 4 + [False]
    ]
    assert [future.result() for future in futures] == expected


def test_every_job_handles_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs_by_name = cli.discover_jobs([jobs])
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(
                    lambda job: job(spark, data_dir).collect(), jobs_by_name.values()
                )
            )
            == [[]] * 10
        )


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    cli.main(
        ["exact_neighbours", tiny_dir, "--k", "2", "--result", str(tmp_path / "out")],
        [jobs],
    )
    assert spark.read.parquet(str(tmp_path / "out")).agg(F.max("rank")).first()[0] == 2
