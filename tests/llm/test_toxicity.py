"""Tests for toxic segment detection, significance and document scoring, using made-up insults."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordercast.llm import jobs
from ordercast.llm.toxicity import ExtremeValues, ToxicityModel, find_maximal_segments
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    generate_words,
    run_sql,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

INSULTS = ["grumph", "blärg", "snorf"]


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    spans = list(combinations(range(len(prefix_sums)), 2))
    candidates = [
        (i, j)
        for i, j in spans
        if all(
            prefix_sums[i] < prefix_sums[k] < prefix_sums[j] for k in range(i + 1, j)
        )
        and prefix_sums[i] < prefix_sums[j]
    ]
    expected = [
        (i, j)
        for i, j in candidates
        if sum(a <= i and j <= b for a, b in candidates) == 1
    ]

    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last] + 1)
        for first, last in segments
    ] == expected


def test_p_values_of_clean_maxima_are_uniform_at_every_length():
    rng = np.random.default_rng(0)
    distribution = ExtremeValues.fit(
        rng.exponential(2.0, 50_000), clean_words=5_000_000
    )
    for length in (1_000, 50_000):
        max_scores = [
            rng.exponential(2.0, rng.poisson(length / 100)).max(initial=0)
            for _ in range(3000)
        ]
        p_values = np.exp(-distribution.surprise(np.array(max_scores), length))
        assert np.mean(p_values < 0.05) == pytest.approx(0.05, abs=0.015)
    assert np.isfinite(distribution.surprise(np.array([1e6]), 10))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_words(rng, 150) + rng.choices(INSULTS, k=4 * (n % 5 == 0))
        for n in range(500)
    ]
    docs_df = documents(
        spark, [" ".join(rng.sample(words, len(words))) for words in texts]
    )
    labels_df = make_df(
        spark, "doc_id BIGINT, label INT", [(n, int(n % 5 == 0)) for n in range(500)]
    )
    return ToxicityModel.fit(docs_df, labels_df)


def test_finds_all_toxic_passages_in_long_document(spark, model):
    clean_text = " ".join(generate_words(random.Random(1), 100_000))
    passages = ["GRUMPH, ka blärg snorf grumph", "Snorf—Blärg! snorf lo grumph"]
    text = f"{clean_text} «{passages[0]}» {clean_text}\n{passages[1]}"
    scored_df = model.score(documents(spark, [clean_text, text]), keep=["doc_id"])
    (_, clean_score, clean_passages), (_, toxic_score, toxic_passages) = (
        collect_sorted_rows(scored_df)
    )
    assert clean_score < 0.1 and not clean_passages and toxic_score > 0.9
    assert [
        text[passage["start"] : passage["end"]] for passage in toxic_passages
    ] == passages
    assert "Exchange" not in get_physical_plan(scored_df)


def test_edge_case_documents_score_as_clean(spark, model):
    docs_df = make_edge_case_documents(spark)
    scores = collect_sorted_rows(model.score(docs_df).select("score"))
    assert (
        len(scores) == docs_df.count() and len(set(scores)) == 1 and scores[0][0] < 0.1
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_give_constant_score(spark, label):
    docs_df = make_edge_case_documents(spark)
    labels_df = make_df(
        spark, "doc_id BIGINT, label INT", [(n, label) for n in range(100)]
    )
    ((score,),) = set(
        collect_sorted_rows(
            ToxicityModel.fit(docs_df, labels_df).score(docs_df).select("score")
        )
    )
    assert round(score) == label


def test_held_out_accuracy(spark, large_dir):
    scored_pdf = jobs.toxicity_scores(spark, large_dir).drop("passages").toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        run_sql(large_dir, "FROM labels").to_pandas()
    )
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.doc_id.is_unique
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01
