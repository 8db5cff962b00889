"""Test line labelling and document scoring. All low-quality text defined here is synthetic."""

import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ordercast.llm import jobs
from ordercast.llm.chain_crf import ChainCrf
from ordercast.llm.line_features import extract_line_features
from ordercast.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_words,
    run_sql,
    write_corpus,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

SEQUENCE_OFFSETS = np.array([0, 0, 1, 6, 6, 9])
FEATURE_CODES = np.random.default_rng(0).integers(0, 4, (9, 2))


def compute_labelling_probabilities(
    crf: ChainCrf, codes: np.ndarray
) -> dict[tuple, float]:
    unary_scores, prev_scores, next_scores = (row[codes].sum(1) for row in crf.weights)
    unary_scores[1:] += prev_scores[:-1]
    unary_scores[:-1] += next_scores[1:]
    potentials = {
        labels: np.exp(
            unary_scores @ labels
            + crf.coupling * sum(a == b for a, b in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(codes))
    }
    return {
        labels: potential / sum(potentials.values())
        for labels, potential in potentials.items()
    }


def test_marginals_match_brute_force_enumeration():
    crf = ChainCrf(np.random.default_rng(1).normal(size=(3, 4)), coupling=1.3)
    expected = [
        sum(
            probability * np.array(labels)
            for labels, probability in compute_labelling_probabilities(
                crf, FEATURE_CODES[start:stop]
            ).items()
        )
        for start, stop in pairwise(SEQUENCE_OFFSETS)
    ]
    assert crf.marginals(FEATURE_CODES, SEQUENCE_OFFSETS) == pytest.approx(
        np.concatenate(expected)
    )


def test_fit_maximises_penalised_likelihood():
    labels = np.array([1, 0, 0, 1, 1, 1, 0, 0, 0])

    def objective(parameters: np.ndarray) -> float:
        crf = ChainCrf(parameters[:-1].reshape(3, 4), parameters[-1])
        likelihoods = [
            compute_labelling_probabilities(crf, FEATURE_CODES[start:stop])[
                tuple(labels[start:stop])
            ]
            for start, stop in pairwise(SEQUENCE_OFFSETS)
        ]
        return np.log(likelihoods).sum() - parameters @ parameters / 2

    fitted = ChainCrf.fit(
        FEATURE_CODES, SEQUENCE_OFFSETS, labels, basis=np.eye(4), ridge=1.0
    )
    optimum = np.append(fitted.weights, fitted.coupling)
    perturbations = 0.05 * np.vstack([np.eye(13), -np.eye(13)])
    assert all(
        objective(optimum + delta) < objective(optimum) for delta in perturbations
    )


def test_line_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["line\n" * 5, "line line"]
    unbatched = [extract_line_features(pa.array([text])) for text in texts]
    batched = extract_line_features(pa.array(texts))
    for field in ("codes", "lengths", "numbers"):
        assert np.array_equal(
            getattr(batched, field),
            np.concatenate([getattr(features, field) for features in unbatched]),
        )


def good_line(draw: random.Random) -> str:
    return " ".join(generate_words(draw, draw.randint(12, 40))).capitalize() + "."


def bad_line(draw: random.Random) -> str:
    words = generate_words(draw, draw.randint(12, 40))
    return draw.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    generators = [bad_line if i % 3 == 0 else good_line for i in range(300)]
    docs = documents(
        spark, ["\n".join(make_line(rng) for _ in range(5)) for make_line in generators]
    )
    labels = [
        (doc_id, int(make_line is good_line))
        for doc_id, make_line in enumerate(generators)
    ]
    return QualityModel.fit(docs, make_df(spark, "doc_id BIGINT, label INT", labels))


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    rng = random.Random(1)
    generators = [good_line] * 4 + [bad_line] * 3 + [good_line] * 3
    lines = [make_line(rng) for make_line in generators]
    docs = documents(spark, ["\n\n".join(lines)])
    labelled_pdf = model.label_lines(docs).toPandas()
    assert labelled_pdf.line.tolist() == list(range(1, 20, 2))
    assert labelled_pdf.good.tolist() == [
        make_line is good_line for make_line in generators
    ]
    lengths = [len(line.replace(" ", "").encode()) for line in lines]
    assert model.score(docs).first().good_share == pytest.approx(
        np.average(labelled_pdf.chance, weights=lengths)
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(2)
    good_prefix = [good_line(rng) for _ in range(2000)]
    docs = documents(
        spark,
        [
            "\n".join(good_prefix),
            "\n".join(good_prefix + [bad_line(rng) for _ in range(9000)]),
        ],
    )
    assert_rows_equal(model.keep_good(docs, 0.3).select("doc_id"), [(0,)])


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_sorted_rows(model.score(docs).select("doc_id", "score"))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score == 0] == [0, 1, 2]
    filtered_df = model.keep_good(docs, 0.0)
    assert filtered_df.columns == docs.columns and filtered_df.exceptAll(docs).isEmpty()
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_held_out_accuracy(spark, large_dir):
    scored_pdf = jobs.quality_scores(spark, large_dir).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        run_sql(large_dir, "FROM labels").to_pandas()
    )
    assert scored_pdf.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert held_out_pdf[held_out_pdf.quality == 1].predicted.mean() > 0.99
    assert held_out_pdf[held_out_pdf.quality == 0].predicted.mean() < 0.05


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tiny_dir, tmp_path, job
):
    labels = [
        (
            doc_id,
            *(
                1 - label if crc32(b"%d" % doc_id) % 5 == 0 else label
                for label in doc_labels
            ),
        )
        for doc_id, *doc_labels in collect_sorted_rows(run_sql(tiny_dir, "FROM labels"))
    ]
    text_only_rows = collect_sorted_rows(
        run_sql(tiny_dir, "SELECT doc_id, text, NULL, NULL, NULL FROM documents")
    )
    modified_dir = write_corpus(tmp_path, documents=text_only_rows, labels=labels)
    assert_rows_equal(
        *(
            job(spark, data_dir).select("doc_id", "score")
            for data_dir in (modified_dir, tiny_dir)
        )
    )
