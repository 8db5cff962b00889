"""Test word hashing, batch slicing and key selection against simple reference results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordercast.llm import selection, words
from ordercast.llm.batches import SLICE_BYTES, map_texts
from ordercast.llm.learning import Calibration, sample_labelled_docs, minimise_lbfgs
from tests.llm.support import documents, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é \t\n\x1c", max_size=40), min_size=1), st.integers(1, 5)
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = words.hash_shingles(
        words.find_words(words.text_bytes(pa.array(texts))).hashes, width
    )
    pairs = set()
    for index, text in enumerate(texts):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles = [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        pairs.update(zip(shingles, hashes.at(index), strict=True))
        assert words.distinct(hashes).at(index).tolist() == sorted(
            set(hashes.at(index))
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_map_texts_bounds_slices_without_splitting_texts(spark):
    def measure_slice(texts):
        return [[len(text) for text in texts.to_pylist()], [len(texts)] * len(texts)]

    lengths = [SLICE_BYTES // 2] * 5 + [3 * SLICE_BYTES]
    docs = documents(spark, ["x" * length for length in lengths]).coalesce(1)
    rows = collect_sorted_rows(
        map_texts(docs, measure_slice, "length long, together long", keep=["doc_id"])
    )
    assert [length for _, length, _ in rows] == lengths
    assert max(slice_size for *_, slice_size in rows) <= 2


@pytest.mark.parametrize("bitmap_words", [1, selection.BITMAP_WORDS])
def test_semi_and_anti_joins_are_exact_at_any_bitmap_saturation(
    spark, as_if_large, monkeypatch, bitmap_words
):
    monkeypatch.setattr(selection, "BITMAP_WORDS", bitmap_words)
    df = with_conflicting_columns(
        make_df(spark, "n INT, id BIGINT", enumerate([*range(200), 3, None]))
    )
    keys_df = make_df(spark, "id BIGINT", [(key,) for key in range(0, 300, 3)])
    matched = [
        row for row in collect_sorted_rows(df) if row[1] is not None and row[1] % 3 == 0
    ]
    assert_rows_equal(selection.semi_join_keys(df, keys_df), matched)
    assert_rows_equal(
        selection.anti_join_keys(df, keys_df),
        [r for r in collect_sorted_rows(df) if r not in matched],
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        selection.semi_join_keys(df, keys_df)
    )


def test_training_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs = documents(spark, "abcdef")
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 1),
    ]
    labels_df = make_df(spark, "doc_id BIGINT, label INT", label_rows)
    assert_rows_equal(
        sample_labelled_docs(docs, labels_df, 9),
        [(0, 1, "a"), (1, 0, "b"), (5, 1, "f")],
    )
    assert sample_labelled_docs(docs, labels_df, 2).count() == 2


def test_lbfgs_and_calibration_converge():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimise_lbfgs(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    assert solution == pytest.approx(optimum, abs=0.01)

    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    labels = rng.random(20_000) < Calibration(2.0, -1.0)(raw_scores)
    fitted = Calibration(0.0, 0.0).refit(raw_scores, labels)
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)
