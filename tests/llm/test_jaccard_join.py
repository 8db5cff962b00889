"""Test that the parity-sketch join finds exactly the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordercast.llm import jaccard_join, jobs, jobs_sql
from ordercast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from ordercast.llm.parity_sketch import SimilarityRule, Tile, band_keys, bit_sketches
from tests.llm.support import (
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts of varied length, variants above and below any threshold, and an edit chain."""
    rng, texts = random.Random(seed), []
    for length in [1, 3, 4, 5, 8, 12, 19, 33, 35, 66, 70, 130, 260]:
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(5)
        ]
        texts += [base[: length * percent // 100] for percent in (78, 82, 86, 90)]
    cluster_base = generate_words(rng, 120)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(70)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def reference_shingle_sets(texts: list[str], width: int) -> list[frozenset]:
    return [
        frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        )
        for words in map(str.split, texts)
    ]


def reference_jaccard_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple]:
    pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a and b)
    return [pair for pair in overlaps if 100 * pair[2] >= threshold_percent * pair[3]]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityRule(4, 85),
        SimilarityRule(5, 80),
        SimilarityRule(1, 30),
        SimilarityRule(2, 100),
    ],
)
def test_sketches_have_no_false_negatives(rule):
    texts = make_near_duplicate_texts(rule.percent)
    shingle_sets = reference_shingle_sets(texts, rule.width)
    hashes = rule.shingle_sets(pa.array(texts))
    pairs = reference_jaccard_pairs(shingle_sets, rule.percent)
    bands = band_keys(
        hashes, rule, spread=jaccard_join.COARSE, with_spare=False
    ).to_pylist()
    keys = [{key for band in doc_bands for key in band["keys"]} for doc_bands in bands]
    assert pairs and all(keys[left] & keys[right] for left, right, *_ in pairs)

    sketches = bit_sketches(hashes)
    for left, right in combinations(range(0, len(texts), 3), 2):
        assert np.bitwise_count(sketches[left] ^ sketches[right]).sum() <= len(
            shingle_sets[left] ^ shingle_sets[right]
        )
    assert sorted(Tile(pa.array(texts), rule).links(np.arange(len(texts)))) == pairs


def test_pairs_and_components_are_complete_when_groups_span_many_tiles(
    spark, as_if_large
):
    texts = make_near_duplicate_texts(0)
    rule = SimilarityRule(4, 85)
    shingle_sets = reference_shingle_sets(texts, rule.width)
    pairs, component_ids = reference_jaccard_pairs(shingle_sets, rule.percent), list(
        range(len(texts))
    )
    for left, right, *_ in pairs:
        merged = {component_ids[left], component_ids[right]}
        component_ids = [
            min(merged) if label in merged else label for label in component_ids
        ]

    join = JaccardJoin(documents(spark, texts), rule, block_texts=2)
    assert_rows_equal(
        join.components(),
        [
            (i, len(shingles), component_ids[i])
            for i, shingles in enumerate(shingle_sets)
        ],
    )
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert_rows_equal(
        join.membership(),
        [(i, canonical_ids[i]) for i, shingles in enumerate(shingle_sets) if shingles],
    )
    assert_rows_equal(
        join.links(),
        [pair for pair in pairs if all(canonical_ids[i] == i for i in pair[:2])],
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the number of text-to-tile assignments in each join step."""
    counts = []
    original_in_tiles = JaccardJoin._in_tiles

    def spy_in_tiles(self, tiled_df, *args):
        counts.append(tiled_df.selectExpr("explode(tiles)").count())
        return original_in_tiles(self, tiled_df, *args)

    monkeypatch.setattr(JaccardJoin, "_in_tiles", spy_in_tiles)
    return counts


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_with_too_many_unshared_shingles_never_match(percent):
    rule, (shared, left_only, right_only) = SimilarityRule(percent=percent), np.indices(
        (300, 60, 60)
    )
    both_over_limit = (left_only > rule.most_own(shared + left_only)) & (
        right_only > rule.most_own(shared + right_only)
    )
    is_match = 100 * shared >= percent * (shared + left_only + right_only)
    assert (
        not (both_over_limit & is_match).any()
        and (both_over_limit | is_match)[left_only == right_only].all()
    )


def test_templated_documents_scale_linearly_without_missing_pairs(spark, sent):
    rng = random.Random(0)
    template = generate_words(rng, 170)
    variants = [template + generate_words(rng, 30) for _ in range(1000)]
    near_duplicates = [[*variant, "again"] for variant in variants[:4]]
    docs = documents(spark, map(" ".join, [*variants, *near_duplicates]))
    components_df = JaccardJoin(docs, block_texts=16).components().drop("n_shingles")
    assert_rows_equal(components_df, [(i, i % 1000) for i in range(1004)])
    assert len(sent) == 2 and sent[1] <= 1.5 * sent[0]


def test_large_cluster_and_shared_passage_scale_linearly(spark, sent):
    rng = random.Random(0)
    base = generate_words(rng, 200)
    passage = generate_words(rng, 60)
    near_duplicates = [apply_random_edits(rng, base, 1) for _ in range(1000)]
    texts_with_passage = [passage + generate_words(rng, 60) for _ in range(1000)]
    docs = documents(
        spark, map(" ".join, [*near_duplicates, *[base] * 1000, *texts_with_passage])
    )
    components_df = JaccardJoin(docs, block_texts=16).components().drop("n_shingles")
    assert_rows_equal(components_df, [(i, 0 if i < 2000 else i) for i in range(3000)])
    assert sum(sent) < 6 * len(near_duplicates)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(0), 200_000))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Ab  c"),
        (6, "aB\tC"),
        (6, "aB\tC"),
    ]
    rows += [(7, "É"), (8, "é"), (None, "ab c"), (9, "x y"), (10, "x y"), (10, "ab c")]
    rows += [(-1, long_text), (11, f"start {long_text}")]
    docs = with_conflicting_columns(make_df(spark, "doc_id BIGINT, text STRING", rows))
    component_ids = [1, 2, 3, 4, 5, 5, 5, 7, 8, None, 5, 5, 5, -1, -1]
    components_df = JaccardJoin(docs).components()
    assert_rows_equal(
        components_df.drop("n_shingles"),
        [(row[0], label) for row, label in zip(rows, component_ids)],
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (-1, 1, 2, 3, 4, 5, 7, 8, None)],
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_rows_equal(jobs.near_duplicate_components(spark, sample_dir), expected)
