"""Tests that token counts match the reference tokenizers and cached texts are not re-encoded."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordercast.llm import jobs, token_counts
from ordercast.llm.token_counts import CountCache, count_tokens
from ordercast.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    read_texts,
)
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def load_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def compiled(spark):
    return token_counts.counter(
        Vocabulary.load(spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )


EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \t\n\x1c\x85\xa0\u2003'sare1.,é×中", "<|endoftext|>"])
).map("".join)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
    )
)
def test_compiled_bpe_counts_match_reference_tokenizer(compiled, encode, texts):
    assert compiled(pa.array(texts)).tolist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_edge_cases_for_each_tokenizer_with_shared_cache(
    spark, tmp_path_factory, name
):
    texts = [
        *enumerate(text or "" for text in EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "two"),
        (99, "a � b"),
    ]
    encode = load_encoder(name)
    cache_dir = tmp_path_factory.getbasetemp() / "shared_count_cache"
    counts_df = count_tokens(
        make_edge_case_documents(spark), resolve_tokenizer_path(name), str(cache_dir)
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts],
    )


@pytest.fixture
def encoded(monkeypatch):
    """Record the texts sent to the tokenizer, sorted and concatenated into one string per call."""
    calls, map_texts = [], token_counts.map_texts

    def map_texts_spy(df, *args, **kwargs):
        calls.append(
            "".join(text for (text,) in collect_sorted_rows(df.select("text")))
        )
        return map_texts(df, *args, **kwargs)

    monkeypatch.setattr(token_counts, "map_texts", map_texts_spy)
    return calls


@pytest.mark.parametrize("others", ["b", "bcdefg"])
def test_duplicate_rows_are_encoded_once(spark, as_if_large, tmp_path, encoded, others):
    rows = [*enumerate(others), *[(7, "a")] * 50, *[(None, "z")] * 3]
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", rows)
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), str(tmp_path)
    )
    assert_rows_equal(counts_df, [(doc_id, 1, 1) for doc_id, _ in rows])
    assert encoded == [f"a{others}z"]


def test_only_distinct_cache_misses_are_encoded(spark, as_if_large, tmp_path, encoded):
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)

    def collect_counts(texts):
        return [
            n
            for *_, n in collect_sorted_rows(
                count_tokens(documents(spark, texts), path, str(tmp_path))
            )
        ]

    # Seed the cache with a fake count, stored twice, to verify that hits are not recomputed.
    cache = CountCache.of(spark, str(tmp_path), Vocabulary.load(spark, path))
    for _ in range(2):
        cache.append(
            make_df(
                spark, "digest BINARY, n_tokens BIGINT", [(sha256(b"z").digest(), 77)]
            )
        )
    assert collect_counts("abcaz") == [1, 1, 1, 1, 77]
    assert collect_counts("abcdd") == [1] * 5
    cache_mtimes = get_file_mtimes(tmp_path)
    assert collect_counts("dz") == [1, 77]
    assert encoded == ["abc", "d"] and get_file_mtimes(tmp_path) == cache_mtimes


def test_token_counts_job_matches_reference_tokenizer(spark, tiny_dir, encode):
    sizes = {
        doc_id: (len(text.encode()), len(encode(text)))
        for doc_id, text in read_texts(tiny_dir).items()
    }
    expected = [(doc_id, *size, size[1] > 512) for doc_id, size in sizes.items()]
    assert_rows_equal(jobs.token_counts(spark, tiny_dir), expected)
