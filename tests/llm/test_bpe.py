"""Test that the BPE transducer matches tiktoken and that decoding restores the input text."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordercast.llm import bpe, jobs, pieces, transducer
from ordercast.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from ordercast.llm.vocabulary import resolve_tokenizer_path
from ordercast.llm.words import to_byte_lists
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents, read_texts
from tests.support import assert_rows_equal, make_df, get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(
    ranks: dict, pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, bpe.ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def rank_file():
    return Path(resolve_tokenizer_path(jobs.RANK_FILE))


@pytest.fixture(scope="module")
def ranks(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def both(rank_file, ranks):
    return bpe.Codec(rank_file.read_bytes()), make_tiktoken_encoding(ranks)


ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85\xa0 'sStrelvmd1２.!é×ж中🙂", max_size=40
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(both, texts):
    codec, reference = both
    token_ids = codec.encode(pa.array(texts))
    assert token_ids == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert list(map(codec.decode, token_ids)) == texts


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text("' \nslre") | st.text(ASSIGNED_CHARACTERS),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_matches_split_regex(texts):
    actual, offsets = pieces.split(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert actual[start:stop].to_pylist() == regex.findall(
            pieces.SPLIT_PATTERN, text
        )


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_match_tiktoken_despite_state_eviction(monkeypatch, seed):
    monkeypatch.setattr(transducer, "TABLE_BITS", 6)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    encoder = MergeTransducer.from_ranks(
        ranks, max_transitions=rng.choice([20, 10_000])
    )
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, rng.choice([5, 40]))))
        for _ in range(300)
    ]
    token_ids = encoder.encode(to_byte_lists(pa.array(texts)))
    assert [token_ids.at(i).tolist() for i in range(300)] == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_lookahead_is_bounded_for_long_pieces(ranks):
    encoder = MergeTransducer.from_ranks(ranks)
    encoder.encode(
        to_byte_lists(pa.array([b"a" * 100_000, b"-" * 100_000, b"thereon" * 15_000]))
    )
    assert encoder.lookahead() < 100


def test_custom_split_pattern_applies_to_full_text(rank_file, ranks):
    pattern = r"[^.]+|\."
    text = "to be  or not. To be ."
    expected = pack_token_ids(
        make_tiktoken_encoding(ranks, pattern).encode_ordinary(text)
    )
    assert bpe.Codec(rank_file.read_bytes(), pattern).encode(pa.array([text])) == [
        expected
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc3\xe0\xe4\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_buffers_incomplete_characters(both, ranks):
    token_chunks = [np.array([ranks[bytes([byte])]]) for byte in "a🙂".encode()]
    assert list(both[0].decode_stream(token_chunks)) == ["a", "", "", "", "🙂", ""]


def test_dataframes_round_trip_without_a_shuffle(spark, rank_file, both):
    docs = make_edge_case_documents(spark)
    encoded_df = bpe.encode(docs, str(rank_file))
    texts = [
        *enumerate(text or "" for text in EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "two"),
        (99, "a � b"),
    ]
    expected = [
        (doc_id, pack_token_ids(both[1].encode_ordinary(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(encoded_df.select("doc_id", "ids"), expected)
    assert_rows_equal(
        bpe.decode(encoded_df, str(rank_file)).select("doc_id", "text"), texts
    )
    assert "Exchange" not in get_physical_plan(encoded_df)

    # Simulate corrupt input: an out-of-vocabulary token ID and a truncated ID.
    corrupt_df = make_df(
        spark, "ids BINARY", [(None,), (pack_token_ids([2**32 - 1]),), (b"\x01",)]
    )
    assert_rows_equal(bpe.decode(corrupt_df, str(rank_file)), [("",), ("�",), ("�",)])


def test_round_trip_job_digests_match_tiktoken(spark, tiny_dir, both):
    expected = []
    for doc_id, text in read_texts(tiny_dir).items():
        token_ids = both[1].encode_ordinary(text)
        digests = [
            sha256(content).hexdigest()
            for content in (pack_token_ids(token_ids), text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, tiny_dir), expected)
