"""Test BPE encoding against tiktoken, and decoding with round trips."""

import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridharvest.llm import queries
from gridharvest.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    encode_and_decode,
)
from gridharvest.llm.bpe_transducer import BpeTransducer
from gridharvest.llm.utf8_stream import Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples

many_examples = settings(max_examples=200, deadline=None, database=None)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@many_examples
@given(st.text() | st.text("aeinrst -=.'\n\t0\x1c\x85\xa0\u2003\u3000é中"))
def test_encode_matches_tiktoken_and_round_trips_through_decode_stream(
    tokenizer, expected_ids, text
):
    ids, duplicate_ids = tokenizer.encode(pa.array([text.encode()] * 2)).to_pylist()
    assert ids == duplicate_ids == expected_ids(text)
    assert "".join(tokenizer.decode_stream([token] for token in ids)) == text


def test_pretokenization_matches_tiktoken_for_every_character():
    # Synthetic vocabulary in which a letter, digit or punctuation mark merges with any next byte in the same pre-token.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"a{character}1{character}!{character}" for character in characters]
    actual = Tokenizer(ranks).encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != encoding.encode_ordinary(text)
    ] == []


def test_long_word_encodes_with_bounded_lookahead_and_cache_eviction(
    tokenizer, expected_ids
):
    word = random_text(random.Random(1), 1500).replace(" ", "")
    for transducer in (
        BpeTransducer(tokenizer.ranks),
        BpeTransducer(tokenizer.ranks, remembered=50),
    ):
        assert unpack_token_ids(transducer.encode(word.encode())) == expected_ids(word)
        assert transducer.lookahead < 30


@many_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_stream_decoder_matches_one_shot_decode_for_arbitrary_bytes(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a€".encode()] == ["a", "", "", "€"]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids, packed):
    rows = with_duplicate_and_null_id_rows(
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "<|endoftext|> it's",
                    random_text(random.Random(2), 300) * 300,
                ]
            )
        )
    )
    rows.append((3, "Another text under the same id"))
    docs = make_documents_df(spark, rows)
    columns = ["doc_id", "token_ids", "decoded"]
    actual = to_sorted_tuples(
        decode(encode(docs, tokenizer, packed), tokenizer), *columns
    )
    assert (
        to_sorted_tuples(encode_and_decode(docs, tokenizer, packed), *columns) == actual
    )
    assert_same_rows(
        [
            (doc_id, unpack_token_ids(ids) if packed else ids, text)
            for doc_id, ids, text in actual
        ],
        [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows],
    )
    assert (
        decode(
            encode(make_documents_df(spark, []), tokenizer, packed), tokenizer
        ).collect()
        == []
    )


def test_decode_handles_null_and_unknown_token_ids(spark, tokenizer):
    token_ids_df = spark.sql(
        "VALUES (NULL), (array(64, NULL, -1, 99999)) AS rows(token_ids)"
    )
    assert to_sorted_tuples(decode(token_ids_df, tokenizer), "decoded") == [
        ("",),
        ("a���",),
    ]


def test_round_trip_query_digests_match_tiktoken_on_sample_documents(
    spark, test_data, expected_ids
):
    folder, expected = str(test_data / "sf0.001"), []
    for doc_id, text in to_sorted_tuples(
        queries.read_corpus_table(spark, folder, "documents"),
        "doc_id",
        "coalesce(text, '')",
    ):
        ids = np.array(expected_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)
