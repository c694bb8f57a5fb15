"""Tests for token encoding and decoding, checked against the SentencePiece library."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import queries
from shoptrail.llm.resources import get_tokenizer_model_path
from shoptrail.llm.tokenizer import PieceCodec, decode_ids, encode_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows, frame

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        " " * 15,
        "▁",
        "\r\n",
        "\t",
        "the",
        "ing",
        "aaaa",
        "==",
        "<s>",
        "<0x41>",
        "�",
    ]
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_model_path()))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(get_tokenizer_model_path())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_batch_encoding_and_decoding_match_sentencepiece(library, codec, texts):
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids) == [library.decode(row) for row in ids.to_pylist()]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.just(28_705)
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_round_trip_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(PieceCodec, "_merge", lambda self, segment: [5])
    with pytest.raises(ValueError, match="library disagrees"):
        PieceCodec(get_tokenizer_model_path()).round_trip(
            [b"some text"], check_every=32
        )


def test_mismatch_anywhere_in_batch_fails_job(spark, monkeypatch):
    faulty_codec = PieceCodec(get_tokenizer_model_path())
    faulty_codec._ids["7"] = faulty_codec._ids["8"]
    monkeypatch.setattr("shoptrail.llm.tokenizer.PieceCodec", lambda _: faulty_codec)
    batch_df = spark.range(5, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id = 3, 'page 7', 'some text') AS text"
    )
    assert (
        len(
            encode_texts(
                batch_df.filter("doc_id != 3"), get_tokenizer_model_path()
            ).collect()
        )
        == 4
    )
    with pytest.raises(PythonException, match="library disagrees"):
        encode_texts(batch_df, get_tokenizer_model_path()).collect()


def test_encodes_edge_case_rows(spark, library):
    rows = encode_texts(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a" * 50_000)]),
        get_tokenizer_model_path(),
        check_every=1,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(
        (row.ids, row.decoded)
        == (library.encode(row.text or ""), library.decode(row.ids))
        for row in rows
    )
    assert_keeps_extra_columns(rows)
    assert (
        encode_texts(make_documents_df(spark, []), get_tokenizer_model_path()).collect()
        == []
    )


def test_decodes_stored_ids(spark, library):
    ids_df = frame(
        spark,
        "ids array<int>",
        [([1, *library.encode("two words"), None, 2],), ([],), (None,)],
    )
    assert [
        row.decoded for row in decode_ids(ids_df, get_tokenizer_model_path()).collect()
    ] == ["two words", "", ""]


def test_query_digests_match_sentencepiece(spark, library, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (i, library.encode(text))
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (
            i,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for i, ids in encoded
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
