"""Tests for piece encoding and decoding against the sentencepiece library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caretier.llm.common.units import resolve_vocabulary_path
from caretier.llm.jobs import PIECE_MODEL
from caretier.llm.piece_coding import PieceCodec, decode_pieces, encode_pieces
from caretier.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(Path(model_path).read_bytes())


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁aeht.=-\n1é", max_size=60), max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    assert codec.encode(texts).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


def test_encode_matches_sentencepiece_on_random_piece_sequences(codec, library):
    rng = random.Random(1)
    texts = [library.decode(rng.choices(range(len(library)), k=8)) for _ in range(5000)]
    assert codec.encode(texts).to_pylist() == list(map(packed, library.encode(texts)))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 260) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([packed(ids)])) == [library.decode(ids)]


def test_check_raises_on_mismatched_ids(codec, library):
    with pytest.raises(ValueError, match="disagrees"):
        codec.check("one text", pa.array([packed(library.encode("another"))]))


def test_all_rows_round_trip(spark, library, model_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " " * 5000,
                " ".join(generate_words(random.Random(1), 50_000)),
            ]
        )
    )
    docs_df = make_documents_df(spark, texts)
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in collect_sorted_tuples(docs_df, "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), packed(ids), library.decode(ids)) for doc_id, ids in encoded
    ]
    assert (
        collect_sorted_tuples(
            encode_pieces(docs_df, model_path, round_trip=True, check_every=1)
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            decode_pieces(encode_pieces(docs_df, model_path), model_path)
        )
        == expected
    )


def test_handles_empty_tables_null_ids_and_invalid_utf8(spark, model_path):
    assert encode_pieces(make_documents_df(spark, {}), model_path).isEmpty()
    null_ids_df = create_local_df(spark, [(None,)], "ids binary")
    assert collect_sorted_tuples(decode_pieces(null_ids_df, model_path), "text") == [
        ("",)
    ]
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_tuples(
        encode_pieces(invalid_utf8_df, model_path, round_trip=True), "decoded"
    ) == [("a\ufffdb",)]
