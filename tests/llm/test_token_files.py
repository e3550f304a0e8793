"""Tests for token files against the tokenizers library, using Spark and memory-mapped reads."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from caretier.llm import token_files
from caretier.llm.common.units import resolve_vocabulary_path
from caretier.llm.jobs import BYTE_TOKENIZER
from caretier.llm.token_files import (
    TokenEncoder,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000,.'!aZé1漢",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def coders(request):
    tokenizer_path = resolve_vocabulary_path(request.param)
    return TokenEncoder(Path(tokenizer_path).read_bytes()), Tokenizer.from_file(
        tokenizer_path
    )


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(coders, texts):
    encoder, tokenizer = coders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=0)
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets)[1:]]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("length", [1, 16, 2048])
def test_round_trip_preserves_documents_and_order(
    spark, tmp_path, many_partitions, small_batches, length
):
    rng = random.Random(length)
    tokenizer_path = resolve_vocabulary_path(BYTE_TOKENIZER)
    input_texts = [
        " ".join(generate_words(rng, size)) for size in (9000, *range(30))
    ] + [*EDGE_CASE_TEXTS, "!! !"]
    docs_df = make_documents_df(
        spark, dict(zip(rng.sample(range(-99, 99), len(input_texts)), input_texts))
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    output_dir = str(tmp_path / "token files")
    doc_ids, texts = zip(
        *collect_sorted_tuples(docs_df.dropna(subset="doc_id"), "doc_id", "text")
    )
    ids = [reference_token_ids(tokenizer, text) for text in texts]
    manifest = write_token_files(
        docs_df, output_dir, tokenizer_path, end_id=0, sequence_length=length
    )

    offsets = accumulate(map(len, ids), initial=0)
    packed = (np.uint32(doc_tokens).tobytes() for doc_tokens in ids)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == [
        *zip(doc_ids, offsets, map(len, ids), packed)
    ]
    assert len(manifest["shards"]) > 1

    sequences = TokenSequences(output_dir)
    allocated_bytes = pa.total_allocated_bytes()
    views = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert {len(tokens) for tokens, _ in views} == {length} and sequences[-1] == views[
        -1
    ]
    tokens, masks = map(pa.concat_arrays, zip(*views))
    assert tokens.filter(masks).to_pylist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]


def test_reads_only_latest_run_in_directory(spark, tmp_path):
    tokenizer_path = resolve_vocabulary_path(BYTE_TOKENIZER)
    for texts in ({1: "first run"}, {}):
        write_token_files(
            make_documents_df(spark, texts), str(tmp_path), tokenizer_path, end_id=0
        )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert (
        len(TokenSequences(str(tmp_path))) == 0 < len(list(tmp_path.glob("*.arrows")))
    )


def test_ignores_shards_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    pack_sequences = token_files._pack_sequences

    def fail_after_writing(*args):
        yield from pack_sequences(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(token_files, "_pack_sequences", fail_after_writing)
    docs_df = make_documents_df(spark, {1: "one two", 2: "three"})
    tokenizer_path = resolve_vocabulary_path(BYTE_TOKENIZER)
    manifest = write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=0)
    assert len(list(tmp_path.glob("*.arrows"))) == 2 * len(manifest["shards"])
    tokens_df = read_token_files(spark, str(tmp_path))
    assert collect_sorted_tuples(tokens_df.drop("ids")) == [
        (1, 0, 3),
        (2, 3, 2),
        (2, 5, 2),
    ]
