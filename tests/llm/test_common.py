"""Tests for word splitting, block packing, the encoder cache, salting and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretier.llm.common import tasks
from caretier.llm.common.components import (
    connected_components,
    local_connected_components,
)
from caretier.llm.common.frames import (
    checkpoint_and_clean_shuffles,
    salt_groups,
    filter_texts_by_id,
)
from caretier.llm.common.parcels import pack_blocks, unpack_blocks
from caretier.llm.common.units import CachingUnitEncoder
from caretier.llm.common.words import WordIndex
from caretier.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, find_connected_components, split_words
from tests.support import collect_sorted_tuples

texts = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab é\x00\t\n\x1c", max_size=30)
)
longs = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@given(texts)
def test_word_index_matches_regex_split_without_hash_collisions(texts):
    words = WordIndex(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spellings.to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), longs, longs)), min_size=1, max_size=3
    )
)
def test_block_packing_round_trips_records_per_group(batches):
    columns = (np.array(rows, np.int64).reshape(-1, 3).T.copy() for rows in batches)
    blocks = pa.Table.from_batches([pack_blocks(*batch) for batch in columns])
    for group in range(4):
        records = unpack_blocks(blocks.filter(blocks["group"].to_numpy() == group), 2)
        expected = [
            list(row[1:]) for rows in batches for row in rows if row[0] == group
        ]
        assert sorted(records.T.tolist()) == sorted(expected)


def test_slices_cover_every_row_once_with_bounded_byte_size(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["abcd", None, "abcd", "x" * 50, "", "abcd", "abcd", "abcd"]
    chunks = [texts[row_slice] for row_slice in tasks.slice_texts(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in chunks)


def test_encoder_caches_units_until_eviction():
    cache_misses = []

    def encode(units):
        cache_misses.extend(units)
        return pa.array([list(unit.encode()) for unit in units], pa.list_(pa.int32()))

    encoder = CachingUnitEncoder(
        lambda content: content == ord(" "), encode, capacity=4
    )
    for text in [" a b a", " b c", " d e f", " f a"]:
        ids, offsets = encoder(pa.array([text, None, text]))
        assert bytes(ids.tolist()).decode() == 2 * text
        assert offsets.tolist() == [0, len(text), len(text), 2 * len(text)]
    assert "".join(cache_misses) == " a b c d e f a"


def test_salting_splits_skewed_key_evenly(spark):
    df = spark.range(3000).withColumn("key", F.expr("if(id < 1000, -1, id)"))
    salted_df = salt_groups(df, ["key"], F.col("id"), F.lit(1 / 128))
    sizes = collect_sorted_tuples(salted_df.groupBy("key", "parts", "part").count())
    assert [(key, num_salts) for key, num_salts, _, _ in sizes[:9]] == [(-1, 8)] * 8 + [
        (1000, 1)
    ]
    assert (
        sum(size for *_, size in sizes) == 3000
        and max(size for *_, size in sizes) < 160
    )


def test_filter_texts_by_id_returns_matches_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    ids_df = spark.range(-5000, 5000).toDF("doc_id")
    result_df = checkpoint_and_clean_shuffles(
        filter_texts_by_id(
            ids_df.withColumn("text", F.lit("t")), ids_df.filter("doc_id % 7 = 0")
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, "t") for doc_id in range(-4998, 5000, 7)
    ]
    assert spark.conf.getAll == original_conf


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_connected_components_match_reference(edges):
    roots = local_connected_components(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(30), edges
    )


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_on_long_chain_and_star_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (7, 7),
        (500, 500),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
