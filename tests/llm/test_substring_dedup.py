"""Tests for substring deduplication against a brute-force lookup of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caretier.llm.common import parcels, tasks
from caretier.llm.common.frames import select_document_texts
from caretier.llm.substring_dedup import (
    check_quotes,
    find_duplicate_spans,
    quote_sources,
    remove_duplicate_spans,
)
from caretier.llm.suffix_trees import PathEncoding, partition_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        starts = [pos for pos, passage in enumerate(windows) if passage in seen]
        duplicate_positions = {
            pos + offset for pos in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )
        results.append((doc_id, len(words), len(duplicate_positions), deduped_text))
        seen.update(windows)
    return results


def make_overlapping_texts(seed, count=40):
    """Build texts that share passages, some with one word changed, keyed by random IDs."""
    rng = random.Random(seed)
    word_lists = [generate_words(rng, 80)]
    boilerplate = generate_words(rng, 15)
    while len(word_lists) < count:
        source = rng.choice(word_lists)
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randrange(5, 70)]
        passage[rng.randrange(len(passage))] += rng.choice(["", "!"])
        word_lists.append(
            generate_words(rng, 9)
            + passage
            + boilerplate * rng.randrange(3)
            + generate_words(rng, 9)
        )
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    texts += [*EDGE_CASE_TEXTS, "la " * 150, "la " * 14, texts[3], texts[5]]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(("window", "per_group"), [(13, 1_000_000), (13, 20), (1, 500)])
def test_span_removal_matches_brute_force(spark, monkeypatch, window, per_group):
    # The smallest per_group value produces enough groups to be routed through relays.
    monkeypatch.setattr(parcels, "MAX_DIRECT_GROUPS", 20)
    texts = make_overlapping_texts(window + per_group)
    expected = brute_force_dedup(texts, window)
    duplicate_row = [row for row in expected if row[0] == list(texts)[-1]]
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, texts), window, per_group
    )
    assert collect_sorted_tuples(deduped_df) == sorted(expected + duplicate_row)


@pytest.mark.parametrize("per_group", [1000, 1])
def test_path_collisions_are_not_treated_as_duplicates(spark, per_group):
    # An edge is encoded in one bit at this depth, so half of the distinct endings share a path.
    prefix = " ".join(generate_words(random.Random(1), 39))
    texts = {doc_id: f"{prefix} end{doc_id % 12}" for doc_id in range(30)}
    texts[-1] = f"{prefix} end0 {prefix} end1 {prefix} end2 {prefix} end3"
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, texts), 40, per_group
    ).distinct()
    assert collect_sorted_tuples(deduped_df) == brute_force_dedup(texts, 40)


def test_duplicate_span_is_maximal_and_references_first_occurrence(spark):
    rng = random.Random(2)
    long_doc_words = generate_words(rng, 200_000)
    texts = {
        9: ["x", *long_doc_words[-60:], "y"],
        5: long_doc_words,
        7: long_doc_words[100:112],
        8: generate_words(rng, 20) * 2,
    }
    docs_df = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    assert collect_sorted_tuples(find_duplicate_spans(docs_df)) == [
        (9, 1, 60, 5, 199_940)
    ]


def test_suffix_partition_sizes_are_bounded_under_skew(spark):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(generate_words(rng, 112) if doc_id % 3 else ["la"] * 112)
        for doc_id in range(90)
    }
    texts_df = select_document_texts(make_documents_df(spark, texts)).distinct()
    encoding = PathEncoding(13)
    plan = partition_suffixes(texts_df, encoding, per_group=300)
    (batch,) = texts_df.toArrow().combine_chunks().to_batches()
    sizes = np.bincount(plan.deal(encoding.leaves(batch, 13))[0])
    assert sum(sizes) == 9000 and max(sizes) <= 700


def test_batch_size_is_bounded_by_passage_bytes_even_for_short_sources(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 2000)
    text = b"word " * 20
    spans = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_words": 13,
            "source_id": 0,
            "source_start": start,
        }
        for doc_id in range(1, 101)
        for start in range(8)
    ]
    passage_batches = list(
        quote_sources([pa.record_batch({"text": [text], "spans": [spans]})])
    )
    rows = pa.concat_batches(passage_batches).to_pylist()
    assert rows == [{**span, "passage": text[:64]} for span in spans]
    assert 64 * max(map(len, passage_batches)) <= 2000 + 64

    candidates = [
        {"text": text, "spans": rows[offset : offset + 8]}
        for offset in range(0, len(rows), 8)
    ]
    verified_batches = list(check_quotes(13, [pa.RecordBatch.from_pylist(candidates)]))
    assert pa.concat_batches(verified_batches).to_pylist() == [
        {**span, "stray": None} for span in spans
    ]
    assert 64 * max(map(len, verified_batches)) <= 2000 + 8 * 64


def test_adjacent_paths_diverge_at_first_differing_word():
    batch = pa.record_batch(
        {"doc_id": [1] * 4, "text": ["a b c", "a b c", "a b x", "y b x"]}
    )
    paths, _, starts = PathEncoding(3).leaves(batch, 3)
    assert PathEncoding(3).shared_depths(paths).tolist() == [0, 3, 2, 0] and not np.any(
        starts
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "too short"}])
def test_removes_nothing_from_texts_shorter_than_window(spark, texts):
    assert collect_sorted_tuples(
        remove_duplicate_spans(make_documents_df(spark, texts)).distinct()
    ) == brute_force_dedup(texts, 13)
