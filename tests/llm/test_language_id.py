"""Tests for language identification against a reference PPM coder and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from caretier.llm import language_id
from caretier.llm.language_id import filter_identified_languages, train_language_model
from caretier.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_tuples

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "né"],
    "bb": ["ka", "ol", "im", "sch"],
    "cc": ["да", "не"],
}


def generate_sentences(count, seed):
    rng = random.Random(seed)
    return [
        (lang, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(12)))
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


def make_language_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for content in map(str.encode, training_texts):
        for pos, byte in enumerate(content):
            for length in range(min(order, pos) + 1):
                counts_by_context[content[pos - length : pos]][byte] += 1
    bits, content = 0, text.encode()
    for pos, byte in enumerate(content):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = counts_by_context[content[pos - length : pos]]
            candidates = {
                symbol: count
                for symbol, count in counts.items()
                if symbol not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits += math.log2(total / candidates.get(byte, len(candidates)))
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "qqq"), ("zz", None), ("zz", "")]
    return train_language_model(
        make_language_df(spark, generate_sentences(20, seed=1) + invalid_rows)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    training_rows = generate_sentences(3, seed=2) * 2
    trained_model = train_language_model(make_language_df(spark, training_rows), order)
    texts = (
        [text for _, text in generate_sentences(1, seed=3)]
        + EDGE_CASE_TEXTS[1:-1]
        + ["k", "ka"]
    )
    expected = [
        [
            compute_reference_bits(
                [t for label, t in training_rows if label == lang], text, order
            )
            for text in texts
        ]
        for lang in SYLLABLES
    ]
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 50)
    np.testing.assert_allclose(trained_model.code_lengths(pa.array(texts)).T, expected)


def test_held_out_predictions_use_full_text(spark, model):
    rows = generate_sentences(30, seed=4)
    rows.append(("bb", f"{rows[0][1]} " * 1000 + f"{rows[30][1]} " * 9000))
    predictions_df = make_language_df(spark, rows).select(
        "lang", model.predict(spark, "text").alias("verdict")
    )
    assert list(model.trees) == list(SYLLABLES)
    assert predictions_df.filter(
        "lang = verdict.lang_pred AND verdict.score > 0.99"
    ).count() == len(rows)


def test_texts_without_letters_are_undetermined(spark, model):
    edge_cases_df = make_language_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    for text, prediction in edge_cases_df.select(
        "text", model.predict(spark, "text")
    ).collect():
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred in SYLLABLES and 1 / 3 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0, None)


def test_ties_are_broken_alphabetically(spark):
    tied_df = make_language_df(spark, [("b", "same words"), ("a", "same words")])
    prediction = train_language_model(tied_df).predict(spark, "text")
    assert tied_df.select(prediction).first()[0][:2] == ("a", 0.5)


def test_pruned_trees_respect_max_nodes_and_give_valid_code_lengths(spark):
    pruned_model = train_language_model(
        make_language_df(spark, generate_sentences(20, seed=1)), max_nodes=120
    )
    assert sum(len(tree._nodes) - 1 for tree in pruned_model.trees.values()) <= 120
    continuations = int.from_bytes(b"\x01 ka\x00") + np.arange(256)
    for tree in pruned_model.trees.values():
        assert np.exp2(-tree.code_lengths(continuations)).sum() <= 1 + 1e-9


def test_filter_rejects_unknown_scripts_and_preserves_columns(spark, model):
    valid_rows = generate_sentences(2, seed=5) * 2
    docs_df = make_language_df(
        spark, [*valid_rows, ("aa", None), ("aa", "123"), ("aa", "漢字かな交じり文")]
    )
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "lang", "text"
    ) == sorted(valid_rows)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = train_language_model(make_language_df(spark, []))
    docs_df = make_language_df(spark, [(None, "word"), (None, "1")])
    assert (
        collect_sorted_tuples(
            docs_df.select(empty_model.predict(spark, "text")["lang_pred"])
        )
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(
        filter_identified_languages(docs_df, empty_model), "text"
    ) == [("word",)]
