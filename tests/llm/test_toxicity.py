"""Tests for the classifier chain on held-out texts. All insults and threats are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caretier.llm.toxicity import (
    ChainSettings,
    ChainClassifier,
    score_toxicity,
    train_classifier_chain,
    extract_word_features,
)
from caretier.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FAST_SETTINGS = ChainSettings(folds=2, iterations=15)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, insult int, threat int")
    )


def test_classifies_held_out_texts_with_unseen_word_forms(spark):
    rng = random.Random(1)
    texts = {}
    ground_truth = []
    for doc_id in range(500):
        is_insult = doc_id % 3 == 0
        is_threat = doc_id % 6 == 0
        words = generate_words(rng, 30_000 if doc_id in (498, 499) else 30)
        words += [f"«Blorgish{doc_id}»"] * is_insult + ["SMITE!"] * is_threat
        texts[doc_id] = " ".join(words)
        ground_truth.append((doc_id, int(is_insult), int(is_threat)))
    edge_case_labels = [(0, 0, None), (1, None, None), (None, 1, 1), (7777, 1, 1)]
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, ground_truth[:400] + edge_case_labels)
    chain = train_classifier_chain(
        docs_df, labels_df, ["insult", "threat"], FAST_SETTINGS
    )
    scored_df = score_toxicity(docs_df, chain).filter("doc_id >= 400").distinct()
    assert (
        collect_sorted_tuples(scored_df, "doc_id", "insult", "threat")
        == ground_truth[400:]
    )
    assert [len(classifier.earlier_weights) for classifier in chain] == [0, 1]


def test_downstream_classifier_trains_on_out_of_fold_scores(spark):
    # Paired documents share a word and a random label. A model must see both to learn the label.
    rng = random.Random(2)
    pair_labels = [rng.randrange(2) for _ in range(150)]
    docs_df = make_documents_df(
        spark, {doc_id: f"{doc_id // 2:03d}" for doc_id in range(300)}
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, pair_labels[doc_id // 2], pair_labels[doc_id // 2])
            for doc_id in range(300)
        ],
    )
    settings = ChainSettings(folds=2, iterations=15, min_chi_square=1.6, penalty=0.1)
    insult_model, threat_model = train_classifier_chain(
        docs_df, labels_df, ["insult", "threat"], settings
    )
    assert (
        len(insult_model.features) == sum(pair_labels)
        and insult_model.weights.min() > 2
    )
    assert abs(threat_model.earlier_weights[0]) < 2


def test_scores_match_hand_computed_values_including_edge_cases(spark):
    _, (insult_feature,) = extract_word_features(pa.array(["bah"]))
    chain = [
        ChainClassifier(
            "insult", np.array([insult_feature]), np.array([2.0]), np.zeros(0), -2.0
        ),
        ChainClassifier(
            "threat", np.zeros(0, np.int64), np.zeros(0), np.array([4.0]), -1.0
        ),
    ]
    docs_df = make_documents_df(spark, dict(enumerate(["Bah, bah!", *EDGE_CASE_TEXTS])))
    toxic_row, *other_rows = collect_sorted_tuples(score_toxicity(docs_df, chain))
    assert toxic_row == (0, 0.5, True, pytest.approx(0.7310586), True)
    baseline_scores = (pytest.approx(0.1192029), False, pytest.approx(0.3721070), False)
    assert [row[1:] for row in other_rows] == [baseline_scores] * (
        len(EDGE_CASE_TEXTS) + 2
    )


def test_sample_is_capped_and_constant_labels_give_constant_predictions(spark):
    docs_df = make_documents_df(
        spark, {doc_id: "bah" if doc_id % 2 else "fine" for doc_id in range(100)}
    )
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2, 1) for doc_id in range(100)]
    )
    chain = train_classifier_chain(
        docs_df, labels_df, ["threat", "insult"], ChainSettings(max_examples=1)
    )
    assert (
        len(
            collect_sorted_tuples(
                score_toxicity(docs_df, chain)
                .filter("threat")
                .drop("doc_id")
                .distinct()
            )
        )
        == 1
    )


def test_empty_training_set_flags_nothing(spark):
    chain = train_classifier_chain(
        make_documents_df(spark, {}), make_labels_df(spark, []), ["insult", "threat"]
    )
    assert score_toxicity(make_documents_df(spark, {}), chain).isEmpty()
    assert (
        score_toxicity(make_documents_df(spark, {1: "bah"}), chain)
        .filter("insult OR threat")
        .isEmpty()
    )
