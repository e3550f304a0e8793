"""Tests for model metrics and champion selection against hand-computed and brute-force results."""

import random

import pytest

from caretier.operators.comparison import VISITS_BASELINE, select_champion
from caretier.operators.frames import create_local_df
from caretier.operators.metrics import (
    recall_by_slice,
    compute_roc_auc,
    build_score_card,
)
from caretier.vocabulary import RISK_CLASSES
from tests.support import collect_sorted_tuples

TIERS = {tier[0]: tier for tier in RISK_CLASSES}


def make_predictions_df(spark, labels, predictions):
    rows = [
        ("run", TIERS[label], TIERS[pred]) for label, pred in zip(labels, predictions)
    ]
    return create_local_df(
        spark, rows, "run string, true_risk string, predicted_risk string"
    )


def test_score_card_matches_hand_computed_metrics(spark):
    metrics = (
        build_score_card(make_predictions_df(spark, "LLMMHH", "LMMMHL"), ["run"])
        .first()
        .metrics
    )
    assert metrics.confusion_matrix == [[1, 1, 0], [0, 2, 0], [1, 0, 1]]
    assert [metrics.per_class[tier].f1 for tier in RISK_CLASSES] == [0.5, 0.8, 0.6667]
    assert (metrics.macro_f1, metrics.accuracy, metrics.high_risk_recall) == (
        0.6556,
        0.6667,
        0.5,
    )
    assert metrics.roc_auc_ovr == 0.75


def test_missing_class_scores_zero_and_roc_auc_is_null(spark):
    metrics = (
        build_score_card(make_predictions_df(spark, "LM", "LM"), ["run"])
        .first()
        .metrics
    )
    assert (metrics.macro_f1, metrics.high_risk_recall, metrics.roc_auc_ovr) == (
        0.6667,
        0,
        None,
    )


def test_roc_auc_matches_pairwise_concordance(spark, many_partitions):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaab"), rng.choice(RISK_CLASSES))
        + tuple(
            rng.choice([0.5, round(rng.random(), 1), rng.random()])
            for _ in RISK_CLASSES
        )
        for _ in range(600)
    ]
    schema = """run string, true_risk string,
                proba_low double, proba_medium double, proba_high double"""
    results = compute_roc_auc(create_local_df(spark, rows, schema), ["run"]).collect()

    assert len(results) == 6
    for result in results:
        column = 2 + RISK_CLASSES.index(result.risk_class)
        scores = [
            (row[1] == result.risk_class, row[column])
            for row in rows
            if row[0] == result.run
        ]
        positives = [score for is_positive, score in scores if is_positive]
        negatives = [score for is_positive, score in scores if not is_positive]
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        assert result.auc == pytest.approx(
            sum(concordance) / len(concordance), abs=1e-12
        )


def test_recall_by_slice_excludes_small_and_null_slices(spark):
    rows = [(race, "High", "Low") for race in [1] * 29 + [2] * 30 + [None] * 40]
    df = create_local_df(
        spark, rows, "race int, true_risk string, predicted_risk string"
    )
    assert collect_sorted_tuples(recall_by_slice(df, [], ["race"])) == [
        ("race", "2", "High", 30, 0, 0.0)
    ]


@pytest.mark.parametrize(
    ("recalls", "test_scores", "champions", "accepted"),
    [
        ((0.69, 0.70, 0.9), (0.9, 0.6, 0.9), ["b"], ["b"]),
        ((0.69, 0.70, 0.9), (0.9, 0.5, 0.9), ["b"], []),
        ((0.8, 0.8, 0.8), (None, 0.9, 0.9), ["a"], []),
        ((0.1, 0.2, 0.3), (0.9, 0.9, 0.9), [], []),
    ],
)
def test_champion_must_meet_recall_threshold_and_strictly_beat_baseline(
    spark, recalls, test_scores, champions, accepted
):
    leaderboard_df = create_local_df(
        spark,
        zip("abc", (0.8, 0.75, 0.75), recalls, test_scores, (1, 2, 3)),
        """run_name string, val_macro_f1 double, val_high_recall double, test_macro_f1 double,
           run_rank int""",
    )
    baselines_df = create_local_df(
        spark, [(VISITS_BASELINE, 0.5)], "baseline string, macro_f1 double"
    )
    runs = select_champion(leaderboard_df, baselines_df).collect()
    assert [run.run_name for run in runs if run.is_champion] == champions
    assert [run.run_name for run in runs if run.accepted] == accepted
