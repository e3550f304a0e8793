"""Tests for model training, persistence, registration and scoring. Small ensembles train quickly."""

import json
import shutil

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from caretier.errors import ChecksFailed
from caretier.models.encoding import MAX_LEVELS_SETTING, Encoding
from caretier.models.learners import Boosted, Examples, Forest, Logistic
from caretier.models.risk_model import RiskModel
from caretier.operators.frames import create_local_df
from caretier.plans import end_to_end
from caretier.plans.inputs import load_training_rows
from caretier.plans.modeling import promotion
from caretier.plans.monitoring.champion import champion_monitoring
from caretier.runtime import session_settings
from caretier.schemas import NUMERIC_INPUTS
from caretier.vocabulary import PROBABILITY_COLUMNS
from tests.support import macro_f1, collect_sorted_tuples

LEARNERS = {
    "linear": Logistic(),
    "forest": Forest(trees=30),
    "boosted": Boosted(rounds=6),
}
TINY_FOREST = Forest(trees=2, max_depth=2)
PROBABILITIES = list(PROBABILITY_COLUMNS)


@pytest.fixture(scope="module")
def table(spark, built_table):
    return load_training_rows(spark, built_table)


def test_forest_uses_balanced_class_weights(spark):
    # With constant features, each tree is a single leaf predicting the weighted class proportions.
    label_expr = "int(id >= 2400) + int(id >= 2850) AS label_index"
    df = spark.range(3000).selectExpr(
        "id AS person_id", label_expr, "array(1D) AS features"
    )
    (forest,) = Forest(trees=40).fit(Examples.of(df, Forest.task_cost))
    assert list(forest.predictProbability(Vectors.dense(1))) == pytest.approx(
        [1 / 3] * 3, abs=0.02
    )


@pytest.mark.parametrize("family", [Forest, Boosted])
@pytest.mark.parametrize("depth", [0, 31])
def test_rejects_max_depth_outside_supported_range(family, depth):
    with pytest.raises(ValueError, match="from 1 to 30"):
        family(max_depth=depth)


def test_max_levels_argument_overrides_session_setting(spark):
    df = spark.range(10).selectExpr(
        "'85+' age_band", "'Male' gender", "string(id) state"
    )
    with session_settings(spark, {MAX_LEVELS_SETTING: "11"}):
        assert len(Encoding.fit(df, max_levels=12).levels["state"]) == 10
        with pytest.raises(ValueError, match="more than 11 category levels"):
            Encoding.fit(df)


def test_scores_track_model_version_through_promotion_and_rollback(spark, small_data):
    scores = promotion.simulate_promotion_and_rollback(spark, small_data, TINY_FOREST)
    initial, pending, promoted, rolled_back = (
        collect_sorted_tuples(
            scores.where(scores.stage_name == stage),
            "model_version",
            "person_id",
            "proba_high",
        )
        for stage in ("initial", "pending", "promoted", "rolled_back")
    )
    assert initial == pending == rolled_back and len(promoted) == len(initial)
    assert ({row[0] for row in initial}, {row[0] for row in promoted}) == ({1}, {2})
    assert [row[2] for row in initial] != [row[2] for row in promoted]


def test_category_levels_are_fit_on_train_split_in_code_point_order(spark):
    rows = [("<65", "train"), ("85+", "train"), ("65-74", "train"), ("75-84", "test")]
    members = create_local_df(spark, rows, "age_band string, split string").selectExpr(
        "*",
        "'Male' AS gender",
        "'54' AS state",
        *(f"2 AS {name}" for name in NUMERIC_INPUTS),
    )
    encoding = Encoding.fit_on_train(members)
    bands = ["age_band_65-74", "age_band_85+", "age_band_<65"]
    assert encoding.feature_names == [
        *NUMERIC_INPUTS,
        *bands,
        "gender_Male",
        "state_54",
    ]
    vectors = dict(members.select("age_band", encoding.vector()).collect())
    assert vectors["<65"] == [2] * 17 + [0, 0, 1, 1, 1]
    assert vectors["75-84"] == [2] * 17 + [0, 0, 0, 1, 1]


@pytest.mark.parametrize(
    "learner", [Logistic(max_iterations=5), TINY_FOREST, Boosted(rounds=1)]
)
def test_model_outputs_three_probabilities_when_train_split_lacks_a_class(
    table, learner
):
    model = RiskModel.fit(table.where("risk_class != 'High'"), learner)
    scored_pdf = model.score(table).select(*PROBABILITIES, "predicted_risk").toPandas()
    np.testing.assert_allclose(scored_pdf[PROBABILITIES].sum(axis=1), 1)
    assert set(scored_pdf.predicted_risk) == {"Low", "Medium"}


def test_fit_rejects_empty_train_split(table):
    with pytest.raises(ValueError, match="no train rows"):
        RiskModel.fit(table.where("split != 'train'"), TINY_FOREST)


def test_strict_pipeline_stops_on_failed_quality_check(spark, small_data, tmp_path):
    with pytest.raises(ChecksFailed, match="expected_row_count person"):
        end_to_end.claims_to_worklist(spark, small_data, str(tmp_path), strict=True)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "progress",
        "raw_validation_gate",
    ]
    with pytest.raises(ValueError, match="use another folder"):
        end_to_end.claims_to_worklist(
            spark, small_data, str(tmp_path), learner=TINY_FOREST
        )


def test_large_forest_fit_is_split_into_subforests_trained_on_all_rows(spark):
    label_expr = "int(id % 3) AS label_index"
    features_expr = "array(double(id % 3 + id % 5), double(id % 7)) AS features"
    df = spark.range(9000).selectExpr("id AS person_id", label_expr, features_expr)
    learner = Forest(trees=5, max_depth=2)
    examples = Examples.of(df, learner.task_cost, learner.most_tasks)
    subforests = learner.fit(examples)
    assert examples.rows.rdd.getNumPartitions() == 4
    assert [subforest.getNumTrees for subforest in subforests] == [3, 2]
    assert [subforest.summary.predictions.count() for subforest in subforests] == [
        9000,
        9000,
    ]

    model = RiskModel(learner, Encoding({}), subforests)
    member = model.score_vectors(df.where("person_id = 3")).first()
    trees = [tree for subforest in subforests for tree in subforest.trees]
    tree_probas = [
        tuple(tree.predictProbability(Vectors.dense(member.features))) for tree in trees
    ]
    assert len(set(tree_probas)) == 5
    assert [member[name] for name in PROBABILITIES] == pytest.approx(
        np.mean(tree_probas, axis=0)
    )


def test_boosting_uses_few_partitions(spark):
    df = spark.range(90_000).selectExpr(
        "id person_id", "0 label_index", "array(1D) features"
    )
    examples = Examples.of(df, Boosted.task_cost)
    assert (examples.rows.rdd.getNumPartitions(), examples.rows.count()) == (2, 90_000)


def make_correlated_members(spark, size):
    """Generate synthetic rows: correlated counts, their sum, a constant and two one-hot features.

    Only member 0 has the last level of the second categorical feature.
    """
    rng = np.random.default_rng(7)
    latent_risk = rng.gamma(2, size=size)
    counts = rng.poisson(np.outer(latent_risk, [0.2, 1, 3, 8, 20, 40]))
    bands = rng.integers(4, size=size)
    states = rng.geometric(0.2, size).clip(max=19) - 1
    states[0] = 19
    features = [
        counts,
        counts.sum(axis=1),
        np.full(size, 12),
        np.eye(4)[bands],
        np.eye(20)[states],
    ]
    labels = np.digitize(
        latent_risk + bands / 5 + rng.logistic(0, 0.5, size), [1.5, 2.8]
    )
    rows = zip(range(size), labels.tolist(), np.column_stack(features).tolist())
    return create_local_df(
        spark, rows, "person_id bigint, label_index int, features array<double>"
    )


def assert_penalised_optimum(model, df):
    scored_pdf = model.score_vectors(df).toPandas()
    residuals = scored_pdf[PROBABILITIES].to_numpy() - np.eye(3)[scored_pdf.label_index]
    features = np.stack(scored_pdf.features)
    l2_grad = model.parts[0].coefficientMatrix.toArray() / model.learner.inverse_penalty
    assert (
        np.abs(
            (residuals.T @ features + l2_grad) / np.linalg.norm(features, axis=0)
        ).max()
        < 1e-3
    )
    assert np.abs(residuals.mean(axis=0)).max() < 1e-5


@pytest.mark.parametrize("size", [5_000, 50_000])
def test_logistic_fit_converges_in_few_iterations_regardless_of_size(
    spark, monkeypatch, size
):
    iterations = []
    original_fit = LogisticRegression.fit

    def fit_and_record_iterations(*args):
        model = original_fit(*args)
        iterations.append(model.summary.totalIterations)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record_iterations)
    df = make_correlated_members(spark, size)
    submodels = Logistic().fit(Examples.of(df, Logistic.task_cost))
    assert 0 < sum(iterations) <= 50
    assert_penalised_optimum(RiskModel(Logistic(), Encoding({}), submodels), df)


@pytest.mark.parametrize(
    ("tier", "inputs"),
    [
        ("least(label_index, 1)", "features"),
        ("1", "features"),
        ("label_index", "array(12D, 1D)"),
        (
            "label_index",
            "transform(features, (x, i) -> if(person_id = 1 AND i < 7, 1e4 * x, x))",
        ),
    ],
    ids=["two classes", "one class", "equal inputs", "catch-all member"],
)
def test_large_logistic_fit_reaches_optimum_on_degenerate_data(spark, tier, inputs):
    columns = ("person_id", f"{tier} AS label_index", f"{inputs} AS features")
    df = make_correlated_members(spark, 5_000).selectExpr(*columns)
    learner = Logistic(inverse_penalty=4)
    submodels = learner.fit(Examples.of(df, learner.task_cost))
    assert_penalised_optimum(RiskModel(learner, Encoding({}), submodels), df)
