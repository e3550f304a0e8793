"""Promotion of approved model versions to production, and rollback."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.errors import ChecksFailed, NoModel
from caretier.models.learners import CHAMPION, Learner, Logistic
from caretier.models.registry import Registry
from caretier.models.runs import Run
from caretier.operators.frames import union_by_name
from caretier.plans.inputs import load_training_rows
from caretier.plans.modeling.scoring import select_production_members
from caretier.plans.modeling.training import CHAMPION_RUN, register_run
from caretier.runtime import map_concurrently, output_folder
from caretier.sources.formats import save_parquet
from caretier.vocabulary import PROBABILITY_COLUMNS

log = logging.getLogger(__name__)


def promote_version(spark: SparkSession, out_dir: str, version: int) -> DataFrame:
    """Promote an approved model version to production and return the deployment history."""
    registry = Registry.under(spark, out_dir)
    registry.promote(version)
    return registry.production_log()


def roll_back_production(spark: SparkSession, out_dir: str) -> DataFrame:
    """Roll production back to the previous model version and return the deployment history."""
    registry = Registry.under(spark, out_dir)
    registry.roll_back()
    return registry.production_log()


def score_in_production(
    spark: SparkSession, data_dir: str, out_dir: str, batch_name: str
) -> DataFrame:
    """Score the production cohort with the promoted model, tagging each score with its version."""
    return _score(load_training_rows(spark, data_dir), out_dir, batch_name)


def _score(table: DataFrame, out_dir: str, batch_name: str) -> DataFrame:
    registry = Registry.under(table.sparkSession, out_dir)
    if (version := registry.in_production()) is None:
        raise NoModel(f"no version in {registry.folder} was promoted")
    scored = registry.load(version).score(select_production_members(table))
    version_col = F.lit(version).alias("model_version")
    scores = scored.select(
        "person_id", version_col, *PROBABILITY_COLUMNS, "predicted_risk"
    )
    return save_parquet(scores, f"{out_dir}/production_scores/{batch_name}")


def simulate_promotion_and_rollback(
    spark: SparkSession, data_dir: str, successor: Learner = CHAMPION
) -> DataFrame:
    """Replace a logistic model and roll back to it in a scratch directory, scoring at each stage.

    The stages are ``initial``, ``pending`` (promotion is rejected because the successor is not yet
    approved), ``promoted`` and ``rolled_back``. Returns the scores written at all four stages.
    """
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark)
    registry = Registry.under(spark, out_dir)
    stage_scores = []
    learners = {"logistic": Logistic(), CHAMPION_RUN: successor}
    map_concurrently(
        spark,
        lambda name: Run.under(spark, out_dir, name).train(table, learners[name]),
        learners,
    )

    def register_model(name: str) -> int:
        return register_run(table, out_dir, learners[name], name).model_version

    def score_stage(stage: str) -> None:
        stage_scores.append(
            _score(table, out_dir, stage).select(F.lit(stage).alias("stage_name"), "*")
        )

    initial_version = register_model("logistic")
    registry.decide(initial_version, approved=True)
    registry.promote(initial_version)
    score_stage("initial")

    successor_version = register_model(CHAMPION_RUN)
    try:
        registry.promote(successor_version)
    except ChecksFailed as exc:
        log.info("refused as it should be: %s", exc)
    score_stage("pending")

    registry.decide(successor_version, approved=True)
    registry.promote(successor_version)
    score_stage("promoted")

    registry.roll_back()
    score_stage("rolled_back")
    return union_by_name(stage_scores)
