"""Batch and streaming scoring of the production cohort."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.errors import ChecksFailed
from caretier.functions.sql import aliased_exprs
from caretier.models.registry import ModelVersion
from caretier.models.risk_model import RiskModel
from caretier.models.runs import Run
from caretier.operators.frames import filter_splits, row_count
from caretier.operators.metrics import recall_by_slice
from caretier.operators.scores import TIER_SHARES, rank_worklist
from caretier.plans.inputs import load_training_rows
from caretier.plans.modeling.training import version_in_use
from caretier.runtime import materialize, output_folder, run_concurrently
from caretier.schemas import LABEL_COLUMNS, to_ddl
from caretier.sources import files
from caretier.sources.formats import save_csv, save_matrix, save_parquet
from caretier.sources.tables import stream_table, table_path
from caretier.streaming.scoring import SCORE_LOG_COLUMNS, start_score_capture
from caretier.vocabulary import PROBABILITY_COLUMNS

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("person_id", *PROBABILITY_COLUMNS, "predicted_risk")


def select_production_members(table: DataFrame) -> DataFrame:
    """Return the production split without label columns, so they cannot leak into scoring."""
    return filter_splits(table, "production").drop(*LABEL_COLUMNS)


def score_members(members: DataFrame, model: RiskModel, out_dir: str) -> DataFrame:
    """Write the encoded input, the scores and the ranked worklist, and return the worklist.

    Raises:
        ChecksFailed: If any input row does not have exactly one score. Raised before the
            worklist is written.
    """
    spark = members.sparkSession
    num_features = len(model.encoding.feature_names)
    encoded = members.select("person_id", model.encoding.vector().alias("features"))
    # The CSV files are exports for downstream consumers; nothing here is computed from them.
    scores, _ = run_concurrently(
        spark,
        lambda: materialize(model.score_vectors(encoded).select(*SCORE_COLUMNS)),
        lambda: save_matrix(
            encoded, f"{out_dir}/scoring_input", num_features, ids=["person_id"]
        ),
    )
    agg_exprs = aliased_exprs(
        scores="count(predicted_risk)",
        members="count(DISTINCT person_id)",
        **TIER_SHARES,
    )
    summary = scores.agg(*agg_exprs).withColumn("inputs", row_count(members)).first()
    if not summary.inputs == summary.scores == summary.members:
        mismatch = f"{summary.inputs} rows got {summary.scores} scores for {summary.members} ids"
        raise ChecksFailed("scoring", [mismatch])
    files.write_document(spark, f"{out_dir}/score_summary.json", summary.asDict())
    log.info("scored: %s", summary.asDict())
    worklist = materialize(rank_worklist(scores))
    run_concurrently(
        spark,
        lambda: save_csv(scores, f"{out_dir}/scores"),
        lambda: save_csv(worklist, f"{out_dir}/worklist"),
    )
    return worklist


def batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the production cohort with the active model version and rank it for outreach."""
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    model = RiskModel.load(spark, version_in_use(table, out_dir).model_dir)
    return score_members(select_production_members(table), model, out_dir)


def champion_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_members: int = 30,
) -> DataFrame:
    """Audit the active model's recall on held-out members by gender, race and age band.

    Raises:
        ChecksFailed: If the model was trained on a different table, whose train split may
            include the held-out members.
    """
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    model = RiskModel.load(spark, _require_version_trained_on(table, out_dir).model_dir)
    holdout_df = table.filter("split != 'train'").withColumnRenamed(
        "risk_class", "true_risk"
    )
    audit = recall_by_slice(model.score(holdout_df), ["split"], min_members=min_members)
    return save_csv(audit, f"{out_dir}/fairness_audit")


def _require_version_trained_on(table: DataFrame, out_dir: str) -> ModelVersion:
    version = version_in_use(table, out_dir)
    if not Run.behind(table.sparkSession, version).was_trained_on(table):
        reason = (
            f"version {version.model_version} was trained on another training table"
        )
        raise ChecksFailed("held-out members", [reason])
    return version


class ReplayResult(NamedTuple):
    """The scoring model, the directory containing ``endpoint_capture``, and the captured calls."""

    model: RiskModel
    folder: str
    calls: DataFrame


def replay_production(
    table: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> ReplayResult:
    """Stream the held-out production cohort through the active model and log every call.

    Each model version has its own capture log. The cohort is staged once, with ``person_id`` as
    the ``event_id``, and a restart resumes from the unprocessed staged files.
    """
    spark = table.sparkSession
    version = _require_version_trained_on(table, out_dir)
    model = RiskModel.load(spark, version.model_dir)
    endpoint = f"version-{version.model_version}"
    capture_dir = f"{out_dir}/score_capture/{endpoint}"
    members = select_production_members(table).withColumn(
        "event_id", F.col("person_id")
    )
    if not files.is_complete(spark, table_path(capture_dir, "members")):
        save_parquet(members, table_path(capture_dir, "members"))
    member_stream = stream_table(
        spark, capture_dir, "members", dict(members.dtypes), files_per_batch
    )
    start_score_capture(member_stream, model, capture_dir, endpoint).awaitTermination()
    reader = spark.read.schema(to_ddl(SCORE_LOG_COLUMNS))
    return ReplayResult(
        model, capture_dir, reader.parquet(table_path(capture_dir, "endpoint_capture"))
    )


def stream_score_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay the production cohort as a stream through the active model, capturing every call."""
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    calls = replay_production(table, out_dir, files_per_batch).calls
    return calls.select(
        "person_id", "request_body", *PROBABILITY_COLUMNS, "predicted_risk"
    )
