"""Resumable end-to-end pipeline from raw claims to the outreach worklist."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caretier.errors import ChecksFailed
from caretier.functions.sql import round_ratio
from caretier.models.learners import CHAMPION, Learner
from caretier.models.registry import Registry
from caretier.operators.comparison import VISITS_BASELINE, with_ground_truth
from caretier.operators.frames import create_local_df
from caretier.operators.metrics import compute_classification_metrics
from caretier.operators.validation import FULL_EXPORT_ROWS, RowRanges, failed_checks
from caretier.plans.datasets.feature_store import load_feature_group
from caretier.plans.datasets.members import member_features
from caretier.plans.datasets.training import build_and_validate_training_table
from caretier.plans.evaluation.baselines import evaluate_baselines
from caretier.plans.ingest.gate import raw_validation_gate
from caretier.plans.inputs import load_training_rows, training_table_path
from caretier.plans.modeling.scoring import select_production_members, score_members
from caretier.plans.modeling.training import register_run
from caretier.runtime import output_folder
from caretier.schemas import to_ddl
from caretier.sources import files
from caretier.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

PROGRESS_COLUMNS = {
    "stage_name": "string",
    "stage_order": "int",
    "finished_in_attempt": "int",
    "output_rows": "bigint",
    "macro_f1": "double",
}


@dataclass(frozen=True)
class Outcome:
    """Metrics and failed checks recorded for a completed stage."""

    output_rows: int
    macro_f1: float | None = None
    failed_checks: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class PipelineStages:
    """Pipeline stages. Each writes to a directory named after it and reads only persisted data."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    study: Study
    learner: Learner
    expected_rows: RowRanges
    strict: bool

    def in_order(self) -> list[Callable[[str], Outcome]]:
        """Return the stages in execution order. Each takes its output directory."""
        return [
            self.raw_validation_gate,
            self.member_features,
            self.training_table,
            self.feature_store_ingest,
            self.benchmark_baselines,
            self.train_and_register,
            self.batch_scoring,
        ]

    def folder_of(self, stage: Callable[[str], Outcome]) -> str:
        """Return the output directory for ``stage``."""
        return f"{self.out_dir}/{stage.__name__}"

    def raw_validation_gate(self, stage_dir: str) -> Outcome:
        report = raw_validation_gate(
            self.spark, self.data_dir, stage_dir, self.expected_rows, self.strict
        )
        return Outcome(report.count(), failed_checks=failed_checks(report))

    def member_features(self, stage_dir: str) -> Outcome:
        return Outcome(
            member_features(self.spark, self.data_dir, stage_dir, self.study).count()
        )

    def training_table(self, stage_dir: str) -> Outcome:
        table, origin, failures = build_and_validate_training_table(
            self.spark, self.data_dir, stage_dir, self.study
        )
        if failures and self.strict:
            raise ChecksFailed("training integrity", failures)
        written_df = origin.release(table, training_table_path(stage_dir))
        return Outcome(written_df.count(), failed_checks=failures)

    def feature_store_ingest(self, stage_dir: str) -> Outcome:
        return Outcome(load_feature_group(self._table, stage_dir).history().count())

    def benchmark_baselines(self, stage_dir: str) -> Outcome:
        baselines = evaluate_baselines(self._table, stage_dir)
        macro_f1_by_baseline = dict(baselines.select("baseline", "macro_f1").collect())
        return Outcome(
            len(macro_f1_by_baseline), macro_f1_by_baseline.get(VISITS_BASELINE)
        )

    def train_and_register(self, stage_dir: str) -> Outcome:
        version = register_run(self._table, stage_dir, self.learner)
        versions = Registry.under(self.spark, stage_dir).versions()
        return Outcome(len(versions), version.metrics["test_macro_f1"])

    def batch_scoring(self, stage_dir: str) -> Outcome:
        model = Registry.under(
            self.spark, self.folder_of(self.train_and_register)
        ).load()
        worklist = score_members(
            select_production_members(self._table), model, stage_dir
        )
        metrics_df = compute_classification_metrics(
            with_ground_truth(worklist, self._table), keys=[]
        )
        return Outcome(
            worklist.count(), metrics_df.selectExpr(round_ratio("macro_f1")).first()[0]
        )

    @cached_property
    def _table(self) -> DataFrame:
        return load_training_rows(self.spark, self.folder_of(self.training_table))


def claims_to_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    learner: Learner = CHAMPION,
    expected_rows: RowRanges = FULL_EXPORT_ROWS,
    strict: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw claims to the worklist, skipping completed stages.

    A stage is marked complete only after its output is fully written, so a restart reruns an
    interrupted stage. Failed checks are recorded; with ``strict`` they also fail the job.
    ``stop_after`` names the last stage to run. Returns one progress row per completed stage.
    """
    out_dir = output_folder(spark, out_dir)
    stages = PipelineStages(
        spark, data_dir, out_dir, study, learner, expected_rows, strict
    )
    stage_names = [stage.__name__ for stage in stages.in_order()]
    if stop_after not in (None, *stage_names):
        raise ValueError(
            f"unknown stage {stop_after!r}; choose from {', '.join(stage_names)}"
        )
    settings = repr((files.qualified(spark, data_dir), study, learner))
    attempt = _start_attempt(spark, f"{out_dir}/progress/attempts.json", settings)

    progress_rows = []
    for order, (name, stage) in enumerate(zip(stage_names, stages.in_order()), start=1):
        path = f"{out_dir}/progress/{name}.json"
        if not files.exists(spark, path):
            log.info("attempt %d: running %s", attempt, name)
            result = asdict(stage(stages.folder_of(stage)))
            metadata = {
                "stage_name": name,
                "stage_order": order,
                "finished_in_attempt": attempt,
            }
            files.write_document(spark, path, {**metadata, **result})
        record = files.read_json_file(spark, path)
        if strict and record["failed_checks"]:
            raise ChecksFailed(name, record["failed_checks"])
        progress_rows.append([record[column] for column in PROGRESS_COLUMNS])
        if name == stop_after:
            break
    return create_local_df(spark, progress_rows, to_ddl(PROGRESS_COLUMNS))


def _start_attempt(spark: SparkSession, path: str, settings: str) -> int:
    """Increment the attempt counter. Reject changed settings, which invalidate completed stages."""
    record = {"attempts": 0, "settings": settings}
    if files.exists(spark, path):
        record = files.read_json_file(spark, path)
    if record["settings"] != settings:
        raise ValueError(
            f"the job was started with {record['settings']}; use another folder"
        )
    record["attempts"] += 1
    files.write_document(spark, path, record)
    return record["attempts"]


def verify_pipeline_resume(
    spark: SparkSession, data_dir: str, learner: Learner = CHAMPION
) -> DataFrame:
    """Stop after the training table stage and resume, to show that no stage runs twice."""
    out_dir = output_folder(spark)
    claims_to_worklist(
        spark, data_dir, out_dir, learner=learner, stop_after="training_table"
    )
    return claims_to_worklist(spark, data_dir, out_dir, learner=learner)
