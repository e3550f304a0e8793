"""Jobs that process the raw output of external batch scorers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretier.operators.scores import (
    get_latest_scores,
    rank_worklist,
    get_rejected_lines,
)
from caretier.plans.inputs import run_scores
from caretier.runtime import output_folder, run_concurrently
from caretier.sources.formats import save_csv, save_parquet
from caretier.sources.tables import read_table

log = logging.getLogger(__name__)


def parse_score_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw scorer lines into probabilities and a risk class, and quarantine invalid lines."""
    out_dir = output_folder(spark, out_dir)
    lines = read_table(spark, data_dir, "score_output")

    def quarantine_rejected_lines() -> None:
        rejected_df = save_parquet(
            get_rejected_lines(lines), f"{out_dir}/score_line_errors"
        )
        for reason, count in rejected_df.groupBy("problem").count().collect():
            log.warning("%d score lines were set aside: %s", count, reason)

    scores, _ = run_concurrently(
        spark,
        lambda: save_csv(get_latest_scores(lines), f"{out_dir}/parsed_scores"),
        quarantine_rejected_lines,
    )
    return scores


def score_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorer lines that have no member ID or fewer than three numeric values."""
    return get_rejected_lines(read_table(spark, data_dir, "score_output"))


def risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all members of each run by their probability of High risk, for outreach."""
    columns = ["run_name", "person_id", "proba_high", "predicted_risk"]
    return rank_worklist(run_scores(spark, data_dir).select(*columns), ["run_name"])
