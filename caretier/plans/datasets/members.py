"""Jobs for the member feature table: one row per person, built from the full claims history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.operators.features import build_member_features, required_feature_tables
from caretier.operators.integrity import check_member_features, null_cells
from caretier.plans.inputs import member_features_path, load_member_features
from caretier.runtime import output_folder
from caretier.sources import files
from caretier.sources.origins import Origin
from caretier.sources.tables import read_table, read_tables
from caretier.study import DEFAULT_STUDY, Study
from caretier.vocabulary import CHRONIC_FLAGS

log = logging.getLogger(__name__)


def member_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the 24-column member feature table, write it as CSV, and save summary statistics."""
    out_dir = output_folder(spark, out_dir)
    origin = Origin.now(spark, data_dir, required_feature_tables(), study)
    features = build_member_features(
        read_tables(spark, data_dir, required_feature_tables()), study=study
    )
    written_df = origin.release(features, member_features_path(out_dir))
    aggregates = aliased_exprs(
        rows="count(*)",
        distinct_members="count(DISTINCT person_id)",
        null_cells=null_cells(written_df),
        **{f"{flag}_prevalence": f"avg({flag})" for flag in CHRONIC_FLAGS},
        any_chronic_prevalence=f"avg(greatest({', '.join(CHRONIC_FLAGS)}))",
    )
    summary = written_df.agg(*aggregates).first().asDict()
    files.write_document(spark, f"{out_dir}/member_features_summary.json", summary)
    log.info("member features: %s", summary)
    return written_df


def feature_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the member features for one row per person, nulls, duplicates and column types."""
    person = read_table(spark, data_dir, "person")
    return check_member_features(load_member_features(spark, data_dir), person)
