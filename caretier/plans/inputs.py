"""Loaders for the derived tables shared by several jobs.

If the data directory contains a table written by its build job, that copy is read, or rejected if
the claims have changed since it was built. Otherwise the requested columns are computed from the
claims, reading only the required source tables.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretier.operators.cohort import build_training_table, required_training_tables
from caretier.operators.features import build_member_features, required_feature_tables
from caretier.operators.frames import filter_splits
from caretier.operators.scores import get_latest_scores
from caretier.runtime import materialize
from caretier.schemas import (
    LABEL_COLUMNS,
    MEMBER_FEATURES,
    NUMERIC_INPUTS,
    TRAINING_FEATURES,
)
from caretier.sources import files
from caretier.sources.formats import read_member_features, read_training_table
from caretier.sources.origins import Origin, require_matching_lineage
from caretier.sources.tables import read_table, read_tables
from caretier.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)


def member_features_path(base_dir: str) -> str:
    """Return the path of the member feature table under ``base_dir``."""
    return f"{base_dir}/member_features"


def training_table_path(base_dir: str) -> str:
    """Return the path of the training table under ``base_dir``."""
    return f"{base_dir}/training_table"


def load_member_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MEMBER_FEATURES
) -> DataFrame:
    """Load ``person_id`` and ``features`` from the member feature table."""
    features = list(dict.fromkeys(features))
    path = member_features_path(data_dir)
    if files.is_complete(spark, path):
        require_matching_lineage(spark, path, data_dir)
        log.info("reading the member features written to %s", path)
        return read_member_features(spark, path).select("person_id", *features)
    return build_member_features(
        read_tables(spark, data_dir, required_feature_tables(features)), features
    )


def load_training_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str] = TRAINING_FEATURES
) -> DataFrame:
    """Load the training table's ``person_id``, ``features`` and labels; the result is cheap to reuse."""
    features = list(dict.fromkeys(features))
    path = training_table_path(data_dir)
    if files.is_complete(spark, path):
        require_matching_lineage(spark, path, data_dir)
        log.info("reading the training table written to %s", path)
        training_df = read_training_table(spark, path)
        return materialize(training_df.select("person_id", *features, *LABEL_COLUMNS))
    return build_training_table(
        read_tables(spark, data_dir, required_training_tables(features)), features
    )


def get_training_study(spark: SparkSession, data_dir: str) -> Study:
    """Return the study definition for the table that ``load_training_rows`` returns."""
    lineage = Origin.of(spark, training_table_path(data_dir))
    return lineage.study if lineage else DEFAULT_STUDY


def load_numeric_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numeric model inputs for the train split."""
    return filter_splits(load_training_rows(spark, data_dir, NUMERIC_INPUTS), "train")


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest parsed score for each batch scoring run and member."""
    return get_latest_scores(read_table(spark, data_dir, "score_output"))
