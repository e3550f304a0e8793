"""Jobs for the training table: each cohort member's historical features, future risk class and split."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretier.errors import ChecksFailed
from caretier.models.encoding import Encoding
from caretier.operators.cohort import (
    ELIGIBILITY_TABLES,
    LABEL_TABLES,
    build_training_table,
    cohort_status,
    count_funnel,
    label_cohort,
    split_cohort,
    required_training_tables,
)
from caretier.operators.integrity import check_training_table
from caretier.operators.validation import failed_checks, require_passed
from caretier.plans.inputs import (
    load_training_rows,
    get_training_study,
    training_table_path,
)
from caretier.runtime import materialize, output_folder, run_concurrently
from caretier.sources import files
from caretier.sources.formats import read_training_table, save_csv, save_json
from caretier.sources.origins import Origin
from caretier.sources.tables import read_tables
from caretier.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)


def _report_funnel(status_df: DataFrame, out_dir: str) -> None:
    funnel = count_funnel(status_df).first().asDict()
    files.write_document(
        status_df.sparkSession, f"{out_dir}/cohort_funnel.json", funnel
    )
    log.info("cohort: %s", funnel)


def cohort_eligibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Flag whether each member has coverage across both windows and whether they are censored by death."""
    status_df = materialize(
        cohort_status(read_tables(spark, data_dir, ELIGIBILITY_TABLES), study)
    )
    _report_funnel(status_df, output_folder(spark, out_dir))
    return status_df


def cohort_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count all members, eligible members, and members remaining after censoring."""
    return count_funnel(
        cohort_status(read_tables(spark, data_dir, ELIGIBILITY_TABLES), study)
    )


def risk_labels(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Score each cohort member's utilization in the outcome window and assign a risk class."""
    return label_cohort(read_tables(spark, data_dir, LABEL_TABLES), study)


def stratified_split(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split each risk class into train, validation, test and production, with exact sizes."""
    return split_cohort(read_tables(spark, data_dir, LABEL_TABLES), study)


def build_and_validate_training_table(
    spark: SparkSession, data_dir: str, out_dir: str, study: Study = DEFAULT_STUDY
) -> tuple[DataFrame, Origin, list[str]]:
    """Build the training table and write its cohort and integrity reports.

    Returns the unreleased table, its lineage metadata, and a message for each failed check.
    """
    origin = Origin.now(spark, data_dir, required_training_tables(), study)
    claims = read_tables(spark, data_dir, required_training_tables())
    table, _ = run_concurrently(
        spark,
        lambda: build_training_table(claims, study=study),
        lambda: _report_funnel(cohort_status(claims, study), out_dir),
    )
    checks = save_json(
        check_training_table(table, study), f"{out_dir}/training_integrity"
    )
    return table, origin, failed_checks(checks)


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    strict: bool = False,
) -> DataFrame:
    """Build and validate the labeled training table, and release it as CSV if all checks pass.

    If a check fails, any previous release is left unchanged. The new table is still returned
    unless ``strict`` is set, in which case ``ChecksFailed`` is raised.
    """
    out_dir = output_folder(spark, out_dir)
    table, origin, failures = build_and_validate_training_table(
        spark, data_dir, out_dir, study
    )
    if not failures:
        origin.release(table, training_table_path(out_dir))
    elif strict:
        raise ChecksFailed("training integrity", failures)
    else:
        log.warning("the training table was not released: %s", "; ".join(failures))
    return table


def training_integrity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the training table for nulls, split proportions, class balance and duplicate members.

    Expected proportions come from the study used to build the table. If ``strict`` is set,
    failures raise a ``ChecksFailed`` that lists every failed check.
    """
    checks = check_training_table(
        load_training_rows(spark, data_dir), get_training_study(spark, data_dir)
    )
    if strict:
        require_passed(checks, "training integrity")
    return checks


def encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the encoding on the train split and encode each row as a feature vector and class index.

    The ordered feature names are saved alongside the source table for later scoring.
    """
    encoding_dir = f"{output_folder(spark, out_dir)}/encoding"
    save_csv(load_training_rows(spark, data_dir), training_table_path(encoding_dir))
    table = read_training_table(spark, training_table_path(encoding_dir))
    encoding = Encoding.fit_on_train(table)
    encoding.save(spark, f"{encoding_dir}/encoding.json")
    return encoding.encode(table)
