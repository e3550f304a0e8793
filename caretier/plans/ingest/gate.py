"""Data quality gate for raw claims."""

from pyspark.sql import DataFrame, SparkSession

from caretier.operators.validation import (
    FULL_EXPORT_ROWS,
    RowRanges,
    require_passed,
    validate_claims,
)
from caretier.runtime import output_folder
from caretier.schemas import OPTIONAL_TABLES
from caretier.sources.formats import save_json
from caretier.sources.tables import read_tables


def raw_validation_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_rows: RowRanges = FULL_EXPORT_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Check raw claims for empty tables, unexpected row counts, orphan rows and duplicate keys.

    The full report is always written. With ``strict``, failures then raise ``ChecksFailed``.
    """
    checks = validate_claims(
        read_tables(spark, data_dir, optional=OPTIONAL_TABLES), expected_rows
    )
    report = save_json(checks, f"{output_folder(spark, out_dir)}/validation_report")
    if strict:
        require_passed(report, "raw validation")
    return report
