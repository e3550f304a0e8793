"""Jobs that land a claims export in the raw zone and convert it to typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretier.errors import ChecksFailed
from caretier.functions.sql import aliased_exprs
from caretier.operators.table_profile import build_table_inventory
from caretier.runtime import map_concurrently, output_folder
from caretier.schemas import CLAIMS_TABLES
from caretier.sources.exports import find_tables, read_export
from caretier.sources.formats import save_parquet
from caretier.sources.raw_zone import count_landed_records, sum_landed_bytes, sync_files
from caretier.sources.tables import table_path

log = logging.getLogger(__name__)


def sync_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "plain",
    expected_tables: int = len(CLAIMS_TABLES),
) -> DataFrame:
    """Sync an export to the raw zone, copying only files that are missing or differ in size.

    A rerun repairs incomplete copies and reads no other files. Files renamed or removed in a
    newer export are retained but no longer read. Returns one row per table with its ``action``
    and its file and byte counts.

    Raises:
        ChecksFailed: After copying, if the export doesn't have ``expected_tables`` tables.
    """
    raw_dir = output_folder(spark, out_dir)
    table_entries = find_tables(spark, data_dir, layout)
    sync_stats = sync_files(spark, data_dir, raw_dir, table_entries)
    totals = sync_stats.groupBy().sum(
        "copied_files", "skipped_files", "copied_bytes", "export_bytes"
    )
    log.info("%s files copied, %s skipped; %s of %s bytes moved", *totals.first())
    if len(table_entries) != expected_tables:
        raise ChecksFailed(
            "sync", [f"expected {expected_tables} tables but saw {len(table_entries)}"]
        )
    action = aliased_exprs(action="if(copied_files > 0, 'copied', 'skipped')")
    return sync_stats.select(
        "table_name", *action, *sync_stats.drop("table_name").columns
    )


def measure_export(
    spark: SparkSession, data_dir: str, layout: str = "plain"
) -> DataFrame:
    """Scan a landed export in full and return each table's record count and size in bytes."""
    table_entries = find_tables(spark, data_dir, layout)
    record_counts = count_landed_records(spark, data_dir, table_entries)
    byte_counts = sum_landed_bytes(spark, data_dir, table_entries)
    return record_counts.join(byte_counts, "table_name", "right").fillna(
        {"landed_rows": 0}
    )


def load_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "plain",
) -> DataFrame:
    """Convert each table in an export to typed Parquet for downstream jobs.

    Compressed CSV isn't splittable and doesn't support column pruning, so it is parsed only once.
    Returns the sizes of the loaded tables.
    """
    out_dir = output_folder(spark, out_dir)
    tables = read_export(spark, data_dir, layout)
    written_tables = map_concurrently(
        spark,
        lambda name: save_parquet(tables[name], table_path(out_dir, name)),
        tables,
    )
    return build_table_inventory(dict(zip(tables, written_tables)))
