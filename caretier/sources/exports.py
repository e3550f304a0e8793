"""Read claims exports, where each table is a compressed CSV file or a directory of them."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.dates import parse_date
from caretier.runtime import map_concurrently
from caretier.schemas import CLAIMS_COLUMNS, CLAIMS_TABLES, to_ddl
from caretier.sources import files
from caretier.sources.formats import csv_header, read_csv


@dataclass(frozen=True)
class ExportLayout:
    """File naming convention for the tables in an export."""

    prefix: str
    suffix: str


LAYOUTS = {
    "prefixed": ExportLayout(prefix="CDM_", suffix=".csv.bz2"),
    "plain": ExportLayout(prefix="", suffix=".csv.gz"),
}

# Exports include extra copies of some tables for other CDM versions, such as 5.2.2.
VERSIONED_COPY = re.compile(r"\d+\.\d+\.\d+")

# Maps CDM table names to the names used in this project, where they differ.
TABLE_ALIASES = {"location": "member_location"}

# Lists the current files of each raw zone table whose directory also has files from older exports.
MANIFEST = "_manifest.json"


def resolve_table_paths(spark: SparkSession, export_dir: str, entry: str) -> list[str]:
    """Return a table's paths from the manifest, falling back to its own file or directory."""
    path = f"{export_dir}/{MANIFEST}"
    manifest = files.read_json_file(spark, path) if files.exists(spark, path) else {}
    if manifest.get(entry) == []:
        raise FileNotFoundError(f"the latest export has no files in {entry}")
    return [f"{export_dir}/{name}" for name in manifest.get(entry, [entry])]


def find_tables(spark: SparkSession, export_dir: str, layout: str) -> dict[str, str]:
    """Map each lowercase table name in an export to its file or directory name."""
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown export layout {layout!r}; choose from {', '.join(LAYOUTS)}"
        )
    if not files.exists(spark, export_dir):
        raise FileNotFoundError(f"no export folder at {export_dir}")
    layout_spec = LAYOUTS[layout]
    entries = {}
    for entry in files.list_names(spark, export_dir):
        if entry.endswith(layout_spec.suffix) and not VERSIONED_COPY.search(entry):
            table = (
                entry.removeprefix(layout_spec.prefix)
                .removesuffix(layout_spec.suffix)
                .lower()
            )
            entries[TABLE_ALIASES.get(table, table)] = entry
    if not entries:
        raise FileNotFoundError(f"no *{layout_spec.suffix} files in {export_dir}")
    return entries


def read_export_table(
    spark: SparkSession, path: str | list[str], table: str
) -> DataFrame:
    """Read an exported table with its declared types, matching column names case-insensitively.

    The schema is not inferred, so codes keep their leading zeros. Undeclared columns are read as
    strings, except for ``person_id`` and ``*_date``. Empty strings and invalid dates become null.
    """
    declared = {"person_id": "bigint", **CLAIMS_COLUMNS.get(table, {})}
    header = csv_header(spark, path)
    date_cols = [name for name in header if name.endswith("_date")]
    dtypes = {
        col: "string" if col in date_cols else declared.get(col, "string")
        for col in header
    }
    df = read_csv(spark, path, to_ddl(dtypes), nullValue="")
    return df.withColumns({name: parse_date(name) for name in date_cols})


def read_export(
    spark: SparkSession,
    export_dir: str,
    layout: str,
    required: Iterable[str] = CLAIMS_TABLES,
) -> dict[str, DataFrame]:
    """Read all tables in an export, failing if any ``required`` table is missing."""
    entries = find_tables(spark, export_dir, layout)
    missing = [table for table in required if table not in entries]
    if missing:
        raise FileNotFoundError(f"missing from {export_dir}: {', '.join(missing)}")

    def read(name: str) -> DataFrame:
        return read_export_table(
            spark, resolve_table_paths(spark, export_dir, entries[name]), name
        )

    return dict(zip(entries, map_concurrently(spark, read, entries)))
