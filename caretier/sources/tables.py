"""Read input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from caretier.operators.frames import create_local_df
from caretier.operators.integrity import table_checksum_sql
from caretier.runtime import map_concurrently
from caretier.schemas import CLAIMS_TABLES, to_ddl
from caretier.sources import files

SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``."""
    return f"{folder}/{name}{SUFFIX}"


def _require_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    missing = [
        name for name in names if not files.exists(spark, table_path(folder, name))
    ]
    if missing:
        raise FileNotFoundError(f"missing from {folder}: {', '.join(missing)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single Parquet table."""
    _require_tables(spark, folder, [name])
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = CLAIMS_TABLES,
    optional: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Read the required tables in ``names`` and any ``optional`` tables that exist.

    Raises ``FileNotFoundError`` listing any required tables that are missing.
    """
    names = list(dict.fromkeys(names))
    _require_tables(spark, folder, names)
    names += [
        name for name in optional if files.exists(spark, table_path(folder, name))
    ]
    paths = [table_path(folder, name) for name in names]
    return dict(
        zip(
            names, map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
        )
    )


def list_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Recursively list the files under ``paths`` with their sizes and modification times.

    The ``file`` column is relative to ``root``, which must be a fully qualified path.
    """
    if not paths:
        return create_local_df(
            spark, [], "file string, bytes bigint, modified timestamp"
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    path_expr = f"substring(path, {len(root) + 2}) AS file"
    return files_df.selectExpr(
        path_expr, "length AS bytes", "modificationTime AS modified"
    )


def fingerprint_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Return a checksum that changes when a file in these tables is added, removed or rewritten."""
    root = files.qualified(spark, folder)
    paths = [table_path(root, name) for name in names]
    files_df = list_files(
        spark, root, [path for path in paths if files.exists(spark, path)]
    )
    return files_df.selectExpr(f"string({table_checksum_sql(files_df)})").first()[0]


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source with an explicit schema."""
    _require_tables(spark, folder, [name])
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Read another stream's output by its literal path so that only committed files are included.
    if files.exists(spark, f"{table_path(folder, name)}/_spark_metadata"):
        return reader.parquet(table_path(folder, name))
    # Use a glob pattern because the streaming file source rejects a literal path to a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
