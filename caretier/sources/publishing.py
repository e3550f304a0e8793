"""Publish derived tables as CSV for consumers outside Spark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.errors import ChecksFailed
from caretier.functions.sql import aliased_exprs, quoted
from caretier.operators.frames import union_by_name
from caretier.operators.integrity import table_checksum_sql
from caretier.runtime import map_concurrently, materialize
from caretier.sources import files
from caretier.sources.formats import CSV_WRITE_OPTIONS, read_csv, save_csv
from caretier.vocabulary import SPLITS


def publish(
    sources: Mapping[str, DataFrame | None], folder: str, **metrics: str
) -> DataFrame:
    """Write each source to its own directory, overwriting existing output, and verify the result.

    Returns one row per table with ``source_rows``, ``column_count``, ``published_rows``,
    ``verified`` and the SQL aggregates in ``metrics``, computed on the published data.

    Raises:
        ChecksFailed: If any source is None or any published table differs from its source.
            Raised after all available sources are published, and lists every failure.
    """
    source_dfs = {name: df for name, df in sources.items() if df is not None}
    errors = [f"{name} has no source" for name in sources if name not in source_dfs]
    if not source_dfs:
        raise ChecksFailed("publishing", errors)

    def publish_table(name: str) -> DataFrame:
        target_df = save_csv(source_dfs[name], f"{folder}/{name}")
        return verify_copy(name, source_dfs[name], target_df, metrics)

    spark = next(iter(source_dfs.values())).sparkSession
    report_df = materialize(
        union_by_name(map_concurrently(spark, publish_table, source_dfs))
    )
    mismatches = report_df.filter("NOT verified").collect()
    errors += [f"{row.table_name} differs from its source" for row in mismatches]
    if errors:
        raise ChecksFailed("publishing", errors)
    return report_df


def verify_copy(
    name: str,
    source_df: DataFrame,
    target_df: DataFrame,
    metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a one-row report reconciling ``target_df`` with ``source_df`` by checksum."""
    metrics = metrics or {}
    return (
        target_df.agg(*aliased_exprs(found=table_checksum_sql(target_df), **metrics))
        .withColumn(
            "expected", source_df.agg(F.expr(table_checksum_sql(source_df))).scalar()
        )
        .selectExpr(
            f"{quoted(name)} AS table_name",
            "expected.size AS source_rows",
            f"{len(target_df.columns)} AS column_count",
            "found.size AS published_rows",
            *metrics,
            "found <=> expected AS verified",
        )
    )


def split_path(folder: str, split: str) -> str:
    """Return the output path that ``publish_splits`` uses for ``split``."""
    return f"{folder}/dataset={split}"


def publish_splits(
    df: DataFrame, folder: str, splits: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    """Write one CSV dataset per split in a single pass and return the saved datasets.

    Each dataset keeps all columns, including ``split``, and is created even if it is empty.
    """
    spark = df.sparkSession
    writer = df.withColumn("dataset", F.col("split")).write.partitionBy("dataset")
    writer.options(**CSV_WRITE_OPTIONS, partitionOverwriteMode="static").csv(
        folder, "overwrite"
    )
    paths = {split: split_path(folder, split) for split in splits}
    return {
        split: (
            read_csv(spark, path, df.schema)
            if files.exists(spark, path)
            else save_csv(df.limit(0), path)
        )
        for split, path in paths.items()
    }
