"""Readers and writers for CSV, JSON and Parquet outputs.

Each ``save_*`` function overwrites the dataset at its path and reads it back, so that downstream
steps scan the files instead of recomputing the DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretier.runtime import map_concurrently
from caretier.schemas import MEMBER_FEATURE_COLUMNS, TRAINING_COLUMNS, to_ddl

# RFC 4180: quotes are escaped by doubling, and whitespace and line breaks in values are preserved.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Use a sentinel absent from the data, so an empty field is null but "" stays an empty string.
    "nullValue": "\uffff",
}


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType, **options: str
) -> DataFrame:
    """Read CSV with an explicit schema, failing on mismatched headers or malformed records."""
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(
        path, schema=schema
    )


def csv_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the lowercase column names of a CSV dataset."""
    header = spark.read.options(**CSV_WRITE_OPTIONS).csv(path).columns
    return [name.lower() for name in header]


def _read_by_name(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    header = csv_header(spark, path)
    missing = [name for name in columns if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    schema = to_ddl({name: columns.get(name, "string") for name in header})
    return read_csv(spark, path, schema).select(*columns)


def read_member_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a member feature table, matching columns by name and dropping extra columns."""
    return _read_by_name(spark, path, MEMBER_FEATURE_COLUMNS)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table, matching columns by name and dropping extra columns."""
    return _read_by_name(spark, path, TRAINING_COLUMNS)


def save_csv(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write CSV with a header."""
    df.write.options(**{**CSV_WRITE_OPTIONS, **options}).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema, **options)


def save_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line; nested columns become nested objects."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_matrix(
    encoded_df: DataFrame, path: str, width: int, ids: Sequence[str] = ()
) -> DataFrame:
    """Write headerless CSV with the ``ids`` columns, then one column per ``features`` element."""
    fields = [f"x{index}" for index in range(width)]
    feature_exprs = (
        f"features[{index}] AS {field}" for index, field in enumerate(fields)
    )
    saved_df = save_csv(
        encoded_df.selectExpr(*ids, *feature_exprs), path, header="false"
    )
    return saved_df.selectExpr(*ids, f"array({', '.join(fields)}) AS features")


def save_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build independent reports concurrently and write each as JSON to ``<folder>/<name>``."""
    saved_dfs = map_concurrently(
        spark, lambda name: save_json(reports[name](), f"{folder}/{name}"), reports
    )
    return dict(zip(reports, saved_dfs))
