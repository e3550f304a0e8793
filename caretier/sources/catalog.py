"""Register output directories as external SQL tables."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from caretier.functions.sql import quoted
from caretier.sources import files


def database_for(folder: str) -> str:
    """Derive a database name from ``folder`` so that separate outputs never share tables."""
    return f"caretier_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create ``database`` under ``folder`` if it does not exist."""
    location = quoted(f"{files.qualified(spark, folder)}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    schema: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    partition: str | None = None,
) -> str:
    """Create an external table over ``folder`` if needed and return its qualified name.

    If ``partition`` is set, partition metadata is synced on every call. Raises ``ValueError`` if
    the table already exists at a different location.
    """
    name = f"`{database}`.`{table}`"
    location = files.qualified(spark, folder)
    options_sql = ", ".join(
        f"{key} {quoted(value)}" for key, value in (options or {}).items()
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {file_format}
            {f"OPTIONS ({options_sql})" if options_sql else ""}
            {f"PARTITIONED BY (`{partition}`)" if partition else ""} LOCATION {quoted(location)}"""
    )
    details = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    if files.qualified(spark, details.data_type) != location:
        raise ValueError(
            f"{name} already exists over {details.data_type}, not {location}"
        )
    if partition:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return name
