"""Lineage metadata, stored alongside each derived table to detect stale data."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caretier.errors import ChecksFailed
from caretier.sources import files
from caretier.sources.formats import save_csv
from caretier.sources.tables import table_path, fingerprint_tables
from caretier.study import Study

# Spark's readers skip files whose names start with an underscore.
_ORIGIN_FILE = "_origin.json"


@dataclass(frozen=True)
class Origin:
    """A table's lineage: its study and the ``version`` of its source ``tables`` in ``data_dir``."""

    study: Study
    data_dir: str
    tables: list[str]
    version: str

    @classmethod
    def now(
        cls, spark: SparkSession, data_dir: str, tables: Iterable[str], study: Study
    ) -> "Origin":
        """Capture the lineage of a table that is about to be built."""
        tables = list(tables)
        version = fingerprint_tables(spark, data_dir, tables)
        return cls(study, files.qualified(spark, data_dir), tables, version)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Origin | None":
        """Return the lineage of the table at ``path``, or None if it has no lineage file."""
        if not files.exists(spark, f"{path}/{_ORIGIN_FILE}"):
            return None
        metadata = files.read_json_file(spark, f"{path}/{_ORIGIN_FILE}")
        return cls(**{**metadata, "study": Study.described_by(metadata["study"])})

    def release(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as CSV with this lineage metadata and return the saved data."""
        saved_df = save_csv(df, path)
        metadata = {**vars(self), "study": self.study.describe()}
        files.write_document(df.sparkSession, f"{path}/{_ORIGIN_FILE}", metadata)
        return saved_df


def require_matching_lineage(spark: SparkSession, path: str, data_dir: str) -> None:
    """Raise ``ChecksFailed`` unless the table at ``path`` was built from the current claims.

    Compares against the claims in ``data_dir``, falling back to the source directory recorded in
    the table's lineage. The check is skipped if neither directory contains claims.
    """
    origin = Origin.of(spark, path)
    for folder in [data_dir, origin.data_dir] if origin else [data_dir]:
        if files.exists(spark, table_path(folder, "person")):
            if origin and origin.version == fingerprint_tables(
                spark, folder, origin.tables
            ):
                return
            message = (
                f"{path} wasn't built from the claims now in {folder}; build it again"
            )
            raise ChecksFailed("freshness", [message])
