"""Manage stage output folders so that an interrupted pipeline can resume."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import SparkSession

from caretier.errors import ChecksFailed
from caretier.sources import files
from caretier.sources.tables import fingerprint_tables

_STAGE_MANIFEST = "_stages.json"


def reserve_output_folder(
    spark: SparkSession, folder: str, data_dir: str, stages: Sequence[str]
) -> None:
    """Record the input fingerprint and stages in a manifest. Raise if existing output is stale."""
    manifest = {
        "documents": fingerprint_tables(spark, data_dir, ["documents"]),
        "stages": list(stages),
    }
    path = f"{folder}/{_STAGE_MANIFEST}"
    if set(stages).isdisjoint(files.list_names(spark, folder)):
        files.write_document(spark, path, manifest)
    elif not files.exists(spark, path) or files.read_json_file(spark, path) != manifest:
        message = (
            f"{folder} holds results of other documents or stages; choose a new folder"
        )
        raise ChecksFailed("freshness", [message])


def resolve_stage_folder(spark: SparkSession, folder: str, stage: str) -> str:
    """Return the first completed or unused path among ``stage``, ``stage.2``, and so on.

    Partial output from interrupted attempts is neither read nor deleted.
    """
    names = chain([stage], (f"{stage}.{attempt}" for attempt in count(2)))
    paths = (f"{folder}/{name}" for name in names)
    return next(
        path
        for path in paths
        if files.is_complete(spark, path) or not files.exists(spark, path)
    )
