"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = _get_hadoop_class(spark, "Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = _resolve_path(spark, path)
    return file_system.exists(location)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, location = _resolve_path(spark, path)
    return file_system.makeQualified(location).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a percent-encoded URI that other libraries can open."""
    file_system, location = _resolve_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names directly under ``folder``, or ``[]`` if it is missing."""
    file_system, location = _resolve_path(spark, folder)
    if not file_system.exists(location):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(location))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, location = _resolve_path(spark, path)
    if not file_system.exists(location):
        raise FileNotFoundError(path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_document(
    spark: SparkSession, path: str, content: Any, *, replace: bool = True
) -> None:
    """Serialize ``content`` to a small JSON file using ``write_bytes``."""
    write_bytes(spark, path, (json.dumps(content) + "\n").encode(), replace=replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = True
) -> None:
    """Write a small file via a temporary file and rename, so partial writes are never visible.

    Raises ``FileExistsError`` if the file exists and ``replace`` is False.
    """
    file_system, location = _resolve_path(spark, path)
    target_exists = file_system.exists(location)
    if target_exists and not replace:
        raise FileExistsError(path)
    temp_path = _get_hadoop_class(spark, "Path")(
        location.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if target_exists:
        _rename_with_overwrite(spark, file_system, temp_path, location)
    elif not file_system.rename(temp_path, location):
        raise OSError(f"could not create {path}")


def _rename_with_overwrite(
    spark: SparkSession,
    file_system: JavaObject,
    draft: JavaObject,
    location: JavaObject,
) -> None:
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    get_file_context = _get_hadoop_class(spark, "FileContext").getFileContext
    get_file_context(file_system.getUri(), file_system.getConf()).rename(
        draft, location, options
    )
