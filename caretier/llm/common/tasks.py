"""Helpers for running NumPy code on bounded-size Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import caretier
from caretier.llm.common.arrays import find_runs
from caretier.runtime import output_folder
from caretier.sources import files

# Intermediate arrays can use up to 20x the memory of the input text.
SLICE_BYTES = 6 << 20

_ARCHIVE = "caretier.zip"


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(caretier.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{output_folder(spark)}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield contiguous row slices whose ``sizes`` total at most ``SLICE_BYTES`` plus one row."""
    for start, length in zip(
        *find_runs(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    ):
        yield slice(start, start + length)


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous row slices with at most ``SLICE_BYTES`` of text plus one row."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing at size ``limit`` (rows by default) or end of input."""
    buffer, buffer_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_size += size_fn(batch)
        if buffer_size >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this library to the executors and apply ``function`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to bounded-size batches of a DataFrame with a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(function, slice_text_batches(batches)), schema
    )


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to bounded-size slices of a text column."""
    distribute_library(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slice_texts(texts)]
        )

    return F.arrow_udf(apply_in_slices, returns)
