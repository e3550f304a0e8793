"""Mirror a claims export to the raw zone, byte for byte.

Source and target file listings are joined as DataFrames, and executors copy the files that
differ. File contents are streamed between file systems and never loaded into a DataFrame.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs
from caretier.runtime import materialize
from caretier.sources import files
from caretier.sources.exports import MANIFEST, resolve_table_paths
from caretier.sources.tables import list_files

# Each CSV record must fit in a single block.
CSV_BLOCK_BYTES = 8 << 20


def _list_files(spark: SparkSession, root: str, entries: Iterable[str]) -> DataFrame:
    """List each ``file`` under ``entries``, relative to ``root``, with its size in ``bytes``."""
    existing_entries = set(files.list_names(spark, root)).intersection(entries)
    paths = [f"{root}/{entry}" for entry in sorted(existing_entries)]
    return list_files(spark, root, paths).select("file", "bytes")


def _list_current_files(
    spark: SparkSession, root: str, entries: Iterable[str]
) -> DataFrame:
    """List files and sizes under ``entries``, excluding files superseded by a newer export."""
    paths = [
        path for entry in entries for path in resolve_table_paths(spark, root, entry)
    ]
    return list_files(spark, root, paths).select("file", "bytes")


def _arrow_uri(root: str) -> str:
    return quote(root.replace("s3a://", "s3://", 1), safe=":/@")


def _copy_stale_files(
    files_df: DataFrame, source_root: str, target_root: str
) -> DataFrame:
    """Return the input rows, copying each ``stale`` file as a side effect when evaluated."""
    source_uri = _arrow_uri(source_root)
    target_uri = _arrow_uri(target_root)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, source_path = pyarrow.fs.FileSystem.from_uri(source_uri)
        target_fs, target_path = pyarrow.fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for file in batch.filter(batch["stale"])["file"].to_pylist():
                folder, name = f"{target_path}/{file}".rsplit("/", 1)
                # Copy to a hidden temporary file so a failed task leaves no visible partial file.
                temp_path = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
                target_fs.create_dir(folder)
                pyarrow.fs.copy_files(
                    f"{source_path}/{file}",
                    temp_path,
                    source_filesystem=source_fs,
                    destination_filesystem=target_fs,
                )
                target_fs.move(temp_path, f"{folder}/{name}")
            yield batch

    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(num_partitions, "file").mapInArrow(
        copy_partition, files_df.schema
    )


def sync_files(
    spark: SparkSession, export_dir: str, raw_dir: str, entries: Mapping[str, str]
) -> DataFrame:
    """Copy the files under ``entries`` that are missing from ``raw_dir`` or differ in size.

    ``entries`` maps each table to its file or directory name. The copy runs eagerly, and the
    result reports ``copied_files``, ``skipped_files`` and byte totals per table. Raw zone files
    that are no longer in the export count as ``surplus_files``. They are not deleted; instead, the
    manifest lists the current files that readers should use for the affected tables.
    """
    export_dir = files.qualified(spark, export_dir)
    raw_dir = files.qualified(spark, raw_dir)
    landed_df = _list_files(spark, raw_dir, entries.values()).withColumnRenamed(
        "bytes", "landed"
    )
    comparison_df = (
        _list_current_files(spark, export_dir, entries.values())
        .join(landed_df, "file", "full")
        .selectExpr("file", "bytes", "bytes != coalesce(landed, -1) AS stale")
    )
    comparison_df = materialize(_copy_stale_files(comparison_df, export_dir, raw_dir))
    _write_manifest(comparison_df, raw_dir)
    return _aggregate_by_table(
        comparison_df,
        entries,
        copied_files="count_if(stale)",
        skipped_files="count_if(NOT stale)",
        surplus_files="count_if(bytes IS NULL)",
        copied_bytes="sum(if(stale, bytes, 0))",
        export_bytes="sum(bytes)",
    )


def _write_manifest(comparison_df: DataFrame, raw_dir: str) -> None:
    entries_df = comparison_df.groupBy(F.substring_index("file", "/", 1)).agg(
        *aliased_exprs(
            current="sort_array(collect_list(file) FILTER (WHERE bytes IS NOT NULL))",
            has_surplus="any(bytes IS NULL)",
        )
    )
    manifest = dict(entries_df.filter("has_surplus").drop("has_surplus").collect())
    files.write_document(comparison_df.sparkSession, f"{raw_dir}/{MANIFEST}", manifest)


def sum_landed_bytes(
    spark: SparkSession, raw_dir: str, entries: Mapping[str, str]
) -> DataFrame:
    """Return the total size of each table's current raw zone files as ``landed_bytes``."""
    files_df = _list_current_files(
        spark, files.qualified(spark, raw_dir), entries.values()
    )
    return _aggregate_by_table(files_df, entries, landed_bytes="sum(bytes)")


def count_landed_records(
    spark: SparkSession, raw_dir: str, entries: Mapping[str, str]
) -> DataFrame:
    """Return each table's CSV record count, excluding headers, as ``landed_rows``.

    Executors decompress and parse each file in full, block by block, without creating Spark rows
    for its records.
    """
    root = files.qualified(spark, raw_dir)
    uri = _arrow_uri(root)

    def count_records(stream: pa.NativeFile) -> int:
        """Count the CSV records after the header, including any with the wrong number of fields."""
        invalid_counter = count()

        def on_invalid(_: pyarrow.csv.InvalidRow) -> str:
            next(invalid_counter)
            return "skip"

        try:
            reader = pyarrow.csv.open_csv(
                stream,
                pyarrow.csv.ReadOptions(
                    use_threads=False,
                    block_size=CSV_BLOCK_BYTES,
                    autogenerate_column_names=True,
                ),
                pyarrow.csv.ParseOptions(
                    newlines_in_values=True, invalid_row_handler=on_invalid
                ),
                pyarrow.csv.ConvertOptions(
                    include_columns=["f0"], column_types={"f0": "binary"}
                ),
            )
        except pa.ArrowInvalid as error:
            if "Empty CSV file" in str(error):
                return 0
            raise
        return sum(batch.num_rows for batch in reader) + next(invalid_counter) - 1

    def count_per_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch["file"].to_pylist():
                with file_system.open_input_stream(f"{path}/{file}") as stream:
                    yield pa.record_batch(
                        {"file": [file], "records": [count_records(stream)]}
                    )

    files_df = _list_current_files(spark, root, entries.values()).select("file")
    repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
    counts_df = repartitioned_df.mapInArrow(
        count_per_file, "file string, records bigint"
    )
    return _aggregate_by_table(counts_df, entries, landed_rows="sum(records)")


def _aggregate_by_table(
    df: DataFrame, entries: Mapping[str, str], **aggregates: str
) -> DataFrame:
    table_by_entry = F.map_from_arrays(
        F.lit(list(entries.values())), F.lit(list(entries))
    )
    table_name = table_by_entry[F.substring_index("file", "/", 1)]
    return df.groupBy(table_name.alias("table_name")).agg(*aliased_exprs(**aggregates))
