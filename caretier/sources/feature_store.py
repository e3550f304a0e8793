"""Feature groups that store the full history and the latest record for each member."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs
from caretier.operators.frames import create_local_df
from caretier.schemas import to_ddl
from caretier.sources import catalog, files
from caretier.sources.slots import SlottedTable, get_inactive_slot

log = logging.getLogger(__name__)

RECORD_ID_COLUMN = "person_id"
EVENT_TIME_COLUMN = "event_time"
BUCKET_COLUMN = "member_bucket"

MIN_BUCKETS = 4
MEMBERS_PER_BUCKET = 500_000


class IngestCounts(NamedTuple):
    """Counts of a batch's accepted rows and rows rejected for a null record ID."""

    ingested: int
    failed: int


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each member, breaking ties by the greatest feature values."""
    value_cols = [
        name for name in df.columns if name not in (RECORD_ID_COLUMN, EVENT_TIME_COLUMN)
    ]
    agg_exprs = aliased_exprs(
        record=f"max(struct({', '.join([EVENT_TIME_COLUMN, *value_cols])}))"
    )
    latest_df = (
        df.groupBy(RECORD_ID_COLUMN)
        .agg(*agg_exprs)
        .select(RECORD_ID_COLUMN, "record.*")
    )
    return latest_df.select(*df.columns)


@dataclass(frozen=True)
class FeatureGroup:
    """History and current Parquet tables under ``folder``, keyed by member ID as a string.

    ``history`` is append-only and partitioned by event time. Current records are hash-partitioned
    by member ID into ``buckets``. A batch reads only the history partition for its event time,
    rewrites only the affected buckets, and commits by updating a pointer file. An interrupted
    write therefore leaves the last committed state intact, and retrying the batch completes it.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    features: dict[str, str]
    buckets: int

    @classmethod
    def recreate(
        cls, folder: str, like: DataFrame, buckets: int | None = None
    ) -> "FeatureGroup":
        """Create an empty group from the schema of ``like``, replacing any existing or partial one.

        By default, the number of buckets is derived from the row count of ``like``.
        """
        spark = like.sparkSession
        features = {
            **dict(like.dtypes),
            RECORD_ID_COLUMN: "string",
            EVENT_TIME_COLUMN: "double",
        }
        buckets = buckets or max(MIN_BUCKETS, like.count() // MEMBERS_PER_BUCKET)
        group = cls(spark, folder, features, buckets)
        files.write_document(spark, group._pointer, {})
        empty_df = create_local_df(spark, [], to_ddl(features))
        empty_df.write.partitionBy(EVENT_TIME_COLUMN).option(
            "partitionOverwriteMode", "static"
        ).parquet(group._history, mode="overwrite")
        keys = {"identifier": RECORD_ID_COLUMN, "event_time": EVENT_TIME_COLUMN}
        definition = {**keys, "features": features, "buckets": buckets}
        files.write_document(spark, f"{folder}/definition.json", definition)
        return group

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FeatureGroup":
        """Load an existing feature group from ``folder``."""
        definition = files.read_json_file(spark, f"{folder}/definition.json")
        return cls(spark, folder, definition["features"], definition["buckets"])

    def put(self, batch_df: DataFrame, event_time: float) -> IngestCounts:
        """Ingest a batch at ``event_time`` (epoch seconds), filling numeric nulls with 0.

        Existing records for the same member and event time are kept, so ingestion is idempotent.
        A late-arriving batch never overwrites a newer record.
        """
        key_cols = {
            RECORD_ID_COLUMN: F.col(RECORD_ID_COLUMN).cast("string"),
            EVENT_TIME_COLUMN: F.lit(event_time),
        }
        cast_exprs = [
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in self.features.items()
        ]
        typed_df = batch_df.withColumns(key_cols).selectExpr(*cast_exprs).fillna(0)
        bucket_counts = dict(typed_df.groupBy(self._bucket).count().collect())
        failed_count = bucket_counts.pop(None, 0)
        if bucket_counts:
            history_df = self._add_to_history(
                _get_latest_records(typed_df.dropna(subset=RECORD_ID_COLUMN)),
                event_time,
            )
            self._advance_current(history_df, list(bucket_counts))
        counts = IngestCounts(sum(bucket_counts.values()), failed_count)
        log.info("%s: %d records ingested, %d failed", self.folder, *counts)
        return counts

    def history(self) -> DataFrame:
        """Return the full history, with one record per member and event time."""
        return self._read_history(self._history)

    def current(self) -> DataFrame:
        """Return the latest record for each member by event time."""
        return self._current.read(files.read_json_file(self.spark, self._pointer))

    def lookup(self, members_df: DataFrame) -> DataFrame:
        """Return current features and a ``found`` flag for each ``person_id`` in ``members_df``."""
        current_df = self.current().withColumnRenamed(RECORD_ID_COLUMN, "record_id")
        join_condition = F.col(RECORD_ID_COLUMN).cast("string") == F.col("record_id")
        joined_df = members_df.select(RECORD_ID_COLUMN).join(
            current_df, join_condition, "left"
        )
        return joined_df.withColumn("found", F.isnotnull("record_id")).drop("record_id")

    def register(self, database: str, table: str) -> str:
        """Register the existing history partitions as a SQL table and return its qualified name."""
        layout = {"file_format": "parquet", "partition": EVENT_TIME_COLUMN}
        schema = to_ddl(self.features)
        return catalog.register_table(
            self.spark, database, table, self._history, schema, **layout
        )

    @property
    def _history(self) -> str:
        return f"{self.folder}/history"

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/current.json"

    @property
    def _current(self) -> SlottedTable:
        return SlottedTable(
            self.spark, f"{self.folder}/current", BUCKET_COLUMN, to_ddl(self.features)
        )

    @property
    def _bucket(self) -> Column:
        bucket_id = F.pmod(F.xxhash64(RECORD_ID_COLUMN), F.lit(self.buckets))
        return F.when(F.isnotnull(RECORD_ID_COLUMN), bucket_id.cast("string"))

    def _add_to_history(self, df: DataFrame, event_time: float) -> DataFrame:
        """Append members missing from the ``event_time`` partition and return all of its rows."""
        path = f"{self._history}/{EVENT_TIME_COLUMN}={float(event_time)}"
        if files.exists(self.spark, path):
            df = df.join(self._read_history(path), RECORD_ID_COLUMN, "anti")
        df.drop(EVENT_TIME_COLUMN).write.parquet(path, mode="append")
        return self._read_history(path)

    def _advance_current(self, df: DataFrame, bucket_ids: list[str]) -> None:
        active_slots = files.read_json_file(self.spark, self._pointer)
        df = df.filter(self._bucket.isin(bucket_ids))
        if source_slots := {
            key: active_slots[key] for key in bucket_ids if key in active_slots
        }:
            df = _get_latest_records(self._current.read(source_slots).unionByName(df))
        target_slots = {
            key: get_inactive_slot(active_slots.get(key)) for key in bucket_ids
        }
        self._current.write(df.withColumn(BUCKET_COLUMN, self._bucket), target_slots)
        files.write_document(self.spark, self._pointer, active_slots | target_slots)

    def _read_history(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.features)).option(
            "basePath", self._history
        )
        return reader.parquet(path).select(*self.features)
