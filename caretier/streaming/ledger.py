"""Idempotent Parquet sinks for streams. A replayed micro-batch takes effect only once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretier.functions.dates import SECONDS_PER_HOUR
from caretier.operators.frames import create_local_df
from caretier.runtime import materialize
from caretier.sources import files
from caretier.sources.slots import SlottedTable, get_inactive_slot

DAY_COLUMN = "utc_day"


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC date of ``hour_start`` as a string, regardless of the session time zone."""
    epoch_days = f"int(floor(unix_seconds(hour_start) / {24 * SECONDS_PER_HOUR}))"
    return df.selectExpr(
        "*", f"string(date_from_unix_date({epoch_days})) AS {DAY_COLUMN}"
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of rows with an ``hour_start``, partitioned by batch id and UTC day."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and read it back, without scanning any other batch."""
        path = f"{self.folder}/batch_id={batch_id}"
        with_day(batch_df).write.partitionBy(DAY_COLUMN).parquet(path, mode="overwrite")
        return self._scan(path)

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self._scan(self.folder)

    def _scan(self, path: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )


@dataclass(frozen=True)
class DailyTotals:
    """Running totals of ``measures``, grouped by all other columns and partitioned by UTC day.

    A small JSON commit marker per day records its active slot and the last batch applied.
    """

    spark: SparkSession
    folder: str
    measures: Sequence[str]

    def add(
        self, counts: DataFrame, batch_id: int, publish: Callable[[DataFrame], None]
    ) -> None:
        """Add one micro-batch's counts, and ``publish`` the new totals of the days that changed.

        A day is committed only after it is published, so a replay repeats both steps or neither.
        """
        table = SlottedTable(
            self.spark, f"{self.folder}/sums", DAY_COLUMN, counts.schema
        )
        batch_df = materialize(with_day(counts))
        commits = {
            day: self._mark(day)
            for (day,) in batch_df.select(DAY_COLUMN).distinct().collect()
        }
        active_slots = {
            day: commit["slot"]
            for day, commit in commits.items()
            if commit["batch_id"] < batch_id
        }
        if not active_slots:
            return
        previous_df = table.read(
            {day: slot for day, slot in active_slots.items() if slot}
        )
        combined_df = with_day(previous_df).unionByName(
            batch_df.filter(F.col(DAY_COLUMN).isin(list(active_slots)))
        )
        dtypes = dict(counts.dtypes)
        sums = [F.sum(name).cast(dtypes[name]).alias(name) for name in self.measures]
        inactive_slots = {
            day: get_inactive_slot(slot) for day, slot in active_slots.items()
        }
        table.write(
            combined_df.groupBy(*combined_df.drop(*self.measures).columns).agg(*sums),
            inactive_slots,
        )
        publish(table.read(inactive_slots))
        for day, slot in inactive_slots.items():
            files.write_document(
                self.spark, self._path(day), {"batch_id": batch_id, "slot": slot}
            )

    def _mark(self, day: str) -> dict:
        if not files.exists(self.spark, self._path(day)):
            return {"batch_id": -1, "slot": None}
        return files.read_json_file(self.spark, self._path(day))

    def _path(self, day: str) -> str:
        return f"{self.folder}/days/{day}.json"
