"""Start stateful streaming queries and maintain hourly reports incrementally."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretier.operators.frames import create_local_df
from caretier.runtime import session_settings
from caretier.sources import files
from caretier.sources.slots import replace_partitions
from caretier.streaming.ledger import DAY_COLUMN, BatchLog, DailyTotals, with_day

Transform = Callable[[DataFrame], DataFrame]

# RocksDB keeps state on executor disks. Each micro-batch checkpoints only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def start_stream(
    changes: DataFrame,
    folder: str,
    apply: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply`` on each micro-batch.

    ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, the query processes the
    available data and stops. A query copies the session config when it starts, so the caller's
    settings are restored afterwards.
    """
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _query_start_lock, session_settings(changes.sparkSession, STATE_SETTINGS):
        return writer.start()


@dataclass(frozen=True)
class HourlyMonitor:
    """Aggregates a stream of changes into a table of hourly reports, partitioned by UTC day.

    Each micro-batch is aggregated by ``count`` and merged into the totals of the affected days,
    whose reports are then recomputed. A late event therefore updates its hour without rereading
    earlier events, and every step is safe to replay after a restart.

    Attributes:
        changes: A stream of rows with an ``hour_start``, each to be counted once.
        folder: Directory for the stream's checkpoint, the totals and the report.
        count: Aggregates changes into the ``measures`` by ``hour_start`` and any other keys.
        report: Builds the report rows for a set of hours from their totals.
        log: Optional log that persists the raw changes.
    """

    changes: DataFrame
    folder: str
    count: Transform
    measures: Sequence[str]
    report: Transform
    log: BatchLog | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run it once."""
        return start_stream(self.changes, self.folder, self.apply, every)

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return all hourly reports."""
        self.start(every).awaitTermination()
        return self.reports()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the reports with one micro-batch."""

        def publish(totals: DataFrame) -> None:
            replace_partitions(
                with_day(self.report(totals)), self._reports, [DAY_COLUMN]
            )

        counts = self.count(self.log.append(batch, batch_id) if self.log else batch)
        totals = DailyTotals(self._spark, f"{self.folder}/totals", self.measures)
        totals.add(counts, batch_id, publish)

    def reports(self) -> DataFrame:
        """Return the current reports for all hours."""
        if not files.list_names(self._spark, self._reports):
            return self.report(
                self.count(create_local_df(self._spark, [], self.changes.schema))
            )
        return self._spark.read.option("recursiveFileLookup", "true").parquet(
            self._reports
        )

    @property
    def _spark(self) -> SparkSession:
        return self.changes.sparkSession

    @property
    def _reports(self) -> str:
        return f"{self.folder}/report"
