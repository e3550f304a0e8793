"""Streaming monitoring jobs.

Each job incrementally processes the data that arrived since its last run in ``out_dir`` and returns
the reports for all hours so far. If ``pace.every`` sets a trigger interval, it keeps running
instead. Jobs that need labels read ``ground_truth`` or, if ``label_dir`` is set, the JSON Lines
files there, in the format written by ``replay_payloads``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.operators import events, live_checks, traffic
from caretier.operators.events import HOURLY_KEYS
from caretier.operators.live_checks import DEFAULT_LAYOUT, RequestLayout
from caretier.plans.inputs import load_numeric_train_rows
from caretier.runtime import output_folder
from caretier.streaming.feeds import capture_stream, job_stream
from caretier.streaming.ledger import BatchLog
from caretier.streaming.model_watch import EVENT_COLUMNS, ModelMonitor
from caretier.streaming.monitor import HourlyMonitor, Transform, start_stream
from caretier.vocabulary import PROBABILITY_COLUMNS

log = logging.getLogger(__name__)

PARSED_COLUMNS = (*EVENT_COLUMNS, "features", *PROBABILITY_COLUMNS, "predicted_risk")
MERGED_COLUMNS = (*EVENT_COLUMNS, "predicted_risk", "true_risk", "labeled_at")


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming monitor.

    Attributes:
        every: Trigger interval, such as ``"5 minutes"``. If unset, the job processes the available
            data and stops.
        files_per_batch: Maximum number of files per source in each micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def capture_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream captured requests into a table of parsed events and count parse failures."""
    folder = f"{output_folder(spark, out_dir)}/capture_ingest"
    capture = capture_stream(spark, data_dir, pace.files_per_batch).drop(
        "logged_at", "latency_ms"
    )
    parsed = events.with_prediction(
        events.with_features(events.deduplicate_events(capture))
    )
    parsed = events.with_hour(parsed.select(*PARSED_COLUMNS, "status_code"))
    event_log = BatchLog(spark, f"{folder}/events", parsed.schema)
    monitor = HourlyMonitor(
        parsed,
        folder,
        count=events.count_unreadable,
        measures=["events", "unreadable_requests", "unreadable_responses"],
        report=lambda totals: totals,
        log=event_log,
    )
    totals = live_checks.sum_counts(monitor.run(pace.every).drop(*HOURLY_KEYS), [])
    log.info("captured so far: %s", totals.first().asDict())
    return event_log.read().select(*PARSED_COLUMNS)


def data_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    layout: RequestLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Check each hour of requests for missing, fractional, negative and out-of-range values."""
    monitor = ModelMonitor(
        spark, data_dir, output_folder(spark, out_dir), pace.files_per_batch, layout
    )
    return monitor.data_quality(lambda: load_numeric_train_rows(spark, data_dir)).run(
        pace.every
    )


def feature_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    layout: RequestLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Measure hourly drift between the live and training feature distributions."""
    monitor = ModelMonitor(
        spark, data_dir, output_folder(spark, out_dir), pace.files_per_batch, layout
    )
    return monitor.feature_drift(lambda: load_numeric_train_rows(spark, data_dir)).run(
        pace.every
    )


def ground_truth_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    label_dir: str | None = None,
) -> DataFrame:
    """Incrementally join prediction events with their latest ground-truth label.

    The table is append-only: a correction appends the new row and a retraction that cancels the
    old row at read time.
    """
    folder = f"{output_folder(spark, out_dir)}/merged_labels"
    monitor = ModelMonitor(
        spark, data_dir, folder, pace.files_per_batch, label_dir=label_dir
    )
    changes = monitor.labeled()
    change_log = BatchLog(spark, f"{folder}/changes", changes.schema)
    start_stream(changes, folder, change_log.append, pace.every).awaitTermination()
    net_weights = (
        change_log.read()
        .groupBy(*MERGED_COLUMNS)
        .agg(*aliased_exprs(weight="sum(weight)"))
    )
    return net_weights.filter("weight > 0").drop("weight")


def model_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    label_dir: str | None = None,
) -> DataFrame:
    """Report live prediction quality per endpoint and hour as labels arrive."""
    folder = output_folder(spark, out_dir)
    monitor = ModelMonitor(
        spark, data_dir, folder, pace.files_per_batch, label_dir=label_dir
    )
    return monitor.model_quality().run(pace.every).drop("confusion_matrix")


def bias_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    layout: RequestLayout = DEFAULT_LAYOUT,
    label_dir: str | None = None,
) -> DataFrame:
    """Compare hourly selection rates and recall of each tier between male and other members."""
    folder = output_folder(spark, out_dir)
    monitor = ModelMonitor(
        spark, data_dir, folder, pace.files_per_batch, layout, label_dir
    )
    return monitor.bias().run(pace.every)


def _run_traffic_monitor(
    spark: SparkSession, data_dir: str, folder: str, pace: Pace, report: Transform
) -> DataFrame:
    capture = capture_stream(spark, data_dir, pace.files_per_batch)
    calls = events.with_hour(
        events.deduplicate_events(capture.select(*traffic.TRAFFIC_COLUMNS))
    )
    monitor = HourlyMonitor(
        calls, folder, traffic.count_by_minute, [*traffic.MINUTE_AGGREGATES], report
    )
    return monitor.run(pace.every).drop("hour_start")


def traffic_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate requests, server errors and mean latency per endpoint in 1- and 5-minute windows."""
    window_sizes = [traffic.MINUTE_SECONDS, traffic.FIVE_MINUTES]
    folder = f"{output_folder(spark, out_dir)}/traffic"
    return _run_traffic_monitor(
        spark,
        data_dir,
        folder,
        pace,
        lambda minute_stats: traffic.aggregate_traffic_windows(
            minute_stats, window_sizes
        ),
    )


def threshold_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alarm for each five-minute window with a server error or very high latency.

    The table also stores non-firing alarms, so late events can clear an alarm that already fired.
    """

    def build_alarm_report(minute_stats: DataFrame) -> DataFrame:
        return traffic.evaluate_alarms(
            traffic.aggregate_traffic_windows(minute_stats, [traffic.FIVE_MINUTES])
        )

    folder = f"{output_folder(spark, out_dir)}/alarms"
    return (
        _run_traffic_monitor(spark, data_dir, folder, pace, build_alarm_report)
        .filter("firing")
        .drop("firing")
    )


def job_duration_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the count and mean duration of batch scoring jobs completed in each hour."""
    return HourlyMonitor(
        traffic.get_completed_jobs(job_stream(spark, data_dir, pace.files_per_batch)),
        f"{output_folder(spark, out_dir)}/job_durations",
        count=traffic.count_job_time,
        measures=[*traffic.JOB_AGGREGATES],
        report=traffic.report_job_time,
    ).run(pace.every)
