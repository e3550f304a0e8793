"""Request, error and latency metrics for scoring endpoints, and scoring job durations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.dates import SECONDS_PER_HOUR, period_start
from caretier.functions.sql import aliased_exprs, quoted, inline_rows

MINUTE_SECONDS = 60
FIVE_MINUTES = 300
TRAFFIC_COLUMNS = (
    "event_id",
    "endpoint_name",
    "inference_time",
    "status_code",
    "latency_ms",
)

MINUTE_AGGREGATES = {
    "invocations": "count(*)",
    "server_errors": "count_if(status_code BETWEEN 500 AND 599)",
    "timed": "count(latency_ms)",
    "total_latency_ms": "sum(double(latency_ms))",
}
JOB_AGGREGATES = {
    "completed_jobs": "count(*)",
    "total_microseconds": "sum(cast(microseconds AS decimal(28, 0)))",
}


@dataclass(frozen=True)
class Alarm:
    """An alarm rule that fires when a window's ``metric`` is at or above ``threshold``."""

    name: str
    metric: str
    threshold: float


DEFAULT_ALARMS = (
    Alarm("server_errors", metric="server_errors", threshold=1),
    Alarm("latency", metric="mean_latency_ms", threshold=30_000),
)


def count_by_minute(events: DataFrame) -> DataFrame:
    """Aggregate events by endpoint and minute. The aggregates are additive across batches."""
    minute_start = period_start("inference_time", MINUTE_SECONDS).alias("minute_start")
    return events.groupBy("endpoint_name", "hour_start", minute_start).agg(
        *aliased_exprs(**MINUTE_AGGREGATES)
    )


def aggregate_traffic_windows(
    minute_totals: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Aggregate requests, server errors and mean latency in tumbling windows of ``periods`` seconds."""
    if any(period % MINUTE_SECONDS or SECONDS_PER_HOUR % period for period in periods):
        raise ValueError(
            "a window must be a whole number of minutes that divides the hour"
        )
    window_start = period_start("minute_start", "period_seconds").alias("window_start")
    return (
        minute_totals.withColumn("period_seconds", F.explode(F.lit(list(periods))))
        .groupBy("endpoint_name", "hour_start", "period_seconds", window_start)
        .agg(
            *aliased_exprs(
                invocations="sum(invocations)",
                server_errors="sum(server_errors)",
                mean_latency_ms="try_divide(sum(total_latency_ms), sum(timed))",
            )
        )
    )


def evaluate_alarms(
    windows: DataFrame, alarms: Sequence[Alarm] = DEFAULT_ALARMS
) -> DataFrame:
    """Return one row per window and alarm, with a ``firing`` flag."""
    rules = [
        (quoted(alarm.name), f"double({alarm.metric})", f"double({alarm.threshold})")
        for alarm in alarms
    ]
    return windows.select(
        "endpoint_name",
        "hour_start",
        "window_start",
        inline_rows(["alarm_name", "observed", "threshold"], rules),
        "invocations",
    ).select("*", *aliased_exprs(firing="(observed >= threshold) IS TRUE"))


def summarize_recent_traffic(
    capture: DataFrame, as_of: datetime | None = None, hours: int = 3
) -> DataFrame:
    """Return each endpoint's five-minute metrics and totals for the ``hours`` before ``as_of``.

    By default the report ends with the window containing the latest request. ``avg_latency_ms``
    weights windows equally, while ``request_latency_ms`` weights requests equally.
    """
    inference_time = F.col("inference_time")
    if as_of is None:
        latest_window_start = F.unix_seconds(
            F.max(period_start("inference_time", FIVE_MINUTES))
        )
        end = (capture.agg(latest_window_start).first()[0] or 0) + FIVE_MINUTES
    else:
        end = as_of.timestamp()
    since, until = (
        F.timestamp_seconds(F.lit(bound))
        for bound in (end - hours * SECONDS_PER_HOUR, end)
    )
    events = (
        capture.filter((inference_time >= since) & (inference_time < until))
        .select(*TRAFFIC_COLUMNS)
        .distinct()
    )
    windows = events.groupBy(
        "endpoint_name",
        period_start("inference_time", FIVE_MINUTES).alias("window_start"),
    )
    over_endpoint = "OVER (PARTITION BY endpoint_name)"
    weighted_latency = f"try_divide(sum(mean_latency_ms * timed) {over_endpoint}, sum(timed) {over_endpoint})"
    window_metrics = aliased_exprs(
        invocations="count(*)",
        mean_latency_ms="avg(latency_ms)",
        timed="count(latency_ms)",
    )
    endpoint_totals = aliased_exprs(
        total_invocations=f"sum(invocations) {over_endpoint}",
        avg_latency_ms=f"coalesce(avg(mean_latency_ms) {over_endpoint}, 0)",
        request_latency_ms=weighted_latency,
    )
    return windows.agg(*window_metrics).select("*", *endpoint_totals).drop("timed")


def get_completed_jobs(records: DataFrame) -> DataFrame:
    """Return deduplicated completed jobs with their end hour and duration in ``microseconds``.

    Jobs with a null start or end time, or a negative duration, are excluded.
    """
    jobs = records.filter("job_status = 'Completed' AND ended_at >= started_at").select(
        "job_id",
        period_start("ended_at", SECONDS_PER_HOUR).alias("hour_start"),
        *aliased_exprs(microseconds="unix_micros(ended_at) - unix_micros(started_at)"),
    )
    return jobs.dropDuplicates(["job_id"])


def count_job_time(jobs: DataFrame) -> DataFrame:
    """Aggregate job counts and durations by hour. Integer sums merge exactly in any order."""
    return jobs.groupBy("hour_start").agg(*aliased_exprs(**JOB_AGGREGATES))


def report_job_time(totals: DataFrame) -> DataFrame:
    """Return the job count and mean job duration for each hour."""
    mean_duration = aliased_exprs(
        mean_duration_seconds="double(total_microseconds) / completed_jobs / 1e6"
    )
    return totals.select("hour_start", "completed_jobs", *mean_duration)
