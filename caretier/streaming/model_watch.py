"""Streaming monitors for data quality, feature drift, model quality and bias."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caretier.operators import baseline, events, live_checks
from caretier.operators.live_checks import DEFAULT_LAYOUT, RequestLayout
from caretier.sources import files
from caretier.sources.formats import save_parquet
from caretier.streaming.feeds import (
    capture_stream,
    label_changes,
    label_file_stream,
    label_stream,
)
from caretier.streaming.monitor import HourlyMonitor

EVENT_COLUMNS = ("event_id", "endpoint_name", "inference_time")


@dataclass(frozen=True)
class ModelMonitor:
    """Builds monitors over the ``endpoint_capture`` and ``ground_truth`` tables in ``log_dir``.

    Each monitor writes to a subdirectory of ``out_dir``. Those that need a baseline take a function
    that loads the numeric training rows. It is called only on the first start, so every hour is
    compared with the same baseline. If ``label_dir`` is set, its JSON Lines files are read instead
    of ``ground_truth``. A monitor's label source must not change after its first start.
    """

    spark: SparkSession
    log_dir: str
    out_dir: str
    files_per_batch: int | None = None
    layout: RequestLayout = DEFAULT_LAYOUT
    label_dir: str | None = None

    def data_quality(self, load_train_df: Callable[[], DataFrame]) -> HourlyMonitor:
        """Build a monitor that counts missing inputs and baseline constraint violations."""
        folder = f"{self.out_dir}/data_quality"
        constraints = self._pinned(
            f"{folder}/constraints",
            lambda: baseline.numeric_constraints(load_train_df()),
        )
        return HourlyMonitor(
            self._inputs(),
            folder,
            count=lambda batch_df: live_checks.count_violations(batch_df, constraints),
            measures=("events", *live_checks.VIOLATION_COLUMNS),
            report=live_checks.report_violations,
        )

    def feature_drift(self, load_train_df: Callable[[], DataFrame]) -> HourlyMonitor:
        """Build a monitor that compares each feature's distribution with the training baseline."""
        folder = f"{self.out_dir}/feature_drift"
        cdf_steps = self._pinned(
            f"{folder}/steps", lambda: baseline.empirical_cdf_steps(load_train_df())
        )
        return HourlyMonitor(
            self._inputs(),
            folder,
            count=lambda batch_df: live_checks.count_by_baseline_bin(
                batch_df, cdf_steps
            ),
            measures=["seen"],
            report=live_checks.report_drift,
        )

    def model_quality(self) -> HourlyMonitor:
        """Build a monitor that maintains the confusion matrix of the labeled predictions."""
        return HourlyMonitor(
            self.labeled(),
            f"{self.out_dir}/model_quality",
            count=lambda changes: live_checks.count_outcomes(changes, weight="weight"),
            measures=["seen"],
            report=live_checks.report_model_quality,
        )

    def bias(self) -> HourlyMonitor:
        """Build a monitor comparing labeled predictions inside and outside the layout's facet."""
        return HourlyMonitor(
            self.labeled(with_facet=True),
            f"{self.out_dir}/bias",
            count=lambda changes: live_checks.count_outcomes(
                changes, ["in_facet"], "weight"
            ),
            measures=["seen"],
            report=live_checks.report_bias,
        )

    def labeled(self, with_facet: bool = False) -> DataFrame:
        """Return the ``label_changes`` stream, optionally with an ``in_facet`` column."""
        predictions = events.with_prediction(self._capture())
        columns = [*EVENT_COLUMNS, "predicted_risk"]
        if with_facet:
            predictions = live_checks.with_numeric_inputs(
                events.with_features(predictions), self.layout
            )
            columns.append("in_facet")
        return label_changes(predictions.select(*columns), self._labels())

    def _labels(self) -> DataFrame:
        if self.label_dir:
            return label_file_stream(self.spark, self.label_dir, self.files_per_batch)
        return label_stream(self.spark, self.log_dir, self.files_per_batch)

    def _capture(self) -> DataFrame:
        return capture_stream(self.spark, self.log_dir, self.files_per_batch)

    def _inputs(self) -> DataFrame:
        requests = events.deduplicate_events(
            self._capture().select(*EVENT_COLUMNS, "request_body")
        )
        parsed = live_checks.with_numeric_inputs(
            events.with_features(requests), self.layout
        )
        return events.with_hour(parsed).select(*events.HOURLY_KEYS, "inputs")

    def _pinned(self, path: str, build: Callable[[], DataFrame]) -> DataFrame:
        if files.is_complete(self.spark, path):
            return self.spark.read.parquet(path)
        return save_parquet(build(), path)
