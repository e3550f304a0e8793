"""Dashboard reports on the cohort and on live traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.models.encoding import Encoding
from caretier.operators import class_profile, metrics
from caretier.operators.distributions import (
    count_feature_values,
    right_closed_histogram,
)
from caretier.operators.events import labeled_events
from caretier.operators.traffic import summarize_recent_traffic
from caretier.plans.inputs import load_training_rows
from caretier.runtime import output_folder
from caretier.sources.formats import save_json, save_reports
from caretier.sources.tables import read_table, read_tables
from caretier.vocabulary import CHRONIC_FLAGS, RISK_CLASSES

ROSTER_FIELDS = (
    "age",
    "total_visits",
    "drug_eras",
    "observation_months",
    *CHRONIC_FLAGS,
)
VISIT_BINS = 20


def dashboard_assets_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's JSON files and return each risk class's standardized profile."""
    table = load_training_rows(spark, data_dir)
    report_builders = {
        "class_profile": lambda: class_profile.standardize_classes(table),
        "class_roster": lambda: _build_roster(table),
        "traffic_summary": lambda: summarize_recent_traffic(
            read_table(spark, data_dir, "endpoint_capture")
        ),
        "visits_histogram": lambda: _build_visit_histogram(table),
    }
    dashboard_dir = f"{output_folder(spark, out_dir)}/dashboard"
    return save_reports(spark, report_builders, dashboard_dir)["class_profile"]


def chronic_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart failure, diabetes and visit history by future risk class."""
    table = load_training_rows(spark, data_dir, ["chf", "diabetes", "total_visits"])
    return class_profile.chronic_rates(table)


def member_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the six headline features for each member and the three class profiles."""
    table = load_training_rows(spark, data_dir, class_profile.HEADLINE_FEATURES)
    return class_profile.standardize_members(table)


def _build_roster(table: DataFrame) -> DataFrame:
    feature_vector = Encoding.fit_on_train(table).vector().alias("features")
    examples = class_profile.first_members_per_class(table)
    return examples.select(
        "person_id", "risk_class", "roster_position", *ROSTER_FIELDS, feature_vector
    )


def class_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four example members per risk class, with summary fields and feature vectors."""
    return _build_roster(load_training_rows(spark, data_dir))


def _build_visit_histogram(table: DataFrame) -> DataFrame:
    counts = count_feature_values(table, ["total_visits"])
    histogram = right_closed_histogram(counts, {"total_visits": VISIT_BINS})
    return histogram.select(
        "bin_number", "lower_edge", "upper_edge", "bin_label", "members"
    )


def visits_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the cohort's historical visit counts with twenty labeled bins."""
    return _build_visit_histogram(load_training_rows(spark, data_dir, ["total_visits"]))


def traffic_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize each endpoint's last three hours of traffic in five-minute windows, with totals."""
    capture = read_table(spark, data_dir, "endpoint_capture")
    return summarize_recent_traffic(capture, as_of).drop("request_latency_ms")


def live_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each endpoint's per-class metrics and confusion matrix over all labeled traffic."""
    logs = read_tables(spark, data_dir, ["endpoint_capture", "ground_truth"])
    labeled_df = labeled_events(logs["endpoint_capture"], logs["ground_truth"])
    path = f"{output_folder(spark, out_dir)}/dashboard/live_quality"
    report = save_json(
        metrics.compute_classification_metrics(labeled_df, ["endpoint_name"]), path
    )
    confusion_exprs = {
        f"predicted_{risk_class.lower()}": f"predicted_as[{index}]"
        for index, risk_class in enumerate(RISK_CLASSES)
    }
    return metrics.explode_class_metrics(report).select(
        "endpoint_name",
        "risk_class",
        "support",
        *aliased_exprs(**confusion_exprs),
        "class_precision",
        "class_recall",
        "class_f1",
        "macro_f1",
    )
