"""Transformations for captured endpoint requests and their delayed ground truth labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.dates import SECONDS_PER_HOUR, period_start
from caretier.functions.payloads import (
    is_json,
    parse_json_array,
    format_csv_request,
    parse_request_vector,
    parse_response_probabilities,
)
from caretier.functions.sql import aliased_exprs
from caretier.functions.tiers import (
    most_likely_tier,
    probability_columns,
    tier_index,
    tier_name,
)

HTTP_OK = 200
HOURLY_KEYS = ("endpoint_name", "hour_start")


def deduplicate_events(capture_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Rows that share an ID are assumed to be identical."""
    return capture_df.dropDuplicates(["event_id"])


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``hour_start``, the UTC hour of the request."""
    return events.withColumn(
        "hour_start", period_start("inference_time", SECONDS_PER_HOUR)
    )


def with_features(capture_df: DataFrame) -> DataFrame:
    """Add ``features``, the feature vector parsed from the request body."""
    return capture_df.withColumn(
        "features", parse_request_vector(F.col("request_body"))
    )


def with_prediction(capture_df: DataFrame) -> DataFrame:
    """Add class probabilities and ``predicted_risk`` for successful requests.

    Only HTTP 200 responses are parsed, because error messages can also contain numbers.
    """
    is_success = F.col("status_code") == HTTP_OK
    probabilities = F.when(
        is_success, parse_response_probabilities(F.col("response_body"))
    )
    return (
        capture_df.withColumn("probabilities", probabilities)
        .withColumns(probability_columns("probabilities"))
        .withColumn("predicted_risk", most_likely_tier())
        .drop("probabilities")
    )


def count_unreadable(events: DataFrame) -> DataFrame:
    """Count events, unparseable requests and unparseable 200 responses per endpoint and hour."""
    return events.groupBy(*HOURLY_KEYS).agg(
        *aliased_exprs(
            events="count(*)",
            unreadable_requests="count_if(features IS NULL)",
            unreadable_responses=f"count_if(status_code = {HTTP_OK} AND predicted_risk IS NULL)",
        )
    )


def get_latest_valid_labels(ground_truth_df: DataFrame) -> DataFrame:
    """Return ``event_id`` and a ``label`` struct for every label that exactly matches a tier name.

    Callers take ``max(label)`` per event to get the latest label, breaking ties by highest tier.
    """
    tier = tier_index("ground_truth_data.data").alias("tier")
    labels_df = ground_truth_df.select(
        "event_id", F.struct("labeled_at", tier).alias("label")
    )
    return labels_df.filter("label.tier IS NOT NULL")


def unpack_label(df: DataFrame) -> DataFrame:
    """Flatten the ``label`` struct into ``true_risk`` and ``labeled_at``."""
    true_risk = tier_name("label.tier").alias("true_risk")
    return df.select("*", true_risk, "label.labeled_at").drop("label")


def labeled_events(capture_df: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    """Join deduplicated events that have a prediction to their latest valid label."""
    predictions_df = with_prediction(capture_df).select(
        "event_id", "endpoint_name", "inference_time", "predicted_risk"
    )
    latest_labels_df = (
        get_latest_valid_labels(ground_truth_df)
        .groupBy("event_id")
        .agg(*aliased_exprs(label="max(label)"))
    )
    events = deduplicate_events(predictions_df).filter("predicted_risk IS NOT NULL")
    return unpack_label(events.join(latest_labels_df, "event_id"))


def json_requests_to_csv(capture_df: DataFrame) -> DataFrame:
    """Convert each JSON request to a CSV line, which is null unless all elements are numeric."""
    body = F.col("request_body")
    requests_df = capture_df.filter(is_json(body)).select("event_id", body).distinct()
    return requests_df.select(
        "event_id",
        F.array_size(parse_json_array(body, "vector", "string")).alias("field_count"),
        parse_json_array(body, "vector", "double").alias("numbers"),
    ).select(
        "event_id",
        "field_count",
        format_csv_request(F.col("numbers")).alias("csv_body"),
    )
