"""Streaming sources, and a deduplicated changelog of predictions joined with their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs, inline_rows
from caretier.operators.events import unpack_label, get_latest_valid_labels, with_hour
from caretier.operators.frames import union_by_name
from caretier.schemas import CAPTURE_COLUMNS, GROUND_TRUTH_COLUMNS, SCORING_JOB_COLUMNS
from caretier.sources.tables import stream_table

LABEL_LINE_SCHEMA = "eventId string, groundTruthData struct<data: string>"


def capture_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the captured endpoint requests as a stream."""
    return stream_table(
        spark, data_dir, "endpoint_capture", CAPTURE_COLUMNS, files_per_batch
    )


def label_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ground truth risk tiers as a stream."""
    return stream_table(
        spark, data_dir, "ground_truth", GROUND_TRUTH_COLUMNS, files_per_batch
    )


def label_file_stream(
    spark: SparkSession, label_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of JSON Lines files, such as replay output, in ``label_stream`` format.

    Each label is timestamped with its file's modification time, so later files override earlier
    ones. Lines with malformed JSON or a non-integer id cannot match an event and are dropped.
    """
    reader = spark.readStream.schema(LABEL_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    columns = aliased_exprs(
        event_id="try_cast(eventId AS bigint)",
        ground_truth_data="groundTruthData",
        labeled_at="_metadata.file_modification_time",
    )
    return reader.json(label_dir).select(*columns).filter("event_id IS NOT NULL")


def job_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the batch scoring job records as a stream."""
    return stream_table(
        spark, data_dir, "scoring_job", SCORING_JOB_COLUMNS, files_per_batch
    )


def label_changes(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join each prediction with its latest valid label, regardless of arrival order.

    Emits a row with ``weight`` 1 when an event is first matched with a label or its label is
    superseded. The previous label is retracted with ``weight`` -1, so summing the weights gives
    correct counts. The stream must run in update mode.

    Args:
        predictions: A stream with ``event_id``, ``inference_time``, ``predicted_risk`` and
            any passthrough columns. Rows without a prediction are ignored.
        ground_truth: A stream of reported labels.
    """
    event_struct = F.struct(*predictions.drop("event_id").columns).alias("event")
    combined_df = union_by_name(
        [
            predictions.select("event_id", event_struct),
            get_latest_valid_labels(ground_truth),
        ]
    )
    # In a stream this is the micro-batch timestamp, which is stable when a batch is replayed.
    # An event's few distinct arrivals are therefore enough to recover its state before this batch.
    batch_time = "current_timestamp()"
    by_event = combined_df.select("*", *aliased_exprs(batch=batch_time)).groupBy(
        "event_id"
    )
    state_df = by_event.agg(
        *aliased_exprs(event="max(event)", arrivals="collect_set(struct(batch, label))")
    )
    had_event = "exists(earlier, label -> label IS NULL)"
    label_columns = aliased_exprs(
        label_now="array_max(arrivals.label)",
        label_before=f"if({had_event}, array_max(earlier), NULL)",
    )
    weighted_labels = inline_rows(
        ["label", "weight"], [("label_now", "1"), ("label_before", "-1")]
    )
    changes_df = (
        state_df.select(
            "*",
            *aliased_exprs(
                earlier=f"filter(arrivals, seen -> seen.batch != {batch_time}).label"
            ),
        )
        .select("event_id", "event", *label_columns)
        .filter("event.predicted_risk IS NOT NULL AND NOT label_now <=> label_before")
        .select("event_id", "event.*", weighted_labels)
        .filter("label IS NOT NULL")
    )
    return with_hour(unpack_label(changes_df))
