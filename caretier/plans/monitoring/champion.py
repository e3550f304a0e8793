"""Monitoring of the model trained by this pipeline, using simulated production traffic."""

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.operators import live_checks
from caretier.operators.frames import filter_splits
from caretier.operators.live_checks import RequestLayout
from caretier.plans.inputs import load_training_rows
from caretier.plans.modeling.scoring import replay_production
from caretier.runtime import map_concurrently, output_folder
from caretier.sources import files
from caretier.sources.formats import save_parquet
from caretier.sources.tables import table_path
from caretier.streaming.model_watch import ModelMonitor


def champion_monitoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay the production cohort through the active model and run all four monitors on its log.

    The held-out labels serve as ground truth, and the request layout comes from the model's
    encoding. Returns the hourly reports aggregated by risk class. Their ``accuracy`` must equal
    ``batch_agreement``, the accuracy of batch scoring the same members; a mismatch means that the
    streams dropped, duplicated or misparsed calls.
    """
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    model, capture_dir, calls = replay_production(table, out_dir, files_per_batch)
    if not files.is_complete(spark, table_path(capture_dir, "ground_truth")):
        label_exprs = aliased_exprs(
            ground_truth_data="struct(risk_class AS data)", labeled_at="inference_time"
        )
        ground_truth = calls.join(table, "person_id").select("event_id", *label_exprs)
        save_parquet(ground_truth, table_path(capture_dir, "ground_truth"))

    layout = RequestLayout.of(model.encoding.feature_names)
    train_df = filter_splits(table, "train")
    monitor = ModelMonitor(
        spark, capture_dir, f"{capture_dir}/monitors", files_per_batch, layout
    )
    monitor_builders = (
        monitor.model_quality,
        monitor.bias,
        lambda: monitor.data_quality(lambda: train_df),
        lambda: monitor.feature_drift(lambda: train_df),
    )
    quality, bias, violations, _ = map_concurrently(
        spark, lambda build: build().run(), monitor_builders
    )
    batch_scores = model.score(filter_splits(table, "production"))
    batch_accuracy = batch_scores.selectExpr(
        "avg(int(predicted_risk = risk_class))"
    ).scalar()
    summary = live_checks.summarize_reports(quality, bias, violations)
    return summary.withColumn("batch_agreement", batch_accuracy)
