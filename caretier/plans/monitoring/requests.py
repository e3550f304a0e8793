"""Request payload preparation for a scoring endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.payloads import format_csv_request
from caretier.functions.sql import aliased_exprs
from caretier.models.encoding import Encoding
from caretier.operators.events import json_requests_to_csv
from caretier.operators.frames import filter_splits, top_rows
from caretier.plans.inputs import load_training_rows
from caretier.runtime import materialize, output_folder, run_concurrently
from caretier.sources.formats import save_csv, save_json
from caretier.sources.tables import read_table


def request_payload_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON scoring requests to the CSV payloads that the model expects."""
    return json_requests_to_csv(read_table(spark, data_dir, "endpoint_capture"))


def replay_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 1500,
    first_event_id: int = 100_000,
) -> DataFrame:
    """Write request payloads and ground-truth labels for the first ``size`` production members."""
    replay_dir = f"{output_folder(spark, out_dir)}/replay"
    table = load_training_rows(spark, data_dir)
    feature_vector = Encoding.fit_on_train(table).vector()
    members = top_rows(
        filter_splits(table, "production"), ["person_id"], size, "position"
    )
    replay_df = materialize(
        members.withColumn("features", feature_vector).select(
            "person_id",
            *aliased_exprs(event_id=f"string({first_event_id}L + position - 1)"),
            format_csv_request(F.col("features")).alias("request_body"),
            "risk_class",
        )
    )
    labels = replay_df.select(
        *aliased_exprs(eventId="event_id", groundTruthData="struct(risk_class AS data)")
    )
    requests, ground_truth = run_concurrently(
        spark,
        lambda: save_csv(replay_df.drop("risk_class"), f"{replay_dir}/requests"),
        lambda: save_json(labels, f"{replay_dir}/ground_truth"),
    )
    true_risk = ground_truth.select(
        *aliased_exprs(event_id="eventId", true_risk="groundTruthData.data")
    )
    return requests.join(true_risk, "event_id").select(*requests.columns, "true_risk")
