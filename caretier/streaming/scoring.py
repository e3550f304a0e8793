"""Score a stream of members and capture every request and response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretier.functions.payloads import format_csv_request
from caretier.models.risk_model import RiskModel
from caretier.operators.events import HTTP_OK
from caretier.schemas import CAPTURE_COLUMNS
from caretier.sources.tables import table_path
from caretier.vocabulary import PROBABILITY_COLUMNS

# The endpoint capture schema, so that the monitors can read the log, plus the parsed response.
SCORE_LOG_COLUMNS = {
    **CAPTURE_COLUMNS,
    "person_id": "bigint",
    **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    "predicted_risk": "string",
}


def start_score_capture(
    requests: DataFrame,
    model: RiskModel,
    folder: str,
    endpoint_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of member rows with an ``event_id`` into ``endpoint_capture`` in ``folder``.

    The query is stateless and doesn't shuffle. Spark's file sink commits each micro-batch
    exactly once, so a restart neither drops nor duplicates events. ``every`` is the trigger
    interval; if omitted, the query processes the available rows and stops. ``latency_ms`` is null
    because there is no per-request latency.
    """
    capture_columns = {
        "endpoint_name": F.lit(endpoint_name),
        "inference_time": F.current_timestamp(),
        "logged_at": F.current_timestamp(),
        "status_code": F.lit(HTTP_OK),
        "latency_ms": F.lit(None).cast("bigint"),
        "request_body": format_csv_request(F.col("features")),
        "response_body": F.concat_ws(",", *PROBABILITY_COLUMNS),
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        model.score(requests)
        .withColumns(capture_columns)
        .select(*SCORE_LOG_COLUMNS)
        .writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start(table_path(folder, "endpoint_capture"), format="parquet")
    )
