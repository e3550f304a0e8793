"""The monitors under late, repeated and reordered deliveries, stops and restarts."""

import json
import random
import shutil
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from caretier.operators import traffic
from caretier.operators.events import deduplicate_events, with_hour
from caretier.operators.live_checks import RequestLayout
from caretier.plans.definitions import sql_definition
from caretier.plans.monitoring import streams
from caretier.plans.monitoring.requests import replay_payloads
from caretier.schemas import CLAIMS_TABLES
from caretier.sources.tables import read_table
from caretier.streaming import monitor
from caretier.streaming.feeds import capture_stream
from caretier.streaming.ledger import BatchLog, DailyTotals
from tests.odd_rows import NOON, job, label, request
from tests.support import (
    add_rows,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.mark.parametrize(
    "watch",
    [
        streams.capture_ingest,
        streams.data_quality_monitor,
        streams.feature_drift_monitor,
        streams.ground_truth_merge,
        streams.bias_monitor,
        streams.traffic_windows,
        streams.job_duration_windows,
    ],
)
def test_shuffled_deliveries_and_a_stop_give_the_same_result(
    spark, small_data, tmp_path, monkeypatch, watch
):
    folder = tmp_path / "data"
    out = str(tmp_path / "out")
    for table in (*CLAIMS_TABLES, "score_output"):
        add_rows(folder, table, [])
        shutil.copy(f"{small_data}/{table}.parquet", folder / f"{table}.parquet")
    for table in ("endpoint_capture", "ground_truth", "scoring_job"):
        rows = run_sql(f"FROM {table}", small_data).to_pylist()
        random.Random(5).shuffle(rows)
        add_rows(folder, table, rows[:170])
        add_rows(folder, table, rows[130:])

    # The second micro-batch stops after its last write, or between its report and its totals.
    stopped_in = {
        streams.ground_truth_merge: (BatchLog, "append"),
        streams.bias_monitor: (DailyTotals, "add"),
        streams.capture_ingest: (DailyTotals, "add"),
    }.get(watch, (monitor, "replace_partitions"))
    write, batches = getattr(*stopped_in), count()

    def write_then_stop(*arguments):
        write(*arguments)
        if next(batches) == 1:
            raise InterruptedError

    monkeypatch.setattr(*stopped_in, write_then_stop)
    one_by_one = streams.Pace(files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        watch(spark, str(folder), out, one_by_one)
    resumed = watch(spark, str(folder), out, one_by_one)

    assert next(batches) == 3
    assert_same_table(resumed, run_sql(sql_definition(watch.__name__), small_data))


# The merge lists the files that its own eight tasks wrote; a monitor, the old and the new totals.
@pytest.mark.parametrize(
    ("watch", "files"),
    [(streams.ground_truth_merge, 8), (streams.model_quality_monitor, 2)],
)
def test_a_micro_batch_costs_no_more_as_the_stream_ages(
    spark, tmp_path, monkeypatch, watch, files
):
    chance = random.Random(1)
    folder = tmp_path / "data"
    out = tmp_path / "out"
    ids = [
        -(2**63),
        2**63 - 1,
        *(chance.randrange(-(2**63), 2**63) for _ in range(198)),
    ]
    for batch in range(10):
        own, older = ids[20 * batch : 20 * batch + 20], chance.sample(
            ids[: 20 * batch + 5], 5
        )
        labels = [label(event, "Low") for event in own]
        labels += [
            label(event, chance.choice(["Medium", "High"]), batch) for event in older
        ]
        add_rows(folder, "endpoint_capture", map(request, own + older))
        add_rows(folder, "ground_truth", labels)
    opened, written, seen = [], [], set()
    open_table = DataFrameReader.parquet
    start_stream = monitor.start_stream

    def open_counting(*arguments):
        table = open_table(*arguments)
        opened[-1] += len(table.inputFiles())
        return table

    def start_counting(changes, own_folder, apply, every):
        def apply_counting(batch, batch_id):
            opened.append(0)
            with monkeypatch.context() as patch:
                patch.setattr(DataFrameReader, "parquet", open_counting)
                apply(batch, batch_id)
            new = set(out.rglob("*.parquet")) - seen
            written.append(sum(pq.read_metadata(path).num_rows for path in new))
            seen.update(new)

        return start_stream(changes, own_folder, apply_counting, every)

    for module in (monitor, streams):
        monkeypatch.setattr(module, "start_stream", start_counting)
    result = watch(spark, str(folder), str(out), streams.Pace(files_per_batch=1))
    assert len(written) == 10 and 0 < max(opened) <= files and 0 < max(written) <= 30
    assert_same_table(
        result, run_sql(sql_definition(watch.__name__), write_dataset(folder))
    )


def test_a_job_counts_once_in_the_hour_that_it_ends(spark, tmp_path):
    ignored = [
        job(4, 9, 8),
        job(5, None, 8),
        job(6, 0, None),
        job(7, 0, 8, "completed"),
    ]
    counted = [job(1, -7200, 0), job(2, -1, -1)]
    data = write_dataset(tmp_path / "data", scoring_job=counted + ignored)

    def durations():
        hours = streams.job_duration_windows(spark, data, f"{tmp_path}/out")
        return [row[1:] for row in collect_sorted_tuples(hours)]

    assert durations() == [(1, 0), (1, 7200)]
    add_rows(tmp_path / "data", "scoring_job", [job(1, -7200, 0), job(3, 3599, 3599.5)])
    assert durations() == [(1, 0), (2, 3600.25)]


def test_a_label_may_come_first_and_be_corrected_days_later(spark, tmp_path):
    folder = tmp_path / "data"
    out = str(tmp_path / "out")
    data = write_dataset(folder, ground_truth=[label(1, "Low"), label(2, "Low")])

    def quality():
        return collect_sorted_tuples(
            streams.model_quality_monitor(spark, data, out),
            "labeled_events",
            "accuracy",
        )

    assert quality() == []
    add_rows(folder, "endpoint_capture", [request(1), request(2)])
    assert quality() == [(2, 1.0)]
    outdated = label(2, "High", minutes=-1)
    unusable = label(2, "high", minutes=9000)
    add_rows(
        folder, "ground_truth", [label(1, "High", minutes=9000), outdated, unusable]
    )
    assert quality() == [(2, 0.5)]

    report = spark.read.parquet(f"{out}/model_quality/report").first()
    assert report.confusion_matrix == [[1, 0, 0], [0, 0, 0], [1, 0, 0]]


def test_the_monitors_read_the_label_files_of_a_replay(spark, small_data, tmp_path):
    out = str(tmp_path / "out")
    labels = tmp_path / "out/replay/ground_truth"
    replay = collect_sorted_tuples(
        replay_payloads(spark, small_data, out), "event_id", "true_risk"
    )
    truth = {int(event): tier for event, tier in replay}
    data = write_dataset(tmp_path / "data", endpoint_capture=list(map(request, truth)))
    right = list(truth.values()).count("Low")

    def quality():
        report = streams.model_quality_monitor(spark, data, out, label_dir=str(labels))
        return collect_sorted_tuples(report, "labeled_events", "accuracy")

    assert quality() == [(len(truth), pytest.approx(right / len(truth)))]
    corrected = next(event for event, tier in truth.items() if tier == "High")
    lines = [
        {"eventId": key, "groundTruthData": {"data": "Low"}}
        for key in (str(corrected), "x")
    ]
    # The cut-off last line is made up for the test.
    (labels / "later.json").write_text(
        "\n".join([*map(json.dumps, lines), '{"eventId": "1'])
    )
    assert quality() == [(len(truth), pytest.approx((right + 1) / len(truth)))]

    truth[corrected] = "Low"
    merged = streams.ground_truth_merge(spark, data, out, label_dir=str(labels))
    assert dict(collect_sorted_tuples(merged, "event_id", "true_risk")) == truth
    bias = streams.bias_monitor(spark, data, out, label_dir=str(labels))
    add_rows(tmp_path / "data", "ground_truth", map(label, truth, truth.values()))
    assert_same_table(bias, run_sql(sql_definition("bias_monitor"), data))


def test_late_events_clear_an_alarm_and_leave_other_days_untouched(spark, tmp_path):
    folder, out = tmp_path / "data", tmp_path / "out"
    slow = request(1, latency_ms=30_000)
    failed = request(2, minutes=5000, status_code=599)
    data = write_dataset(folder, endpoint_capture=[slow, failed])

    def alarms():
        return collect_sorted_tuples(
            streams.threshold_alarms(spark, data, str(out)), "alarm_name", "observed"
        )

    assert alarms() == [("latency", 30_000), ("server_errors", 1)]
    later_day = sorted(out.glob("alarms/**/utc_day=2024-05-17/**/*.parquet"))
    add_rows(folder, "endpoint_capture", [slow, failed, request(3, minutes=4.99)])
    assert alarms() == [("server_errors", 1)]
    assert (
        later_day == sorted(out.glob("alarms/**/utc_day=2024-05-17/**/*.parquet")) != []
    )


def test_a_running_monitor_picks_up_new_files(spark, tmp_path):
    data = write_dataset(tmp_path / "data", endpoint_capture=[request(1)])
    running = monitor.HourlyMonitor(
        with_hour(deduplicate_events(capture_stream(spark, data))),
        f"{tmp_path}/out",
        count=traffic.count_by_minute,
        measures=list(traffic.MINUTE_AGGREGATES),
        report=lambda minutes: traffic.aggregate_traffic_windows(minutes, [3600]),
    )
    query = running.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_rows(
            tmp_path / "data",
            "endpoint_capture",
            [request(1), request(2, latency_ms=300)],
        )
        query.processAllAvailable()
        (state,) = query.lastProgress["stateOperators"]
        assert "rocksdbGetCount" in state["customMetrics"]
        assert not set(monitor.STATE_SETTINGS).intersection(spark.conf.getAll)
    finally:
        query.stop()
    assert collect_sorted_tuples(
        running.reports(), "invocations", "mean_latency_ms"
    ) == [(2, 200)]


def test_recent_traffic_averages_windows_and_requests(spark, tmp_path):
    slower = [request(number, minutes=-1, latency_ms=200) for number in (2, 3, 4, 4)]
    outside = [request(5, minutes=-180.01), request(6, minutes=0)]
    data = write_dataset(
        tmp_path, endpoint_capture=[request(1, minutes=-180), *slower, *outside]
    )
    series = traffic.summarize_recent_traffic(
        read_table(spark, data, "endpoint_capture"), as_of=NOON
    )
    totals = ("total_invocations", "avg_latency_ms", "request_latency_ms")
    assert collect_sorted_tuples(series, "invocations", *totals) == [
        (1, 4, 150, 175),
        (3, 4, 150, 175),
    ]


def test_request_layout_follows_a_models_inputs():
    assert RequestLayout.of(["age", "gender_Male", "state_54"]) == RequestLayout(3, 2)
    assert RequestLayout.of(["age", "gender_Female"]) == RequestLayout(2, None)
