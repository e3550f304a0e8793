"""Tests for the outputs and options of the reporting jobs."""

import json
import shutil

import pytest

from caretier.errors import ChecksFailed
from caretier.operators.claims_profile import visits_by_type
from caretier.operators.frames import create_local_df
from caretier.plans.dashboard.reports import dashboard_assets_refresh
from caretier.plans.datasets.members import member_features
from caretier.plans.datasets.training import training_integrity
from caretier.plans.evaluation.scores import parse_score_lines
from caretier.plans.monitoring.baseline import monitoring_baseline
from caretier.plans.monitoring.requests import replay_payloads
from caretier.plans.profiling.claims import sample_comparison
from caretier.plans.profiling.features import prevalence_by_visit_tercile
from tests.odd_rows import period, person, request
from tests.support import add_rows, collect_sorted_tuples, write_dataset


def read_output_lines(folder):
    return [
        line
        for part in folder.glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


def read_json_records(folder):
    return [json.loads(line) for line in read_output_lines(folder)]


def test_refresh_overwrites_all_dashboard_assets(spark, built_table, tmp_path):
    data_dir = shutil.copytree(built_table, tmp_path / "data")
    for event_id in (1, 2):
        add_rows(data_dir, "endpoint_capture", [request(event_id)])
        dashboard_assets_refresh(spark, str(data_dir), str(tmp_path))

    assets = {
        folder.name: read_json_records(folder)
        for folder in (tmp_path / "dashboard").iterdir()
    }
    assert {name: len(rows) for name, rows in assets.items()} == {
        "class_profile": 18,
        "class_roster": 12,
        "traffic_summary": 1,
        "visits_histogram": 20,
    }
    assert assets["traffic_summary"][0]["total_invocations"] == 2


def test_baseline_writes_matrix_statistics_and_constraints(
    spark, built_table, tmp_path
):
    statistics = monitoring_baseline(spark, built_table, str(tmp_path)).collect()
    matrix = [
        line.split(",")
        for line in read_output_lines(tmp_path / "baseline/train_matrix")
    ]
    constraints = {
        rule["feature"]: rule
        for rule in read_json_records(tmp_path / "baseline/constraints")
    }
    for feature_stats in statistics:
        values = [float(row[feature_stats.feature_position - 1]) for row in matrix]
        assert len(values) == feature_stats.item_count
        assert max(values) == constraints[feature_stats.feature]["max_value"]


def test_replay_selects_first_members_and_writes_nested_ground_truth(
    spark, built_table, tmp_path
):
    replay = collect_sorted_tuples(
        replay_payloads(spark, built_table, str(tmp_path), size=2)
    )
    assert [event_id for _, event_id, _, _ in replay] == ["100000", "100001"]
    assert read_json_records(tmp_path / "replay/ground_truth") == [
        {"eventId": event_id, "groundTruthData": {"data": tier}}
        for _, event_id, _, tier in replay
    ]


def test_malformed_line_is_quarantined_and_last_valid_score_is_kept(spark, tmp_path):
    texts = ["1 0 0", "0 0 1", "0 1", " ", None]
    lines = [
        {"line_id": line_id, "run_name": "a", "person_id": 7, "output_line": text}
        for line_id, text in enumerate(texts)
    ]
    data_dir = write_dataset(tmp_path / "data", score_output=lines)
    scores = parse_score_lines(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(scores, "line_id", "predicted_risk") == [(1, "High")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/score_line_errors"), "line_id"
    ) == [(2,)]


def test_sample_comparison_accepts_separate_sample_dataset(spark, small_data, tmp_path):
    sample_dir = write_dataset(
        tmp_path, person=[person(1), person(2)], death=[{"person_id": 1}]
    )
    comparison_df = sample_comparison(spark, small_data, sample_dir=sample_dir)
    metrics = {metric: values for metric, *values in comparison_df.collect()}
    assert metrics["persons"] == [2, 100]
    assert metrics["mortality_pct"][0] == 50


def test_undefined_terciles_in_saved_table_are_logged(spark, tmp_path, caplog):
    data_dir = write_dataset(tmp_path / "data", person=[person(1), person(2)])
    member_features(spark, data_dir, f"{tmp_path}/built")
    assert prevalence_by_visit_tercile(spark, f"{tmp_path}/built").isEmpty()
    assert "terciles of total_visits are undefined" in caplog.text


def test_training_integrity_accepts_valid_table_and_reports_failures(
    spark, built_table, tmp_path
):
    assert training_integrity(spark, built_table, strict=True).count() == 8
    single_member_dir = write_dataset(
        tmp_path, person=[person(1)], observation_period=[period(1)]
    )
    with pytest.raises(ChecksFailed, match="class_count.*split_train"):
        training_integrity(spark, single_member_dir, strict=True)


def test_unknown_visit_types_are_grouped_under_other_label(spark):
    visits = create_local_df(
        spark, [(9201,), (0,), (5,), (None,)], "visit_concept_id bigint"
    )
    counts_df = visits_by_type(visits, other_label="Unmapped (0)")
    assert dict(collect_sorted_tuples(counts_df, "visit_type", "visits")) == {
        "Inpatient": 1,
        "Missing": 1,
        "Unmapped (0)": 2,
    }
