"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretier.functions.dates import parse_date
from caretier.operators.baseline import empirical_cdf_steps
from caretier.operators.class_profile import first_members_per_class
from caretier.operators.features import (
    OUTCOME_COUNTS,
    condition_counts,
    with_count_features,
)
from caretier.operators.frames import (
    broadcast_if_small,
    create_local_df,
    count_by_value_block,
)
from caretier.operators.live_checks import count_by_baseline_bin
from caretier.operators.table_profile import column_statistics
from caretier.operators.validation import validate_claims
from caretier.plans.datasets.members import feature_integrity
from caretier.plans.inputs import load_member_features, run_scores
from caretier.plans.monitoring.requests import request_payload_convert
from caretier.plans.profiling import claims, features
from caretier.schemas import NUMERIC_INPUTS
from caretier.sources import formats
from caretier.sources.formats import save_parquet
from caretier.sources.tables import read_table
from caretier.study import DEFAULT_STUDY
from tests.support import collect_sorted_tuples


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a DataFrame's physical plan with auto-broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "report",
    [
        feature_integrity,
        run_scores,
        request_payload_convert,
        claims.age_density_curves,
        claims.condition_family_members,
        claims.event_density,
        claims.length_of_stay,
        claims.site_concentration,
        features.correlation_matrix,
        features.feature_histograms,
    ],
)
def test_reports_avoid_cross_joins_python_udfs_and_rdds(
    spark, small_data, plan_of, report
):
    plan = plan_of(report(spark, small_data))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|ExistingRDD", plan)


def test_member_features_scan_each_table_once_and_shuffle_only_aggregates(
    spark, small_data, plan_of
):
    plan = plan_of(load_member_features(spark, small_data))
    assert plan.count("FileScan") == 8
    assert "ReadSchema: struct<person_id:bigint,condition_source_value:string>" in plan
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    # Only persons and locations are shuffled without pre-aggregation; they have one row per key.
    assert len([node for node in shuffle_inputs if node != "HashAggregate"]) == 3


def test_history_window_upper_bound_is_pushed_down(spark, small_data, plan_of):
    conditions = read_table(spark, small_data, "condition_occurrence")
    plan = plan_of(condition_counts(conditions, DEFAULT_STUDY.history))
    assert "LessThan(condition_start_date,20081232)" in plan


@pytest.mark.parametrize(
    ("counts", "first_day"),
    [
        (OUTCOME_COUNTS, "2009-01-01"),
        ((*OUTCOME_COUNTS, "total_visits", "drug_eras"), "2008-01-01"),
    ],
)
def test_both_window_bounds_are_pushed_down_for_date_typed_columns(
    spark, small_data, tmp_path, plan_of, counts, first_day
):
    date_columns = {
        "visit_occurrence": "visit_start_date",
        "drug_era": "drug_era_start_date",
    }
    typed_tables = {
        name: save_parquet(
            read_table(spark, small_data, name).withColumn(column, parse_date(column)),
            f"{tmp_path}/{name}",
        )
        for name, column in date_columns.items()
    }
    members = spark.range(5).toDF("person_id")
    study = DEFAULT_STUDY
    plan = plan_of(
        with_count_features(members, typed_tables, counts, study.history, study.outcome)
    )
    for column in date_columns.values():
        assert (
            f"GreaterThanOrEqual({column},{first_day}), LessThanOrEqual({column},2010-12-31)"
            in plan
        )


def test_claims_are_assigned_to_windows_without_parsing_dates(
    spark, small_data, plan_of
):
    names = ("visit_occurrence", "drug_era", "drug_exposure", "procedure_occurrence")
    tables = {name: read_table(spark, small_data, name) for name in names}
    counts = (
        *OUTCOME_COUNTS,
        "total_visits",
        "drug_eras",
        "drug_exposures",
        "procedures",
    )
    members = spark.range(5).toDF("person_id")
    study = DEFAULT_STUDY
    plan = plan_of(
        with_count_features(members, tables, counts, study.history, study.outcome)
    )
    assert plan.count("FileScan") == 4
    assert not re.search("RLIKE|as date", plan)


def test_raw_profile_scans_each_large_table_at_most_three_times(
    spark, small_data, monkeypatch
):
    plans = []

    def with_plan_capture(action):
        def capture_plan_and_run(df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df, *args)

        return capture_plan_and_run

    for module, action in [
        (claims, "materialize"),
        (claims, "save_json"),
        (formats, "save_json"),
    ]:
        monkeypatch.setattr(module, action, with_plan_capture(getattr(module, action)))
    claims.raw_data_profile(spark, small_data)
    scans = Counter(re.findall(r"Relation \[(\w+)_id#", "".join(plans)))
    large_tables = (
        "visit_occurrence",
        "condition_occurrence",
        "drug_exposure",
        "procedure_occurrence",
    )
    assert len(plans) == 8 and {
        scans[name] for name in (*large_tables, "drug_era")
    } == {3}


def test_live_counts_equi_join_cdf_steps_on_feature_and_value(spark, plan_of):
    train_df = spark.range(9).selectExpr(*(f"id AS {name}" for name in NUMERIC_INPUTS))
    live_df = spark.range(9).selectExpr(
        "1 endpoint_name", "2 hour_start", "array(id / 2) inputs"
    )
    plan = plan_of(count_by_baseline_bin(live_df, empirical_cdf_steps(train_df)))
    assert re.search(r"Join \[feature#\d+, ceiling#\w+\], \[.*\], Inner\n", plan)


def test_per_class_limit_is_applied_before_shuffle(spark, plan_of):
    members = spark.range(100).selectExpr("id AS person_id", "id % 3 AS risk_class")
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(first_members_per_class(members)),
    )


@pytest.mark.parametrize(("size", "broadcast"), [(5, True), (6, False)])
def test_broadcast_if_small_respects_max_rows(spark, plan_of, size, broadcast):
    lookup_df = broadcast_if_small(
        spark.range(size).withColumn("twice", F.col("id") * 2), max_rows=5
    )
    joined_df = spark.range(10).join(lookup_df, "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast
    assert collect_sorted_tuples(joined_df) == [
        (number, 2 * number) for number in range(size)
    ]


def test_column_statistics_count_numbers_and_dates_exactly_without_string_casts(
    spark, plan_of
):
    numbers = [None, None, 0, 0, 1, 31, 32, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    df = create_local_df(spark, zip(numbers), "id bigint").selectExpr(
        "id", "date_from_unix_date(int(id % 2)) AS day", "string(id % 2) AS code"
    )
    statistics = column_statistics({"full": df, "empty": df.limit(0)})
    assert "partial_bit_or" in plan_of(statistics)
    assert collect_sorted_tuples(statistics) == [
        ("empty", "code", 0, 0, 0, 0),
        ("empty", "day", 0, 0, 0, None),
        ("empty", "id", 0, 0, 0, None),
        ("full", "code", 14, 2, 3, 14),
        ("full", "day", 14, 2, 3, None),
        ("full", "id", 14, 2, 11, None),
    ]


def test_primary_key_check_shuffles_id_bitmaps_and_finds_all_duplicates(spark, plan_of):
    extra_ids_df = create_local_df(spark, zip([5, 5, 63, -1, None, None]), "id bigint")
    person_df = spark.range(640).union(extra_ids_df).toDF("person_id")
    assert count_by_value_block(person_df, "person_id").count() == 12
    assert "partial_bit_or" in plan_of(validate_claims({"person": person_df}))
    for df in (person_df, person_df.selectExpr("string(person_id) AS person_id")):
        report = validate_claims({"person": df}, expected_rows={})
        observed = collect_sorted_tuples(report, "check_name", "observed")
        assert observed == [("primary_key_unique", 4), ("row_count>0", 646)]
