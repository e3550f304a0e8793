"""Test features, eligibility, labels and data quality checks against hand-computed examples."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caretier.errors import ChecksFailed
from caretier.operators.cohort import build_training_table, cohort_members, label_cohort
from caretier.operators.features import build_member_features
from caretier.operators.frames import create_local_df
from caretier.operators.integrity import check_member_features, check_training_table
from caretier.operators.validation import require_passed, validate_claims
from caretier.plans.datasets.members import member_features
from caretier.plans.datasets.training import training_integrity, training_table
from caretier.plans.inputs import load_member_features
from caretier.schemas import MEMBER_FEATURE_COLUMNS, TRAINING_FEATURES
from caretier.sources.tables import read_tables
from caretier.study import DateWindow, Study
from tests.odd_rows import period, person, make_visit
from tests.support import add_rows, collect_sorted_tuples, write_dataset


def make_drug_era(person_id, start_date):
    return {"person_id": person_id, "drug_era_start_date": start_date}


def make_condition(person_id, code, start_date="2008-05-05"):
    return {
        "person_id": person_id,
        "condition_source_value": code,
        "condition_start_date": start_date,
    }


def make_claims(spark, data_dir, **tables):
    return read_tables(spark, write_dataset(data_dir, **tables))


def test_member_features_match_hand_computed_values(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        person=[
            person(1, gender_concept_id=8507, location_id=1),
            person(2, location_id=9),
        ],
        member_location=[{"location_id": 1, "state": "54"}],
        observation_period=[
            period(1),
            period(1, "20080101", "20080117"),
            period(1, "UNKNOWN"),
        ],
        visit_occurrence=[
            make_visit(1, None, visit_concept_id=9201, care_site_id=1),
            make_visit(1, "2012-01-01", visit_concept_id=0, care_site_id=1),
            make_visit(1, "2008-01-01"),
            make_visit(3, "2008-01-01"),
        ],
        condition_occurrence=[
            make_condition(1, c) for c in ["25000", "25000", "250.00", "V10", None]
        ],
    )
    features_df = member_features(spark, data_dir, str(tmp_path / "out"))
    assert dict(features_df.dtypes) == MEMBER_FEATURE_COLUMNS

    member_with_claims, member_without_claims = (
        {name: value for name, value in member.asDict().items() if value}
        for member in sorted(features_df.collect())
    )
    common_features = {"age": 70, "age_band": "65-74", "race": 1}
    assert member_without_claims == {
        "person_id": 2,
        "gender": "Unknown",
        "state": "Missing",
        **common_features,
    }
    assert member_with_claims == {
        "person_id": 1,
        "gender": "Male",
        "state": "54",
        "inpatient_visits": 1,
        "total_visits": 3,
        "distinct_care_sites": 1,
        "observation_months": 37,
        "diabetes": 1,
        "distinct_conditions": 3,
        **common_features,
    }
    summary = json.loads((tmp_path / "out/member_features_summary.json").read_text())
    assert (summary["rows"], summary["null_cells"], summary["diabetes_prevalence"]) == (
        2,
        2,
        0.5,
    )


def test_error_lists_all_missing_input_tables(spark, tmp_path):
    add_rows(tmp_path, "person", [person(1)])
    with pytest.raises(FileNotFoundError, match="member_location, visit_occurrence"):
        member_features(spark, str(tmp_path))


def test_cohort_requires_one_period_overlapping_both_windows_and_no_death_by_outcome_end(
    spark, tmp_path
):
    death_dates = {4: "2007-06-01", 5: "20101231", 6: "2011-01-01", 7: "UNKNOWN"}
    claims = make_claims(
        spark,
        tmp_path,
        observation_period=[
            period(1, "2008-12-31", "2009-01-01"),
            period(2, end="2008-12-31"),
            period(2, start="2009-01-01"),
            period(3, end=None),
            *map(period, [*death_dates, None]),
        ],
        death=[
            {"person_id": person_id, "death_date": death_date}
            for person_id, death_date in death_dates.items()
        ],
    )
    assert collect_sorted_tuples(cohort_members(claims)) == [(1,), (6,), (7,)]


def test_drug_eras_require_a_visit_unless_disabled_in_study(spark, tmp_path):
    claims = make_claims(
        spark,
        tmp_path,
        observation_period=[period(1), period(2)],
        visit_occurrence=[
            make_visit(1, "2009-01-01", visit_concept_id=9201),
            make_visit(1, "20101231"),
        ],
        drug_era=[make_drug_era(1, "2010-01-01")] * 4
        + [make_drug_era(2, "2009-05-05")] * 5
        + [make_drug_era(1, "2011-01-01")],
    )
    assert collect_sorted_tuples(label_cohort(claims), "person_id", "score") == [
        (1, 9),
        (2, 0),
    ]
    lenient_study = Study(
        eras_require_visit=False, outcome=DateWindow.years(2009, 2011)
    )
    assert collect_sorted_tuples(
        label_cohort(claims, lenient_study), "person_id", "score"
    ) == [(1, 10), (2, 5)]


def test_claims_after_history_window_do_not_leak_into_features(spark, small_data):
    claims = read_tables(spark, small_data)
    date_columns = {
        "visit_occurrence": "visit_start_date",
        "condition_occurrence": "condition_start_date",
        "drug_exposure": "drug_exposure_start_date",
        "drug_era": "drug_era_start_date",
        "procedure_occurrence": "procedure_date",
    }
    history_claims = {
        table: claims[table].filter(f"{date_column} < '2009'")
        for table, date_column in date_columns.items()
    }
    full_df = build_training_table(claims)
    history_only_df = build_training_table(claims | history_claims)
    columns = ("person_id", *TRAINING_FEATURES)
    assert collect_sorted_tuples(full_df, *columns) == collect_sorted_tuples(
        history_only_df, *columns
    )
    assert collect_sorted_tuples(
        full_df, "person_id", "risk_class"
    ) != collect_sorted_tuples(history_only_df, "person_id", "risk_class")


def test_window_end_is_inclusive_regardless_of_date_format(spark, tmp_path):
    history_end = "20081231-"
    claims = make_claims(
        spark,
        tmp_path,
        person=[person(1)],
        observation_period=[period(1)],
        visit_occurrence=[
            make_visit(1, visit_date)
            for visit_date in (history_end, "20071231", "20101231-", "20110101")
        ],
        condition_occurrence=[make_condition(1, "250", history_end)],
        drug_exposure=[{"person_id": 1, "drug_exposure_start_date": history_end}],
        drug_era=[
            make_drug_era(1, history_end),
            make_drug_era(1, "-20090101"),
            make_drug_era(1, "20081232"),
        ],
        procedure_occurrence=[
            {
                "person_id": 1,
                "procedure_date": history_end,
                "procedure_source_value": "1",
            }
        ],
    )
    feature_columns = (
        "total_visits diabetes drug_exposures drug_eras distinct_procedures".split()
    )
    assert collect_sorted_tuples(build_training_table(claims), *feature_columns) == [
        (1, 1, 1, 1, 1)
    ]
    assert collect_sorted_tuples(
        label_cohort(claims), "outcome_visits", "outcome_eras"
    ) == [(1, 1)]


def test_built_tables_are_validated_against_saved_study_and_rejected_when_stale(
    spark, tmp_path
):
    person_ids = range(30)
    data_dir = write_dataset(
        tmp_path / "data",
        person=list(map(person, person_ids)),
        observation_period=list(map(period, person_ids)),
        visit_occurrence=[
            make_visit(person_id, "2009-03-01")
            for person_id in person_ids
            for _ in range(person_id)
        ],
    )
    work_dir = str(tmp_path / "work")
    training_table(
        spark, data_dir, work_dir, Study(split_percents=(70, 10, 10, 10)), strict=True
    )
    member_features(spark, data_dir, data_dir)
    assert training_integrity(spark, work_dir, strict=True).count() == 8
    assert load_member_features(spark, data_dir).count() == 30

    add_rows(Path(data_dir), "visit_occurrence", [make_visit(0, "2008-03-01")])
    with pytest.raises(
        ChecksFailed, match="training_table wasn't built from the claims now in"
    ):
        training_integrity(spark, work_dir)
    with pytest.raises(
        ChecksFailed, match="member_features wasn't built from the claims now in"
    ):
        load_member_features(spark, data_dir)


def test_failed_check_preserves_previously_published_table(spark, tmp_path):
    person_ids = range(30)
    data_dir = write_dataset(
        tmp_path / "data",
        person=list(map(person, person_ids)),
        observation_period=list(map(period, person_ids)),
        visit_occurrence=[
            make_visit(person_id, "2009-03-01")
            for person_id in person_ids
            for _ in range(person_id)
        ],
    )
    out_dir = tmp_path / "out"
    assert training_table(spark, data_dir, str(out_dir), strict=True).count() == 30
    published_files = sorted((out_dir / "training_table").iterdir())

    add_rows(Path(data_dir), "person", [person(99, race_source_value=None)])
    add_rows(Path(data_dir), "observation_period", [period(99)])
    with pytest.raises(ChecksFailed, match="class_balance.*null_cells"):
        training_table(spark, data_dir, str(out_dir), strict=True)
    assert sorted((out_dir / "training_table").iterdir()) == published_files
    assert (
        json.loads((out_dir / "cohort_funnel.json").read_text())["after_censoring"]
        == 31
    )


def test_proportions_exactly_at_tolerance_pass(spark):
    splits = ["train"] * 41 + ["validation"] * 9 + ["test"] * 12 + ["production"] * 38
    classes = ["Low"] * 34 + ["Medium"] * 34 + ["High"] * 32
    rows = zip([0, *range(99)], classes, splits)
    training_df = create_local_df(
        spark, rows, "person_id bigint, risk_class string, split string"
    )
    with pytest.raises(ChecksFailed) as exc_info:
        require_passed(check_training_table(training_df), "table")
    failed_checks = [failure.split()[0] for failure in exc_info.value.failures]
    assert failed_checks == ["duplicate_ids", "split_production", "split_test"]


def test_feature_checks_detect_duplicates_and_wrong_types(spark, tmp_path):
    claims = make_claims(spark, tmp_path, person=[person(1, ethnicity_source_value=1)])
    features_df = build_member_features(claims).withColumn(
        "age", F.col("age").cast("string")
    )
    checks_df = check_member_features(features_df.union(features_df), claims["person"])
    assert collect_sorted_tuples(
        checks_df.filter("NOT passed"), "check_name", "observed"
    ) == [
        ("duplicate_rows", 1),
        ("integer_columns", 20),
        ("row_count", 2),
        ("text_columns", 4),
    ]


def test_raw_validation_counts_orphans_and_duplicate_keys(spark):
    visits = [(1, 1), (1, 9), (1, 9), (None, None), (None, 2)]
    claims = {
        "person": create_local_df(spark, [(1,), (2,)], "person_id long"),
        "visit_occurrence": create_local_df(
            spark, visits, "visit_occurrence_id long, person_id long"
        ),
        "drug_exposure": create_local_df(spark, [(1,)], "drug_exposure_id long"),
        "note": create_local_df(spark, [], "text string"),
    }
    report_df = validate_claims(
        claims, {"person": (2, 2), "visit_occurrence": (6, 9), "x": (1, 1)}
    )
    assert collect_sorted_tuples(
        report_df.filter("NOT passed"), "check_name", "table_name", "observed"
    ) == [
        ("expected_row_count", "visit_occurrence", 5),
        ("person_id_referential_integrity", "drug_exposure", 1),
        ("person_id_referential_integrity", "visit_occurrence", 3),
        ("primary_key_unique", "visit_occurrence", 3),
        ("row_count>0", "note", 0),
    ]
