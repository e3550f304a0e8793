"""Test reports against values computed by hand or with the standard library, never with SQL."""

import statistics
from datetime import date, timedelta
from itertools import repeat

import pytest
from pytest import approx

from caretier.operators import (
    baseline,
    class_profile,
    comparison,
    distributions,
    feature_profile,
    live_checks,
    table_profile,
)
from caretier.operators.frames import create_local_df
from caretier.plans.datasets.publishing import external_table_checks
from caretier.plans.inputs import training_table_path
from caretier.plans.profiling import claims, features
from caretier.schemas import NUMERIC_INPUTS, TRAINING_COLUMNS, to_ddl
from caretier.sources.formats import save_csv
from tests.odd_rows import period, person, make_visit
from tests.support import collect_sorted_tuples, write_dataset


def approx_rows(rows):
    return [approx(row) for row in rows]


def make_stay(person_id, days, care_site_id):
    end_date = None if days is None else str(date(2008, 3, 1) + timedelta(days))
    fields = {
        "visit_end_date": end_date,
        "visit_concept_id": 9201,
        "care_site_id": care_site_id,
    }
    return make_visit(person_id, "2008-03-01", **fields)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Four members aged 64, 65, 74 and 85, with 3, 2, 1 and 0 visits. ID 9 has no person row."""
    codes = [
        (1, "250.00"),
        (1, "25000"),
        (1, "25000"),
        (1, " 4280"),
        (2, "25000"),
        (3, "585"),
    ]
    codes += [(9, "496"), (None, "140"), (2, "V250"), (2, None)]
    return write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        person=[
            person(1, year_of_birth=1944, gender_concept_id=8507, location_id=1),
            person(2, year_of_birth=1943, gender_concept_id=8532, location_id=1),
            person(3, year_of_birth=1934, gender_concept_id=8532, race_source_value=9),
            person(4, year_of_birth=1923, location_id=2, race_source_value=None),
        ],
        member_location=[{"location_id": 1, "state": "ZZ"}, {"location_id": 2}],
        observation_period=[
            period(1, "20080101", "20080111"),
            period(1, "20081222", "20090121"),
            period(9, "20090105", "20090101"),
            period(2, "UNKNOWN"),
            period(None),
        ],
        visit_occurrence=[
            *(make_stay(1, days, 7) for days in (0, 45, None)),
            make_stay(2, 30, 5),
            make_stay(9, -1, 5),
            make_visit(2, "20120101", care_site_id=3),
            make_visit(3, None, care_site_id=3),
            make_visit(None, None),
        ],
        condition_occurrence=[
            {"person_id": person_id, "condition_source_value": code}
            for person_id, code in codes
        ],
        death=[
            {"person_id": person_id, "death_date": death_date}
            for person_id, death_date in [
                (1, "20090601"),
                (1, "20090601"),
                (4, "20100101"),
                (9, None),
            ]
        ],
    )


@pytest.fixture(scope="module")
def table(spark):
    """A training table of four members with 0, 2, 4 and 10 visits; numeric columns default to 1."""
    overrides = {
        "person_id": [1, 2, 3, 4],
        "risk_class": ["Low", "Low", "High", "High"],
        "split": ["train", "production", "production", "production"],
        "age_band": ["<65", "85+", "85+", "85+"],
        "total_visits": [0, 2, 4, 10],
        "chf": [0, 0, 0, 1],
    }
    column_values = (
        overrides.get(name, repeat("x" if dtype == "string" else 1))
        for name, dtype in TRAINING_COLUMNS.items()
    )
    return create_local_df(spark, zip(*column_values), to_ddl(TRAINING_COLUMNS))


def make_requests_with_age(spark, **ages_by_endpoint):
    rows = [(name, 0, [age]) for name, ages in ages_by_endpoint.items() for age in ages]
    return create_local_df(
        spark, rows, "endpoint_name string, hour_start int, inputs array<double>"
    )


def make_train_df(spark, values):
    df = create_local_df(spark, zip(values), "value bigint")
    return df.selectExpr(*(f"value AS {name}" for name in NUMERIC_INPUTS))


def test_drift_handles_fractional_negative_and_extreme_values(spark):
    baseline_values = list(range(10, 101, 10))
    requests_df = make_requests_with_age(
        spark,
        same=[value - 0.5 for value in baseline_values] + [None],
        at_limit=[10.5, *baseline_values[1:]],
        past_limit=[10.5, 20.5, 20.5, *baseline_values[2:]],
        negative=[-1e300, -3.5],
        huge=[1e300, 100.5, 100.0, 55.0],
    )
    counts_df = live_checks.count_by_baseline_bin(
        requests_df, baseline.empirical_cdf_steps(make_train_df(spark, baseline_values))
    )
    report_df = live_checks.report_drift(counts_df)
    assert collect_sorted_tuples(
        report_df, "endpoint_name", "value_count", "max_cdf_gap", "drifted"
    ) == approx_rows(
        [
            ("at_limit", 10, 0.1, False),
            ("huge", 4, 0.9 - 1 / 4, True),
            ("negative", 2, 0.9, True),
            ("past_limit", 11, 0.2 - 1 / 11, True),
            ("same", 10, 0, False),
        ]
    )


def test_violations_can_overlap_and_range_bounds_are_inclusive(spark):
    requests_df = make_requests_with_age(
        spark, bad=[None, -0.5, 5.5, 9.0, 9.0, 1.0], good=[2.0, 8.0]
    )
    constraints = baseline.numeric_constraints(make_train_df(spark, [2, 8]))
    report_df = live_checks.report_violations(
        live_checks.count_violations(requests_df, constraints)
    )
    assert collect_sorted_tuples(report_df.drop("hour_start")) == [
        ("bad", "age", 6, 1, 2, 1, 4, True, 1),
        ("good", "age", 2, 0, 0, 0, 0, False, 0),
    ]


def test_bias_compares_facet_and_non_facet_groups(spark):
    rows = [
        (True, "Low", "Low", 1),
        (True, "High", "High", 3),
        (None, "Low", "High", 50),
    ]
    rows += [
        (False, "Low", "Low", 6),
        (False, "High", "Low", 3),
        (False, "High", "High", 1),
    ]
    schema = "in_facet boolean, true_risk string, predicted_risk string, seen bigint"
    counts_df = create_local_df(spark, rows, schema).selectExpr(
        "*", "1 endpoint_name", "2 hour_start"
    )
    assert collect_sorted_tuples(
        live_checks.report_bias(counts_df).drop("endpoint_name", "hour_start")
    ) == approx_rows(
        [
            ("High", 4, 10, 0.75, 0.1, 0.65, 7.5, 0.75),
            ("Low", 4, 10, 0.25, 0.9, -0.65, 0.25 / 0.9, 0),
            ("Medium", 4, 10, 0, 0, 0, None, None),
        ]
    )


def test_box_statistics_count_only_values_beyond_fences_as_outliers(spark):
    # The quartiles are 10 and 14, so the 1.5 * IQR fences are 4 and 20.
    inliers = [9, 10, 11, 12, 13, 14, 15]
    groups = {
        "on": [4, *inliers, 20],
        "past": [3, *inliers, 21],
        "skewed": [0, 0, 0, 100],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts_df = distributions.count_values(
        create_local_df(spark, rows, "g string, v bigint"), "v", ["g"]
    )
    assert collect_sorted_tuples(distributions.box_statistics(counts_df, ["g"])) == [
        ("on", 9, 10, 12, 14, 4, 20, 0),
        ("past", 9, 10, 12, 14, 9, 15, 2),
        ("skewed", 4, 0, 0, 25, 0, 25, 1),
    ]


def test_density_curves_match_gaussian_kde(spark, data):
    expected = []
    for series, ages in {"age": [64, 65, 74, 85], "age_at_death": [65, 65, 87]}.items():
        bandwidth = statistics.stdev(ages) * len(ages) ** -0.2
        for index in range(200):
            grid_point = min(ages) + index * (max(ages) - min(ages)) / 199
            density = statistics.mean(
                statistics.NormalDist(age, bandwidth).pdf(grid_point) for age in ages
            )
            expected.append((series, index, grid_point, bandwidth, density))
    assert collect_sorted_tuples(claims.age_density_curves(spark, data)) == approx_rows(
        expected
    )


def test_class_and_member_z_scores(table):
    std_dev = statistics.stdev([0, 2, 4, 10])
    classes_df = class_profile.standardize_classes(table).filter(
        "feature IN ('total_visits', 'age')"
    )
    assert collect_sorted_tuples(classes_df) == approx_rows(
        [
            ("High", "age", 2, 1, 1, 1, 0),
            ("High", "total_visits", 2, 4, std_dev, 7, 3 / std_dev),
            ("Low", "age", 2, 1, 1, 1, 0),
            ("Low", "total_visits", 2, 4, std_dev, 1, -3 / std_dev),
        ]
    )
    members_df = class_profile.standardize_members(table).filter("feature_value = 10")
    assert collect_sorted_tuples(members_df) == approx_rows(
        [(4, "total_visits", "High", 10, 6 / std_dev, -3 / std_dev, None, 3 / std_dev)]
    )


def test_external_table_checks_report_expected_metrics(spark, table, tmp_path):
    rates_df = class_profile.chronic_rates(table)
    assert collect_sorted_tuples(rates_df) == [
        ("High", 2, 0.5, 1, 7),
        ("Low", 2, 0, 1, 1),
    ]
    save_csv(
        table.union(table.filter("person_id = 1")), training_table_path(str(tmp_path))
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(external_table_checks(spark, str(tmp_path)))
    ] == approx_rows(
        [
            *[("85+", "High", "n", 2), ("85+", "Low", "n", 1), ("<65", "Low", "n", 2)],
            *[("production", "High", "n", 2), ("production", "Low", "n", 1)],
            *[("train", "Low", "n", 2), ("all", "High", "chf_rate", 0.5)],
            *[("all", "High", "diabetes_rate", 1), ("all", "High", "mean_visits", 7)],
            *[("all", "Low", "chf_rate", 0), ("all", "Low", "diabetes_rate", 1)],
            *[("all", "Low", "mean_visits", 2 / 3)],
            *[("all", "all", "distinct_members", 4), ("all", "all", "n", 5)],
        ]
    )


def test_agreement_counts_only_scored_production_members(spark, table):
    rows = [
        ("a", 1, "Low"),
        ("a", 2, "Low"),
        ("a", 3, "Medium"),
        ("a", 9, "High"),
        ("b", 1, "Low"),
    ]
    scores_df = create_local_df(
        spark, rows, "run_name string, person_id bigint, predicted_risk string"
    )
    assert collect_sorted_tuples(comparison.production_agreement(scores_df, table)) == [
        ("a", 2, 1, 0.5, 0.5, 0.5, 0)
    ]


def test_length_of_stay_caps_bins_but_not_summary_statistics(spark, data):
    summary = (5, 1.25, 18.5, 15, 45)
    expected = [(-1, 1, *summary), (0, 1, *summary), (30, 2, *summary)]
    assert collect_sorted_tuples(claims.length_of_stay(spark, data)) == expected


def test_site_concentration_divides_by_total_visits_and_breaks_ties_by_id(spark, data):
    expected = [(3, 2, 2, 2 / 8, 5 / 8, 3), (7, 1, 3, 3 / 8, 3 / 8, 3)]
    assert (
        collect_sorted_tuples(claims.site_concentration(spark, data, size=2))
        == expected
    )


def test_mortality_counts_duplicates_and_unknown_members(spark, data):
    assert collect_sorted_tuples(claims.mortality_profile(spark, data)) == approx_rows(
        [
            ("2009", 2, 1, 0.5, 65, 65, 65),
            ("2010", 1, 1, 0.25, 87, 87, 87),
            ("all", 4, 3, 1, 217 / 3, 65, 87),
            ("unknown", 1, 1, 0.25, None, None, None),
        ]
    )


def test_coverage_keeps_negative_spans(spark, data):
    assert dict(collect_sorted_tuples(claims.coverage_profile(spark, data))) == approx(
        {"periods": 3, "members": 2, "secondary_periods": 1}
        | {
            "mean_span_days": 12,
            "median_span_days": 10,
            "min_span_days": -4,
            "max_span_days": 30,
        }
        | {"mean_months": 18 / 30.4375, "median_months": 18 / 30.4375}
        | {
            "start_year_2008": 2,
            "start_year_2009": 1,
            "end_year_2008": 1,
            "end_year_2009": 2,
        }
    )


def test_condition_families_count_raw_codes_and_distinct_members(spark, data):
    assert collect_sorted_tuples(claims.condition_family_members(spark, data)) == [
        ("any_chronic", 7, 5, 3),
        ("cancer", 1, 1, 0),
        ("chf", 1, 1, 1),
        ("copd", 1, 1, 1),
        ("diabetes", 4, 2, 2),
        ("stroke", 0, 0, 0),
    ]


def test_top_values_break_ties_in_code_point_order(spark, data):
    assert collect_sorted_tuples(claims.top_values(spark, data, states=1, codes=2)) == [
        ("condition_code", " 4280", 1, 2),
        ("condition_code", "25000", 3, 1),
        ("state", "Missing", 2, 1),
    ]


def test_flags_are_counted_over_all_members(spark, data):
    flag_counts = {"diabetes": 2, "chf": 1, "renal_disease": 1, "any_chronic": 3}
    flag_counts |= dict.fromkeys(["copd", "stroke", "cancer"], 0)
    expected = sorted((flag, count, count / 4) for flag, count in flag_counts.items())
    assert collect_sorted_tuples(features.flag_prevalence(spark, data)) == expected
    distribution_df = features.flag_count_distribution(spark, data)
    assert collect_sorted_tuples(distribution_df) == [(0, 1, 1), (1, 2, 1), (2, 1, 1)]


def test_category_frequencies_and_age_band_utilization(spark, data):
    assert [
        row[1:]
        for row in collect_sorted_tuples(features.category_frequencies(spark, data))
    ] == [
        *[("65-74", 2, 0.5), ("85+", 1, 0.25), ("<65", 1, 0.25)],
        *[("Female", 2, 0.5), ("Male", 1, 0.25), ("Unknown", 1, 0.25)],
        *[("9", 1, 1 / 3), ("White", 2, 2 / 3), ("Missing", 2, 0.5), ("ZZ", 2, 0.5)],
    ]
    assert collect_sorted_tuples(features.age_band_utilization(spark, data)) == [
        ("65-74", 2, 2, 1.5, 0.5, 1.5),
        ("75-84", 3, 0, None, None, None),
        ("85+", 4, 1, 0, 0, 0),
        ("<65", 1, 1, 3, 3, 3),
    ]


def test_boundary_value_falls_in_lower_tercile(spark, data):
    diabetes_df = features.prevalence_by_visit_tercile(spark, data).filter(
        "flag = 'diabetes'"
    )
    assert collect_sorted_tuples(diabetes_df.drop("flag")) == [
        ("High visits", 1, 1, 100),
        ("Low visits", 2, 0, 0),
        ("Mid visits", 1, 1, 100),
    ]
    ages_df = features.proxy_tier_profile(spark, data).filter("feature = 'age'")
    assert collect_sorted_tuples(ages_df.drop("feature")) == [
        ("High", 1, 64),
        ("Low", 2, 79.5),
        ("Medium", 1, 65),
    ]


def test_strongest_pairs_exclude_near_duplicates_and_rank_by_absolute_correlation(
    spark,
):
    rows = [("a", "b", 0.999), ("a", "c", 0.5), ("b", "c", -0.5), ("a", "d", -0.9)]
    rows += [("d", "a", -0.9), ("a", "a", 1.0), ("b", "d", None), ("c", "d", 0.1)]
    correlations_df = create_local_df(
        spark, rows, "feature_a string, feature_b string, correlation double"
    )
    expected = [("a", "c", 0.5, 2), ("a", "d", 0.9, 1), ("b", "c", 0.5, 3)]
    assert (
        collect_sorted_tuples(feature_profile.strongest_pairs(correlations_df, 3))
        == expected
    )


def test_table_inventory_and_missing_value_counts(spark):
    rows = [
        (None, "", None),
        (1, None, None),
        (2, " ", None),
        (3, "x", None),
        (3, "x", None),
    ]
    tables = {
        "person": spark.range(2),
        "note": create_local_df(spark, rows, "fifth int, blank string, unused string"),
        "void": create_local_df(spark, [], "a int"),
    }
    assert collect_sorted_tuples(
        table_profile.build_table_inventory(tables, {"note": (1, 9)})
    ) == [
        ("note", 5, 3, 2.5, 1, 9, 1),
        ("person", 2, 1, 1, None, None, 2),
        ("void", 0, 1, 0, None, None, 3),
    ]
    assert collect_sorted_tuples(table_profile.missing_by_table(tables)) == approx_rows(
        [
            ("note", 5, 3, 8, 800 / 15, 1),
            ("person", 2, 1, 0, 0, 0),
            ("void", 0, 1, 0, None, 0),
        ]
    )
    expected = [("note", "blank", 2, 40, 2), ("note", "unused", 5, 100, 1)]
    assert collect_sorted_tuples(table_profile.most_missing_columns(tables)) == expected
