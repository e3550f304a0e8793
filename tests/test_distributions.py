"""Test statistics computed from value counts against NumPy and pandas on the raw values."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from caretier.operators.baseline import (
    PERCENTILES,
    build_quantile_sketches,
    quantiles_from_sketches,
)
from caretier.operators.distributions import (
    count_values,
    describe,
    left_closed_histogram,
    right_closed_histogram,
    tercile_edges,
)
from caretier.operators.feature_profile import correlate
from caretier.operators.frames import create_local_df
from caretier.operators.table_profile import estimate_distinct
from caretier.plans.monitoring.baseline import baseline_quantile_sketch
from caretier.plans.profiling.claims import cardinalities, cardinality_estimates
from caretier.schemas import NUMERIC_INPUTS
from caretier.sources.formats import read_training_table
from tests.support import collect_sorted_tuples

samples = st.lists(
    st.lists(st.integers(-5, 60), min_size=1, max_size=25), min_size=20, max_size=20
)


def make_value_counts(spark, groups):
    rows = [
        (str(index), value) for index, values in enumerate(groups) for value in values
    ]
    return count_values(
        create_local_df(spark, rows, "feature string, x bigint"), "x", ["feature"]
    )


@settings(max_examples=3, deadline=None)
@given(samples)
def test_summaries_match_pandas(spark, groups):
    for row in describe(make_value_counts(spark, groups), ["feature"]).collect():
        stat_names = (
            "n",
            "mean",
            "std_dev",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
        expected = pd.Series(groups[int(row.feature)]).describe()
        actual = np.array([row[name] for name in stat_names], dtype=float)
        np.testing.assert_allclose(actual, expected, atol=1e-12)


@settings(max_examples=2, deadline=None)
@given(samples)
@example([[0], [4, 4], [0, 1, 2, 8, 16]])
def test_histograms_match_numpy_and_pandas(spark, groups):
    # With eight bins, the edges are exact in binary, so NumPy and pandas are reliable references.
    counts_df = make_value_counts(spark, groups)
    bins = {str(index): 8 for index in range(len(groups))}
    left_pdf = (
        left_closed_histogram(counts_df, bins).toPandas().sort_values("bin_number")
    )
    right_pdf = (
        right_closed_histogram(counts_df, bins).toPandas().sort_values("bin_number")
    )
    for name, values in zip(bins, groups):
        bin_counts, edges = np.histogram(values, bins=8)
        assert list(left_pdf[left_pdf.feature == name].members) == list(bin_counts)
        np.testing.assert_allclose(
            left_pdf[left_pdf.feature == name].lower_edge, edges[:-1]
        )

        binned, edges = pd.cut(values, bins=8, retbins=True)
        np.testing.assert_allclose(
            right_pdf[right_pdf.feature == name].lower_edge, edges[:-1], atol=1e-12
        )
        constant_feature_counts = [0, 0, 0, len(values), 0, 0, 0, 0]
        expected = (
            list(binned.value_counts())
            if len(set(values)) > 1
            else constant_feature_counts
        )
        assert list(right_pdf[right_pdf.feature == name].members) == expected


@pytest.mark.parametrize(
    ("values", "edges"),
    [
        ([1, 2, 3, 4], (2, 3)),
        ([0, 3], (1, 2)),
        ([0, 0, 0, 0, 0, 1, 2, 3], None),
        ([], None),
    ],
)
def test_tercile_edges(spark, values, edges):
    assert (
        tercile_edges(create_local_df(spark, [(x,) for x in values], "x bigint"), "x")
        == edges
    )


def test_correlations_match_pandas_and_are_null_for_constants(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"a": rng.poisson(5, 200), "same": 70, "b": rng.integers(0, 2, 200)}
    )
    pdf["huge"] = pdf.a * 10**9 + rng.poisson(10**6, 200)
    df = create_local_df(
        spark, pdf.values.tolist(), "a long, same long, b long, huge long"
    )
    correlations_pdf = correlate(df, list(pdf)).toPandas()
    matrix = correlations_pdf.pivot(
        index="feature_a", columns="feature_b", values="correlation"
    )
    np.testing.assert_allclose(matrix.loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-12)


def assert_rank_error_within_one_percent(values, percentile, estimate):
    assert estimate in values
    assert (values < estimate).sum() <= (percentile + 1) / 100 * len(values) + 1
    assert (values <= estimate).sum() >= (percentile - 1) / 100 * len(values) - 1


def test_sketches_stay_small_and_accurate_after_compaction(spark):
    row_count = 100_000
    df = spark.range(row_count).selectExpr(
        *(f"id * id AS {name}" for name in NUMERIC_INPUTS)
    )
    sketches_df = build_quantile_sketches(df).where("feature = 'age'")
    assert len(sketches_df.first().sketch) < 30_000
    for percentile, value in collect_sorted_tuples(
        quantiles_from_sketches(sketches_df), "percent_point", "quantile_value"
    ):
        assert_rank_error_within_one_percent(
            np.arange(row_count) ** 2, percentile, value
        )


def test_saved_sketches_match_train_split(spark, built_table):
    training_df = read_training_table(spark, f"{built_table}/training_table")
    train_pdf = training_df.where("split = 'train'").toPandas()
    quantile_rows = baseline_quantile_sketch(spark, built_table).collect()
    assert len(quantile_rows) == len(NUMERIC_INPUTS) * len(PERCENTILES)
    for row in quantile_rows:
        values = train_pdf[row.feature].to_numpy()
        assert row.item_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert_rank_error_within_one_percent(
            values, row.percent_point, row.quantile_value
        )


def test_distinct_estimates_are_close_to_exact_counts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    join_keys = ["table_name", "column_name", "non_null_rows"]
    joined_rows = (
        cardinalities(spark, data_dir)
        .join(cardinality_estimates(spark, data_dir), join_keys)
        .collect()
    )
    assert len(joined_rows) == 6
    for row in joined_rows:
        assert row.distinct_estimate == pytest.approx(
            row.distinct_count, rel=0.05, abs=2
        )


def test_distinct_estimate_counts_empty_strings_but_not_nulls(spark):
    df = create_local_df(
        spark, [("", None), ("", None), (" ", None)], "a string, b string"
    )
    estimates_df = estimate_distinct({"t": df}, {"t": ["a", "b"]})
    assert collect_sorted_tuples(estimates_df) == [("t", "a", 3, 2), ("t", "b", 0, 0)]
