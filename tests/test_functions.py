"""Tests for column expressions, using hand-computed cases and Python reference implementations."""

import json
import random
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretier.functions.codes import age_band, code_prefix, decode
from caretier.functions.dates import exact_date_filter, parse_date, months_in_window
from caretier.functions.payloads import (
    format_significant,
    parse_request_vector,
    parse_response_probabilities,
    parse_trailing_probabilities,
)
from caretier.functions.sql import quoted, round_ratio
from caretier.functions.tiers import most_likely_tier
from caretier.operators.frames import create_local_df
from caretier.study import DateWindow, Study
from caretier.vocabulary import GENDERS
from tests.odd_rows import DATES

VALUE_COLUMN = "value"


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(
        spark, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def check_cases(spark, expression, cases, data_type="string"):
    results = zip(cases.items(), evaluate(spark, expression, cases, data_type))
    assert [
        (value, actual) for (value, expected), actual in results if actual != expected
    ] == []


def python_date(text):
    digits = (text or "").replace("-", "")
    try:
        return date.fromisoformat(digits) if re.fullmatch("[0-9]{8}", digits) else None
    except ValueError:
        return None


date_texts = st.one_of(
    st.sampled_from(DATES),
    st.from_regex(r"-?20(07|08|09)-?[01][0-9]-?[0-3][0-9]-?", fullmatch=True),
    st.text("0128- T", max_size=11),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(date_texts, min_size=60, max_size=60))
@example(DATES)
def test_date_parsing_and_filtering_match_python(spark, texts):
    dates = list(map(python_date, texts))
    assert evaluate(spark, parse_date(VALUE_COLUMN), texts) == dates

    df = create_local_df(spark, [(text,) for text in texts], f"{VALUE_COLUMN} string")
    filtered_df = df.filter(
        exact_date_filter(df, VALUE_COLUMN, DateWindow.years(2008, 2008))
    )
    in_2008 = [text for text, day in zip(texts, dates) if day and day.year == 2008]
    assert [text for (text,) in filtered_df.collect()] == in_2008


@pytest.mark.parametrize(
    "window",
    [
        DateWindow(date(2008, 2, 29), date(2008, 2, 29)),
        DateWindow(date(2008, 2, 15), date(2009, 3, 9)),
        DateWindow.years(1900, 2008),
    ],
    ids=str,
)
def test_date_filter_is_exact_for_any_window_length(spark, window):
    formats = ("{}-{:02}-{:02}", "{}{:02}{:02}", "-{}{:02}-{:02}-", "{}-{}-{}")
    date_parts = product(range(2007, 2011), range(14), range(33))
    texts = [*DATES, *(fmt.format(*parts) for parts in date_parts for fmt in formats)]
    df = create_local_df(spark, zip(texts), f"{VALUE_COLUMN} string")
    filtered_df = df.filter(exact_date_filter(df, VALUE_COLUMN, window))
    parsed = zip(texts, map(python_date, texts))
    expected = [
        text for text, day in parsed if day and window.first <= day <= window.last
    ]
    assert [text for (text,) in filtered_df.collect()] == expected


@pytest.mark.parametrize(
    ("start", "end", "months", "months_in_2008"),
    [
        (date(2008, 1, 1), date(2010, 12, 31), 36, 12),
        (date(2008, 1, 1), date(2008, 1, 16), 0, 0),
        (date(2008, 1, 1), date(2008, 1, 17), 1, 1),
        (date(2009, 1, 1), date(2009, 3, 1), 2, 0),
        (date(2008, 6, 1), date(2008, 1, 1), 0, 0),
        (None, date(2008, 6, 1), 0, 0),
        (date(2008, 6, 1), None, 0, 0),
    ],
)
def test_months_in_window(spark, start, end, months, months_in_2008):
    df = create_local_df(spark, [(start, end)], "a date, b date")
    result_df = df.select(
        months_in_window("a", "b"),
        months_in_window("a", "b", DateWindow.years(2008, 2008)),
    )
    assert tuple(result_df.first()) == (months, months_in_2008)


def test_code_prefix(spark):
    with_prefix = {
        "25000": 250,
        "250.00": 250,
        " 4280": 428,
        "\t\x0b491": 491,
        "0389": 38,
    }
    without_prefix = dict.fromkeys(
        ["V10", "E999", "25", "25.0", "-250", "２５０", "\xa0250", "", None]
    )
    check_cases(spark, code_prefix(VALUE_COLUMN), with_prefix | without_prefix)


def test_age_band_upper_bounds_are_inclusive(spark):
    bands = {
        -1: "<65",
        64: "<65",
        65: "65-74",
        74: "65-74",
        75: "75-84",
        84: "75-84",
        85: "85+",
    }
    check_cases(spark, age_band(VALUE_COLUMN), bands | {None: None}, "int")


def test_decode_with_and_without_fallback(spark):
    with_fallback = {8507: "Male", 0: "Unknown", None: "Unknown"}
    check_cases(
        spark, decode(VALUE_COLUMN, GENDERS, "Unknown"), with_fallback, "bigint"
    )
    check_cases(
        spark,
        decode(VALUE_COLUMN, GENDERS),
        {8532: "Female", 7: "7", None: None},
        "bigint",
    )


def test_tied_probabilities_resolve_to_lower_tier(spark):
    rows = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.2, 0.7), (None, None, None)]
    df = create_local_df(
        spark, rows, "proba_low double, proba_medium double, proba_high double"
    )
    actual = [tier for (tier,) in df.select(most_likely_tier()).collect()]
    assert actual == ["Low", "Medium", "High", None]


def test_round_ratio_rounds_half_to_even(spark):
    cases = {1: 0.0, 3: 0.0002, 2469: 0.1234, 2471: 0.1236}
    check_cases(spark, F.expr(round_ratio(f"{VALUE_COLUMN} / 60000 * 3")), cases, "int")


def test_quoted_string_round_trips_through_sql(spark):
    text = "it's a \\ \"test\"\n${x} \\' é"
    assert evaluate(spark, F.expr(quoted(text)), [""]) == [text]


def test_parse_trailing_probabilities(spark):
    cases = {
        '3,"[0.1, 0.2, 7E-1]"': [0.1, 0.2, 0.7],
        ".2\t.4 .4": [0.2, 0.4, 0.4],
        "-1-2-3": [1.0, 2.0, 3.0],
        "1.2.3.4": [1.2, 0.3, 0.4],
        "[0.9987, 0.00": [],
        "nan,nan,nan": [],
        None: None,
    }
    check_cases(spark, parse_trailing_probabilities(F.col(VALUE_COLUMN)), cases)


def test_parse_request_vector(spark):
    cases = {
        "1, 2.5 ,-3e2,,nan,1f": [1.0, 2.5, -300.0, None, None, None],
        '{"vector": [1, null, 2.5e-1, true]}': [1.0, None, 0.25, None],
        '{"vector": []}': [],
        '{"vector": [1, 2': None,
        '{"vector": [1]}}]': None,
        '{"vector": [1]}, {"vector": [2]}': None,
        "{'vector': [1]}": None,
        '{"values": [1]}': None,
        "": None,
    }
    check_cases(spark, parse_request_vector(F.col(VALUE_COLUMN)), cases)


def test_long_request_is_parsed_without_truncation(spark):
    line = ",".join(map(str, range(50_000)))
    assert evaluate(spark, parse_request_vector(F.col(VALUE_COLUMN)), [line]) == [
        list(range(50_000))
    ]


def test_parse_response_probabilities(spark):
    expected = [0.1, 0.2, 0.7]
    cases = {
        "0.1,0.2,0.7\n": expected,
        '{"predictions": [[0.1, 0.2, 0.7], "ignored"]}': expected,
        '{"predictions": [{"classes": [0, 1, 2], "score": [0.1, 0.2, 0.7]}]}': expected,
        '{"predictions": [{"z": [0.1, 0.2, 0.7], "a": [0, 1, 2]}]}': expected,
        '{"predictions": [{"a": [0, 1, 2], "score": null}]}': None,
        '{"predictions": ["[0.1, 0.2, 0.7]"]}': None,
        '{"predictions": [[0.3, 0.7]]}': None,
        '{"predictions": [[0.1, 0.2, 0.7]': None,
    }
    check_cases(spark, parse_response_probabilities(F.col(VALUE_COLUMN)), cases)


def generate_corrupted_bodies(body):
    """Return synthetic corruptions: truncations and single-character deletions and insertions."""
    offsets = range(1, len(body) + 1)
    return [
        *(body[:offset] for offset in offsets),
        *(body[:offset] + body[offset + 1 :] for offset in offsets),
        *(
            body[:offset] + char + body[offset:]
            for offset in offsets
            for char in '[]{},:"x-. '
        ),
    ]


def parse_json_list(body, field):
    try:
        value = json.loads(body).get(field)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def reference_probabilities(body):
    first = (parse_json_list(body, "predictions") or [None])[0]
    if isinstance(first, dict):
        first = first.get("score", next(iter(first.values()), None))
    is_triple = (
        isinstance(first, list)
        and [type(x) in (int, float) for x in first] == [True] * 3
    )
    return first if is_triple else None


def test_corrupted_request_parsing_matches_python(spark):
    bodies = generate_corrupted_bodies(
        '{"id": 7, "vector": [12, null, 0.5e1], "tags": {"a": [true]}}'
    )
    cases = {body: parse_json_list(body, "vector") for body in bodies}
    check_cases(spark, parse_request_vector(F.col(VALUE_COLUMN)), cases)


def test_corrupted_response_parsing_matches_python(spark):
    bodies = [
        *generate_corrupted_bodies('{"predictions": [[0.1, 0.2, 0.7], [1]]}'),
        *generate_corrupted_bodies(
            '{"predictions": [{"p": [1, 0, 0], "score": [0.1, 0.2, 0.7]}], "v": 1}'
        ),
    ]
    cases = {body: reference_probabilities(body) for body in bodies}
    check_cases(spark, parse_response_probabilities(F.col(VALUE_COLUMN)), cases)


def test_format_significant_matches_printf(spark):
    rng = random.Random(1)
    near_ties = [
        float(f"{rng.randrange(10**5, 10**6)}5e{rng.randint(-20, 20)}")
        for _ in range(10_000)
    ]
    exact_ties = [
        rng.randrange(-(10**7), 10**7) / 2 ** rng.randint(0, 12) for _ in range(10_000)
    ]
    edge_cases = [
        0.0,
        -0.0,
        999999.0,
        999999.5,
        1e6,
        1e-4,
        9.9999951e-5,
        1e-300,
        1e308,
        float("-inf"),
    ]
    values = [*near_ties, *exact_ties, *edge_cases]
    actual = evaluate(spark, format_significant(F.col(VALUE_COLUMN)), values, "double")
    assert [
        (value, text) for value, text in zip(values, actual) if text != f"{value:.6g}"
    ] == []


@pytest.mark.parametrize(
    "choices",
    [{"outcome": DateWindow.years(2008, 2009)}, {"split_percents": (50, 10, 10, 40)}],
)
def test_study_rejects_overlapping_windows_and_invalid_split_percents(choices):
    with pytest.raises(ValueError):
        Study(**choices)
