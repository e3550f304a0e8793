"""Tests for distributed ranking, against brute-force results and across many partitions."""

import hashlib
import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from caretier.operators.cohort import with_split
from caretier.operators.frames import create_local_df
from caretier.operators.ranking import (
    assign_splits_by_hash,
    compute_mean_ranks,
    rank_tercile,
    with_row_index,
)
from caretier.study import Study
from caretier.vocabulary import SPLITS
from tests.support import collect_sorted_tuples


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=30))
@example([0, 0, 0, 0, 0, 1, 2, 3])
def test_mean_ranks_match_pandas(spark, scores):
    df = create_local_df(spark, [(score,) for score in scores], "score bigint")
    expected = dict(zip(scores, pd.Series(scores).rank(pct=True)))
    assert dict(
        collect_sorted_tuples(compute_mean_ranks(df, "score"), "score", "rank_pct")
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("scores", "initials"),
    [
        ([1, 2, 3, 4, 5, 6], "LLMMHH"),
        ([0, 0, 0, 0, 0, 1, 2, 3], "MMMMMHHH"),
        ([0, 0, 0, 9, 9, 9], "LLLHHH"),
        ([7], "H"),
        ([], ""),
    ],
)
def test_tied_scores_share_a_tercile(spark, scores, initials):
    df = create_local_df(spark, [(score,) for score in scores], "score bigint")
    tiers = collect_sorted_tuples(df.withColumn("tier", rank_tercile(df, "score")))
    assert "".join(tier[0] for _, tier in tiers) == initials


def test_split_sizes_round_half_to_even(spark):
    classes = ["Low"] * 5 + ["Medium"] * 25 + ["High"] * 35
    labeled_df = create_local_df(
        spark, enumerate(classes), "person_id bigint, risk_class string"
    )
    default_df = with_split(labeled_df)
    reseeded_df = with_split(labeled_df, Study(split_seed=7))
    for split_df in (default_df, reseeded_df):
        sizes = Counter(collect_sorted_tuples(split_df, "risk_class", "split"))
        assert {tier: [sizes[tier, name] for name in SPLITS] for tier in classes} == {
            "Low": [2, 0, 0, 3],
            "Medium": [10, 2, 2, 11],
            "High": [14, 4, 4, 13],
        }
    assert collect_sorted_tuples(default_df) != collect_sorted_tuples(reseeded_df)


def test_rounded_split_size_is_capped_at_remaining_members(spark):
    members = [(member, "Low") for member in range(7)]
    labeled_df = create_local_df(spark, members, "person_id bigint, risk_class string")
    split_df = with_split(labeled_df, Study(split_percents=(50, 0, 50, 0)))
    assert Counter(collect_sorted_tuples(split_df, "split")) == {
        ("train",): 4,
        ("test",): 3,
    }


def test_split_assignment_is_exact_with_large_hash_buckets(spark):
    ids = range(-1000, 300_000)
    members = spark.range(ids.start, ids.stop, numPartitions=5).toDF("person_id")
    split_expr = assign_splits_by_hash(
        members, {"a": "n DIV 100", "none": "0", "b": "1"}, "rest", salt="s:"
    )
    assigned_df = members.withColumn("part", split_expr).where("part != 'rest'")

    sorted_ids = sorted(
        ids, key=lambda member: hashlib.md5(f"s:{member}".encode()).hexdigest()
    )
    assert collect_sorted_tuples(assigned_df) == sorted(
        zip(sorted_ids, ["a"] * 3010 + ["b"])
    )


def test_row_index_is_correct_and_partitions_are_balanced_under_skew(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), member, rng.choice([0.5, rng.random()]))
        for member in range(3000)
    ]
    scores = create_local_df(spark, rows, "run string, member bigint, score double")
    ranked_df = with_row_index(scores, [F.desc("score"), "member"], "place", ["run"])

    expected, next_index = [], Counter()
    for run, member, score in sorted(rows, key=lambda row: (-row[2], row[1])):
        expected.append((run, member, score, next_index[run]))
        next_index[run] += 1
    assert collect_sorted_tuples(ranked_df) == sorted(expected)
    assert max(ranked_df.rdd.glom().map(len).collect()) < len(rows) / 4


def test_ranks_are_stable_across_task_retries(spark, many_partitions):
    def fail_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise ConnectionError("this task was lost after handing on its rows")

    def inject_failure(df):
        return df.mapInArrow(fail_once, df.schema)

    ranked_df = with_row_index(
        inject_failure(spark.range(2000, numPartitions=3)), [F.desc("id")], "place"
    )
    assert collect_sorted_tuples(inject_failure(ranked_df)) == [
        (number, 1999 - number) for number in range(2000)
    ]
