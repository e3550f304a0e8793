"""Tests for curriculum source targets, resampling and training order."""

import random

import numpy as np
import pytest

from caretier.llm.curriculum import (
    apply_curriculum,
    allocate_capped_shares,
    plan_curriculum,
    with_reading_index,
)
from caretier.llm.jobs import rotating_schedules
from caretier.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import collect_sorted_tuples


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, text string")
    )


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    weights = np.array([5, 2, 1, 0])
    assert allocate_capped_shares(80, weights, np.array([8, 30, 99, 9])).tolist() == [
        8,
        30,
        42,
        0,
    ]
    assert allocate_capped_shares(999, weights, np.array([8, 30, 0, 9])).tolist() == [
        8,
        30,
        0,
        0,
    ]


def test_plan_approximates_source_targets_and_is_deterministic(spark, many_partitions):
    rng = random.Random(1)
    sources = ["Z"] * 4 + ["a"] * 900 + ["\uffff"] * 100 + ["𝒜"] * 300 + [None] * 150
    rows = [
        (n, source, "w " * rng.randrange(1, 90)) for n, source in enumerate(sources)
    ]
    rows += [
        (-1 - n, "a", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 20_000])
    ]
    docs = make_corpus_df(spark, [*rows, rows[0], (None, "b", "no id")])
    plan = plan_curriculum(docs, rotating_schedules, documents_per_block=10)
    rerun_plan = plan_curriculum(
        docs.repartition(5), rotating_schedules, documents_per_block=10
    )
    assert collect_sorted_tuples(plan) == collect_sorted_tuples(rerun_plan)

    plan_pdf = plan.fillna({"source": "null"}).toPandas()
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == {
        n: len(split_words(text)) for n, _, text in rows
    }
    assert len(plan_pdf) == len(rows) and (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    totals = plan_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    capped_targets = 3 * totals["size"][["Z", "𝒜"]]
    unit_share = (plan_pdf["size"].sum() - capped_targets.sum()) / 5
    expected = {
        **capped_targets,
        "a": 2 * unit_share,
        "\uffff": unit_share,
        "null": 2 * unit_share,
    }
    assert totals.target.to_dict() == pytest.approx(expected)
    assert (totals.taken - totals.target).abs().max() <= 10


def test_positions_follow_inverse_cdf_of_schedules(spark):
    docs = make_corpus_df(
        spark, [(n, "rising" if n % 2 else "falling", "a b") for n in range(200)]
    )
    plan = plan_curriculum(docs, {"rising": (0, 1, 2), "falling": (2, 1, 0)}, budget=2)
    positions_df = plan.selectExpr("source", "explode(positions)")
    # At training progress t, a fraction t * t of the rising source's words has been consumed.
    progress = np.sqrt((np.arange(200) + 0.5) / 200)
    expected = 800 * np.concatenate([1 - progress[::-1], progress])
    np.testing.assert_allclose(
        [position for _, position in collect_sorted_tuples(positions_df)], expected
    )


def test_rows_are_upsampled_and_sorted_across_partitions(
    spark, tmp_path, many_partitions
):
    sources = ["late"] * 20 + ["early"] * 60 + ["unscheduled"] * 40
    rows = [(n, source, "one two") for n, source in enumerate(sources)]
    docs = make_corpus_df(spark, [*rows, rows[0], (999, "late", None)])
    mixed_df = apply_curriculum(
        docs, plan_curriculum(docs, {"early": (1, 0, 0), "late": (0, 0, 1)})
    )
    ordered_rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and mixed_df.rdd.getNumPartitions() > 1
    assert sorted(row.doc_id for row in ordered_rows[:60]) == list(range(20, 80))
    assert sorted(row.doc_id for row in ordered_rows[60:]) == sorted(
        3 * list(range(20))
    )

    mixed_df.write.parquet(f"{tmp_path}/mix")
    indexed_df = with_reading_index(spark.read.parquet(f"{tmp_path}/mix"))
    assert collect_sorted_tuples(indexed_df, "reading", "doc_id") == list(
        enumerate(row.doc_id for row in ordered_rows)
    )
    in_memory_df = with_reading_index(docs)
    assert collect_sorted_tuples(in_memory_df, "reading") == [
        (index,) for index in range(docs.count())
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    plan = plan_curriculum(make_corpus_df(spark, rows), rotating_schedules)
    assert collect_sorted_tuples(plan, "doc_id", "target", "taken") == [
        (row[0], 0, 0) for row in rows
    ]
    assert apply_curriculum(make_corpus_df(spark, rows), plan).isEmpty()


def test_rejects_invalid_settings(spark):
    docs = make_corpus_df(spark, [(1, "a", "w"), (2, "b", "w")])
    with pytest.raises(ValueError, match="max_sources=1"):
        plan_curriculum(docs, rotating_schedules, max_sources=1)
    with pytest.raises(ValueError, match="same number"):
        plan_curriculum(docs, {"a": (1, 1), "b": (1, 1, 1)})
    with pytest.raises(ValueError, match="not negative"):
        plan_curriculum(docs, {"a": (1, -1)})
