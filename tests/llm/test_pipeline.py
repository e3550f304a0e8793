"""Tests for each stage of the corpus pipeline."""

import hashlib
import random

import pytest

import corpus_pipeline
from caretier.errors import ChecksFailed
from caretier.operators.frames import create_local_df
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import collect_sorted_tuples

COLUMNS = "text string, doc_id long, lang string, source string, n_chars long"


def run_pipeline_on_rows(spark, data_dir, rows):
    docs_df = with_conflicting_columns(create_local_df(spark, rows, COLUMNS))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return [
        [doc_id for (doc_id,) in collect_sorted_tuples(stage_df, "doc_id")]
        for stage_df in stage_dfs
    ], tokens_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: " ".join(generate_words(rng, 100)) for doc_id in range(14)}
    texts |= {
        20: None,
        21: "",
        22: "1 2",
        30: texts[0].replace(" ", "\n"),
        40: f"{texts[1]} more",
    }
    rows = [
        (text, doc_id, "aa" if doc_id % 5 else None, "a" if doc_id < 5 else None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[2], (texts[3], None, "aa", "a", 1)]

    (identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids), tokens_df = (
        run_pipeline_on_rows(spark, tmp_path, rows)
    )
    clean_ids = list(range(14))
    assert identified_ids == [*sorted([*clean_ids, 2]), 30, 40, None]
    assert (exact_dedup_ids, near_dedup_ids) == ([*clean_ids, 40], clean_ids)
    assert (
        mixed_ids[:10] == sorted(clean_ids[:5] * 2)
        and len(set(mixed_ids[10:])) == len(mixed_ids[10:]) == 4
    )
    digests = [
        (doc_id, hashlib.sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in mixed_ids
    ]
    assert collect_sorted_tuples(tokens_df, "doc_id", "decoded_sha256") == digests
    assert collect_sorted_tuples(tokens_df, "reading") == [
        (position,) for position in range(len(mixed_ids))
    ]


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    input_path = f"{tmp_path}/documents.parquet"
    output_dir = tmp_path / "out"
    min_id_per_call = []

    def drop_min_doc_id(spark, docs_df, sf_dir):
        min_id_per_call.append(min(collect_sorted_tuples(docs_df))[0])
        if len(min_id_per_call) == 2:
            (output_dir / "second").mkdir()
            # Simulate a partial file left by an interrupted write.
            (output_dir / "second/part-0.parquet").write_bytes(b"half a file")
            raise InterruptedError
        return docs_df.filter(docs_df.doc_id > min_id_per_call[-1])

    def run_pipeline():
        return collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
        )

    stages = [("first", drop_min_doc_id), ("second", drop_min_doc_id)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    spark.range(4).toDF("doc_id").write.parquet(input_path)
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [(2,), (3,)]
    assert (
        min_id_per_call == [0, 1, 1] and (output_dir / "second/part-0.parquet").exists()
    )

    spark.range(4, 5).toDF("doc_id").write.parquet(input_path, mode="append")
    with pytest.raises(ChecksFailed, match="other documents"):
        run_pipeline()


def test_empty_input_produces_empty_output(spark, tmp_path):
    ids_by_stage, tokens_df = run_pipeline_on_rows(spark, tmp_path, [])
    assert ids_by_stage == [[]] * 4 and tokens_df.isEmpty()
