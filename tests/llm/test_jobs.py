"""Tests for the corpus jobs on sample data, against reference SQL, libraries and labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caretier import cli
from caretier.llm import definitions, jobs
from caretier.llm.common.units import resolve_vocabulary_path
from tests.support import assert_same_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(data):
    return pd.read_parquet(f"{data}/documents.parquet").set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (jobs.exact_copies, definitions.EXACT_DUPLICATES_SQL),
        (jobs.near_copies, definitions.NEAR_DUPLICATES_SQL),
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data}/{table}.parquet").create_view(table)
        assert_same_table(job(spark, data), connection.sql(sql).to_arrow_table())


def test_identifies_language_of_held_out_documents(spark, data, docs):
    predictions = (
        jobs.document_languages(spark, data)
        .toPandas()
        .join(docs, "doc_id", validate="1:1")
    )
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_piece_digests_match_sentencepiece(spark, data, docs):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(jobs.PIECE_MODEL)
    )
    encoded = tokenizer.encode(list(docs.text), add_bos=True, add_eos=True)
    assert collect_sorted_tuples(jobs.piece_round_trip(spark, data)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.uint32(ids)).hexdigest(),
            hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in zip(docs.index, encoded)
    ]


def test_token_checksums_match_reference_tokenizer(spark, data, docs):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.BYTE_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in docs.text.items():
        ids = np.uint32([*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_tuples(jobs.token_shards(spark, data)) == expected


def test_flags_held_out_toxic_documents(spark, data_root, tmp_path):
    labels = pd.read_parquet(data_root / "sf0.1/labels.parquet")
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    flags = dict(
        collect_sorted_tuples(
            jobs.toxicity_scores(spark, str(tmp_path)), "doc_id", "toxic"
        )
    )
    held_out = labels[labels.doc_id % 4 == 0]
    flag_rate = held_out.doc_id.map(flags).groupby(held_out.toxic).mean()
    assert flag_rate[0] < 0.01 and flag_rate[1] > 0.85


def test_source_mix_preserves_corpus_size(spark, data):
    plan = jobs.source_mix(spark, data).toPandas()
    totals = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert totals.target.sum() == pytest.approx(plan["size"].sum())
    assert list(totals.target[:4] / totals.target.iloc[2]) == pytest.approx(
        [5, 2, 1, 5]
    )
    np.testing.assert_allclose(totals.taken, totals.target, rtol=0.02)


def test_vector_neighbor_counts_match_brute_force(spark, data):
    embeddings = pd.read_parquet(f"{data}/embeddings.parquet").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    labels = embeddings.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbor_counts = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    assert collect_sorted_tuples(
        jobs.near_vectors(spark, data), "vec_id", "n_links"
    ) == [*zip(embeddings.vec_id, neighbor_counts)]


def test_job_runs_from_cli(spark, data, tmp_path):
    assert (
        cli.main(["url-verdicts", data, "--save", f"{tmp_path}/verdicts"], [jobs]) == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert collect_sorted_tuples(saved_df) == collect_sorted_tuples(
        jobs.url_verdicts(spark, data)
    )
