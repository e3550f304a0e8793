"""Pipeline that converts raw documents to token ids in training order.

Every stage takes the session, the previous stage's output, and the data directory.
All but the last preserve their input columns. Each accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.llm.common.stages import reserve_output_folder, resolve_stage_folder
from caretier.llm.common.units import resolve_vocabulary_path
from caretier.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    with_reading_index,
)
from caretier.llm.exact_dedup import find_exact_duplicates
from caretier.llm.jaccard_join import cluster_similar_documents
from caretier.llm.jobs import PIECE_MODEL, rotating_schedules
from caretier.llm.language_id import filter_identified_languages, train_language_model
from caretier.llm.piece_coding import encode_pieces
from caretier.runtime import output_folder
from caretier.sources import files
from caretier.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labeled languages, and drop texts that match none of them or have no letters."""
    return filter_identified_languages(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first; null is treated as empty."""
    return _deduplicate_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and every text without words."""
    clusters = cluster_similar_documents(docs)
    return _deduplicate_by_id(
        docs, clusters.filter(F.col("component_id") == F.col("doc_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training."""
    return apply_curriculum(docs, plan_curriculum(docs, rotating_schedules))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training order index, token ids, and the SHA-256 of the decoded text.

    Null text is encoded as an empty string.
    """
    indexed_df = with_reading_index(docs)
    model_path = resolve_vocabulary_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        indexed_df, model_path, keys=["doc_id", "reading"], round_trip=True
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new directory and reading it back.

    If ``out_dir`` holds an earlier run over the same documents, completed stages are skipped.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = output_folder(spark, out_dir)
    if out_dir:
        reserve_output_folder(spark, folder, sf_dir, [name for name, _ in STAGES])
    for name, stage in STAGES:
        path = resolve_stage_folder(spark, folder, name)
        if not files.is_complete(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _deduplicate_by_id(docs: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` in ``retained_df``. Null ids are dropped."""
    deduplicated_df = docs.join(
        retained_df.select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return deduplicated_df.to(docs.schema)
