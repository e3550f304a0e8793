"""Jobs that run the corpus operators on a data directory with production settings.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.llm.common.units import resolve_vocabulary_path
from caretier.llm.curriculum import Schedules, Source, plan_curriculum
from caretier.llm.embedding_dedup import find_near_duplicate_vectors
from caretier.llm.exact_dedup import find_exact_duplicates
from caretier.llm.jaccard_join import cluster_similar_documents
from caretier.llm.language_id import train_language_model
from caretier.llm.piece_coding import encode_pieces
from caretier.llm.substring_dedup import remove_duplicate_spans
from caretier.llm.token_files import read_token_files, write_token_files
from caretier.llm.toxicity import score_toxicity, train_classifier_chain
from caretier.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from caretier.runtime import output_folder
from caretier.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Weights at the start, middle and end of training. Their time averages are 5, 2 and 1.
WEIGHT_SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))


def rotating_schedules(sources: list[Source]) -> Schedules:
    """Assign ``WEIGHT_SCHEDULES`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(WEIGHT_SCHEDULES)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = train_language_model(docs.filter(~held_out)).predict(spark, "text")
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored_docs.select("doc_id", "held_out", "verdict.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that appear in an earlier document, and hash the remaining text."""
    deduped = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the ids and decoded text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical except for whitespace, and keep the first per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for junk, then for toxicity using the junk score as a feature."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    scores = score_toxicity(
        docs, train_classifier_chain(docs, labels, ["junk", "toxic"])
    )
    return scores.select("doc_id", "toxic_score", "toxic", "junk_score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-length curriculum with at most three epochs per source."""
    plan = plan_curriculum(read_table(spark, data_dir, "documents"), rotating_schedules)
    bounds = {
        "first_position": F.array_min("positions"),
        "last_position": F.array_max("positions"),
    }
    return plan.withColumns(bounds).drop("positions")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingles have a Jaccard similarity of at least 75%."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page's URL, allowing URLs that match no rule."""
    results = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return results.select("page_id", "host", "path", "rule", "verdict")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.93, and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``tokens``, then read them back and checksum each document's ids."""
    docs = read_table(spark, data_dir, "documents")
    tokens_dir = f"{output_folder(spark, out_dir)}/tokens"
    write_token_files(
        docs,
        tokens_dir,
        resolve_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
    )
    tokens = read_token_files(spark, tokens_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
