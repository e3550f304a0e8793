"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose static tree would compress it best. Escape probabilities use method C with exclusion; see
Moffat, "Implementing the PPM Data Compression Scheme" (1990).

Each tree node is a byte string, packed into an integer after a leading sentinel bit.
The root is 1, and a node's parent is the node shifted right by eight bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretier.llm.common.arrays import to_numpy_columns, lookup_sorted, concat_ranges
from caretier.llm.common.tasks import map_texts, make_text_udf
from caretier.llm.common.words import flatten_text_bytes
from caretier.runtime import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# Texts are processed in blocks of this size to bound memory use regardless of text length.
_BLOCK_BYTES = 1 << 22


class ContextTree:
    """Static PPM context statistics for one language."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(nodes)
        nodes = nodes[sort_indices]
        counts = counts[sort_indices]
        self._order = order
        self._nodes = np.append(1, nodes)
        # Every table ends in a zero, so a missing node (index -1) reads as zero.
        self._count = np.pad(counts, 1)
        sum_by_parent = partial(
            np.bincount,
            lookup_sorted(self._nodes, nodes >> 8),
            minlength=len(nodes) + 2,
        )
        self._children = sum_by_parent()
        self._total = sum_by_parent(counts)
        lengths = np.searchsorted(1 << 8 * np.arange(1, order + 2), nodes, side="right")
        self._excluded = sum_by_parent(
            self._count[lookup_sorted(self._nodes, _suffix(nodes, lengths - 1))]
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        escaped = np.full(len(ngrams), -1)
        for length in range(self._order + 1, 0, -1):
            ngram = np.where(
                ngrams[pending] >> 8 * length, _suffix(ngrams[pending], length), 0
            )
            context = lookup_sorted(self._nodes, ngram >> 8)
            counts = self._count[lookup_sorted(self._nodes, ngram)]
            # Exclusion: escaping from the longer context rules out the bytes it predicted.
            n_symbols = self._children[context] - self._children[escaped]
            total = self._total[context] - self._excluded[escaped] + n_symbols
            bits[pending] += np.log2(
                total.clip(min=1) / np.where(counts, counts, n_symbols).clip(min=1)
            )
            pending = pending[counts == 0]
            escaped = context[counts == 0]
        bits[pending] += np.log2(256 - self._children[escaped])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows, starts in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct_ngrams, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_index, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(distinct_ngrams)[ranks]
                bits[rows, lang_index] += np.add.reduceat(costs[indices], starts)
        return bits

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text.

        ``score`` is the posterior probability of ``lang_pred`` under a uniform prior; ties go to
        the first language by name. A text that is null or has no letters gets ``und``, score 0
        and a null ``bits_per_byte``, as does every text if the model has no languages.
        """
        model = spark.sparkContext.broadcast(self)
        return_type = "lang_pred string, score double, bits_per_byte double"
        predict_udf = make_text_udf(
            spark, lambda texts: model.value._judge(texts), return_type
        )
        return predict_udf(F.when(has_letter(text), F.coalesce(text, F.lit(""))))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        is_scorable = (sizes > 0) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        labels = pa.array([UNDETERMINED, *self.trees])
        predictions = {
            "lang_pred": labels.take(is_scorable * (1 + bits.argmin(axis=1))),
            "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(min_bits / sizes.clip(min=1), mask=~is_scorable),
        }
        return pa.record_batch(predictions).to_struct_array()


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in each ``text``, per ``lang``.

    Texts are read in full. Rows with a null in either column are skipped, and duplicate rows count
    each time. The trees are broadcast, so they are capped at ``max_nodes`` nodes in total: each
    language gets an equal budget, and its least frequent contexts are pruned first.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labeled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    ngram_counts = map_texts(
        labeled, partial(_count_ngrams, order), "lang string, gram long, n long"
    )
    ngram_counts = ngram_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sentinel_bits = (1 << 8 * length for length in range(1, order + 2))
    suffixes = [
        F.when(F.col("gram") >= bit, F.col("gram") % bit + bit) for bit in sentinel_bits
    ]
    nodes = ngram_counts.withColumn("node", F.explode(F.array(*suffixes))).dropna()
    nodes = materialize(nodes.groupBy("lang", "node").agg(F.sum("n").alias("n")))

    node_budget = max_nodes // max(1, nodes.select("lang").distinct().count())
    # Bucket counts on a log scale in 10% steps, so each language has at most a few hundred levels.
    nodes = nodes.withColumn("level", F.floor(F.log(1.1, "n")))
    level_window = Window.partitionBy("lang").orderBy(F.desc("level"))
    level_sizes = nodes.groupBy("lang", "level").count()
    level_sizes = level_sizes.withColumn("kept", F.sum("count").over(level_window))
    min_levels = (
        level_sizes.filter(F.col("kept") <= node_budget)
        .groupBy("lang")
        .agg(F.min("level").alias("floor"))
    )
    top_nodes = nodes.join(F.broadcast(min_levels), "lang").filter(
        F.col("level") >= F.col("floor")
    )
    return LanguageModel(
        {
            lang: ContextTree(*to_numpy_columns(rows, "node", "n"), order)
            for lang, rows in _group_by_language(
                top_nodes.select("lang", "node", "n").toArrow()
            )
        },
        order,
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of the model's languages, preserving all columns.

    A text is rejected if it is null or has no letters, if no language reaches ``min_score``, or if
    even the best tree exceeds ``max_bits_per_byte``, as happens for a script unseen in training.
    If the model has no languages, only the letter check is applied.
    """
    if not model.trees:
        return docs.filter(has_letter("text"))
    prediction = model.predict(docs.sparkSession, "text")
    # Bind the prediction to a lambda variable so the text is scored once for both conditions.
    return docs.filter(
        F.exists(
            F.array(prediction),
            lambda pred: (pred.score >= min_score)
            & (pred.bits_per_byte <= max_bits_per_byte),
        )
    )


def _suffix(nodes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return nodes & (sentinel_bit - 1) | sentinel_bit


def _iter_ngram_blocks(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's byte n-grams, and the row indices and start offsets of its texts."""
    content, offsets = flatten_text_bytes(texts)
    padded = np.pad(content, (order, 0))
    prefix_lengths = np.diff(offsets).clip(max=order)
    short_positions = concat_ranges(offsets[:-1], prefix_lengths)
    short_lengths = concat_ranges(1, prefix_lengths)
    for start in range(0, len(content), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(content))
        ngrams = np.ones(end - start, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + shift : end + shift]
        in_block = slice(*np.searchsorted(short_positions, [start, end]))
        ngrams[short_positions[in_block] - start] = _suffix(
            ngrams[short_positions[in_block] - start], short_lengths[in_block]
        )
        bounds = offsets.clip(start, end) - start
        rows = np.flatnonzero(np.diff(bounds))
        yield ngrams, rows, bounds[rows]


def _group_by_language(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[str, pa.Table]]:
    for lang in sorted(pc.unique(rows["lang"]).to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_ngrams(order: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    def count_block(lang: str, ngrams: np.ndarray) -> pa.RecordBatch:
        ngram, count = np.unique(ngrams, return_counts=True)
        return pa.record_batch(
            {"lang": pa.repeat(lang, len(ngram)), "gram": ngram, "n": count}
        )

    block_counts = [
        count_block(lang, ngrams)
        for lang, rows in _group_by_language(batch)
        for ngrams, _, _ in _iter_ngram_blocks(rows["text"], order)
    ]
    return pa.concat_batches(block_counts or [count_block("", np.empty(0, np.int64))])
