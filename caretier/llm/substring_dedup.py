"""Substring deduplication: remove passages that also occur in an earlier document.

``suffix_trees`` finds candidate duplicates. This module verifies each candidate against its source
word by word, so hash collisions never affect the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import (
    to_numpy_columns,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    find_runs,
)
from caretier.llm.common.frames import (
    join_totals_skew_safe,
    select_document_texts,
    prefilter_texts_by_id,
    checkpoint_and_clean_shuffles,
    salt_groups,
)
from caretier.llm.common.tasks import (
    map_partitions,
    map_texts,
    slice_by_size,
    slice_text_batches,
)
from caretier.llm.common.words import WordIndex
from caretier.llm.suffix_trees import DUPLICATE_SPAN_SCHEMA, find_candidate_spans

# Heavily duplicated sources are salted so each replica of the text serves about this many words.
_WORDS_PER_REQUEST = 20_000


def find_duplicate_spans(
    docs: DataFrame, window: int = 13, suffixes_per_group: int = 1_000_000
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Each row has ``doc_id``, ``start`` (a zero-based word offset) and ``n_words``, plus the
    ``source_id`` and ``source_start`` where all its windows first occur. Spans with different
    sources may overlap. Words are split on spaces, tabs and ASCII line breaks and compared without
    normalization. Exact duplicate rows count as one document, and a null text has no words. Rows
    with a null id and any other columns are ignored.
    """
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    candidates = checkpoint_and_clean_shuffles(
        find_candidate_spans(texts, window, suffixes_per_group)
    )
    span_columns = candidates.columns

    weight = F.col("n_words") / _WORDS_PER_REQUEST
    requests = salt_groups(
        candidates, ["source_id"], F.struct("doc_id", "start"), weight
    )
    # Repartition explicitly, or all salted parts of a source would stay in the same task.
    requests = requests.repartition("source_id", "part")
    requests = requests.groupBy("source_id", "part").agg(_collect_spans(*span_columns))
    sources = prefilter_texts_by_id(
        texts, candidates.select(F.col("source_id").alias("doc_id"))
    )
    passages = requests.join(sources.toDF("source_id", "text"), "source_id").select(
        "text", "spans"
    )
    passages = map_partitions(
        passages, quote_sources, f"{DUPLICATE_SPAN_SCHEMA}, passage binary"
    )

    spans_by_doc = passages.groupBy("doc_id").agg(
        _collect_spans(*span_columns, "passage")
    )
    checked = prefilter_texts_by_id(texts, candidates).join(spans_by_doc, "doc_id")
    verify_spans = partial(check_quotes, window)
    checked = checkpoint_and_clean_shuffles(
        map_partitions(checked, verify_spans, f"{DUPLICATE_SPAN_SCHEMA}, stray binary")
    )

    # A window that differs from its source is a hash collision. All its true duplicates collided
    # too, so grouping the collisions by text finds the actual first occurrence.
    collisions = checked.filter(F.col("stray").isNotNull()).drop(
        "source_id", "source_start"
    )
    position = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    collisions = join_totals_skew_safe(
        collisions,
        collisions.groupBy("stray").agg(F.min(position).alias("first")),
        "stray",
    )
    duplicates = checked.filter(F.col("stray").isNull()).select(*span_columns)
    duplicates = duplicates.unionByName(
        collisions.select("doc_id", "start", "n_words", "first.*")
    )
    return duplicates.filter(F.col("source_id") < F.col("doc_id")).distinct()


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, suffixes_per_group: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    Words covered by ``find_duplicate_spans`` on the original input are removed, and the rest are
    joined with single spaces. Passages that repeat only within one document are kept. Null and
    empty texts become empty, duplicate rows get identical results, and rows with a null id are
    dropped.
    """
    spans = find_duplicate_spans(docs, window, suffixes_per_group)
    spans = spans.groupBy("doc_id").agg(_collect_spans("start", "n_words"))
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    schema = "doc_id long, n_words long, n_removed long, text binary"
    deduplicated = map_texts(texts.join(spans, "doc_id", "left"), _remove_spans, schema)
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def quote_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``spans`` into rows, adding the ``passage`` each covers in the source ``text``.

    A short source may be referenced hundreds of times, so batches are sliced by output size.
    """
    for batch in slice_text_batches(batches):
        words, spans, word_starts = _locate_spans(batch, "source_start")
        lengths = spans["n_words"].to_numpy()
        byte_offsets = lengths_to_offsets(words.lengths + 1)
        for rows in slice_by_size(
            byte_offsets[word_starts + lengths] - byte_offsets[word_starts]
        ):
            passages = words.join(
                concat_ranges(word_starts[rows], lengths[rows]), lengths[rows]
            )
            yield spans[rows].append_column("passage", passages)


def check_quotes(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each ``text`` against the source passages in its ``spans``.

    Overlapping passages can total ``window`` times the text size, so they count toward slice size.
    """
    for batch in batches:
        passages = pc.struct_field(pc.list_flatten(batch["spans"]), "passage")
        parent_rows = parent_row_indices(
            pc.list_value_length(batch["spans"]).to_numpy()
        )
        passage_bytes = np.bincount(
            parent_rows, pc.binary_length(passages).to_numpy(), len(batch)
        )
        for rows in slice_by_size(
            passage_bytes + pc.binary_length(batch["text"]).to_numpy()
        ):
            yield _verify_candidate_spans(window, batch[rows])


def _collect_spans(*fields: str) -> Column:
    return F.collect_list(F.struct(*fields)).alias("spans")


def _locate_spans(
    batch: pa.RecordBatch, start_col: str
) -> tuple[WordIndex, pa.RecordBatch, np.ndarray]:
    """Return the batch's word index, flattened spans, and each span's word offset in the batch."""
    words = WordIndex(batch["text"])
    spans = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["spans"]))
    rows = parent_row_indices(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    starts, lengths = to_numpy_columns(spans, start_col, "n_words")
    # A span can be out of bounds only if different texts share the same id.
    in_bounds = starts + lengths <= words.counts[rows]
    return words, spans.filter(in_bounds), (words.first[rows] + starts)[in_bounds]


def _verify_candidate_spans(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return spans matching their source, and each mismatched window with its text in ``stray``."""
    words, spans, word_starts = _locate_spans(batch, "start")
    lengths, starts, source_starts = to_numpy_columns(
        spans, "n_words", "start", "source_start"
    )
    doc_words = words.spellings.take(concat_ranges(word_starts, lengths))
    source_words = WordIndex(spans["passage"]).spellings
    cumulative_mismatches = lengths_to_offsets(
        pc.not_equal(doc_words, source_words).to_numpy(zero_copy_only=False)
    )
    span_indices = parent_row_indices(lengths - window + 1)
    offsets = concat_ranges(0, lengths - window + 1)
    positions = lengths_to_offsets(lengths)[span_indices] + offsets
    has_mismatch = (
        cumulative_mismatches[positions + window] > cumulative_mismatches[positions]
    )
    run_starts, run_lengths = find_runs(
        span_indices, np.where(has_mismatch, positions, -1)
    )
    span_indices = span_indices[run_starts]
    offsets = offsets[run_starts]
    has_mismatch = has_mismatch[run_starts]
    mismatch_texts = words.join(
        concat_ranges(word_starts[span_indices] + offsets, has_mismatch * window),
        has_mismatch * window,
    )
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"].take(span_indices),
            "start": starts[span_indices] + offsets,
            "n_words": run_lengths + window - 1,
            "source_id": spans["source_id"].take(span_indices),
            "source_start": source_starts[span_indices] + offsets,
            "stray": pc.if_else(has_mismatch, mismatch_texts, None),
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, spans, word_starts = _locate_spans(batch, "start")
    keep_mask = np.ones(words.counts.sum(), bool)
    keep_mask[concat_ranges(word_starts, spans["n_words"].to_numpy())] = False
    kept_indices = np.flatnonzero(keep_mask)
    kept_counts = np.diff(
        np.searchsorted(kept_indices, lengths_to_offsets(words.counts))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - kept_counts,
            "text": words.join(kept_indices, kept_counts),
        }
    )
