"""Word shingle sets and prefix filtering for generating similarity join candidates.

When all sets use the same shingle order, two similar sets must share a shingle in their prefixes.
Shingles are ordered by ascending document frequency across the corpus, so boilerplate comes last.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_numpy_columns,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    find_runs,
    hash64,
    hash_to_buckets,
)
from caretier.llm.common.frames import choose_num_groups
from caretier.llm.common.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShuffleRoute,
    group_size,
    unpack_blocks,
)
from caretier.llm.common.tasks import map_partitions, map_texts
from caretier.llm.common.words import WordIndex
from caretier.runtime import materialize

# A batch reports only the shingles that occur in at least this many of its documents.
_MIN_BATCH_FREQUENCY = 4


class ShingleStats(NamedTuple):
    """Shingle statistics collected in a single pass over a corpus.

    ``sets`` has each document's ``doc_id``, ``n_shingles`` and a ``digest`` of its set.
    ``frequent`` has one row per frequent ``shingle`` per batch, with its count in ``documents``.
    """

    sets: DataFrame
    frequent: DataFrame


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as 63-bit hashes, and the count per text.

    A-Z are lowercased. A non-blank text with fewer than ``width`` words yields one shingle.
    """
    words = WordIndex(pc.ascii_lower(texts))
    # Zero-pad after each text so that short texts need no special handling.
    starts = words.first + (width - 1) * np.arange(len(texts))
    hashes = np.zeros(words.counts.sum() + (width - 1) * (len(texts) + 1), np.uint64)
    hashes[concat_ranges(starts, words.counts)] = words.hashes()
    windows = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + len(windows)]
    counts = np.where(words.counts, (words.counts - width + 1).clip(min=1), 0)
    shingles = (hash64(windows[concat_ranges(starts, counts)]) >> 1).view(np.int64)
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    run_starts, _ = find_runs(parent_row_indices(counts), shingles)
    return shingles[run_starts], np.diff(
        np.searchsorted(run_starts, lengths_to_offsets(counts))
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> ShingleStats:
    """Compute each document's set size and digest, and find candidate high-frequency shingles."""
    schema = (
        "sets array<struct<doc_id: long, n_shingles: long, digest: binary>>, "
        "frequent array<struct<shingle: long, documents: long>>"
    )
    batches = materialize(
        map_texts(texts, partial(_compute_batch_stats, width), schema)
    )
    return ShingleStats(
        batches.select(F.inline("sets")), batches.select(F.inline("frequent"))
    )


def select_prefix_shingles(
    texts: DataFrame,
    stats: ShingleStats,
    target_sets: DataFrame,
    width: int,
    percent: int,
    shingles_per_group: int,
) -> DataFrame:
    """Return each target set's prefix: shingles that may be the rarest shared with a similar set.

    Each row has the ``shingle``, the set's ``doc_id`` and ``n_shingles``, and ``reach``: the
    maximum size of a set that can be similar to it without sharing a rarer shingle.
    """
    spark = texts.sparkSession
    total = stats.sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_groups = choose_num_groups(spark, total, group_size(total, shingles_per_group))
    route = ShuffleRoute.to(n_groups)
    # Hot shingles, which would fill over a quarter of a group, are already counted and need not be
    # shuffled to a single group. There are at most four times as many of them as there are groups.
    hot_counts = stats.frequent.groupBy("shingle").agg(
        F.sum("documents").alias("documents")
    )
    hot_counts = hot_counts.filter(
        F.col("documents") > math.ceil(total / n_groups / 4)
    ).toArrow()
    hot_counts = to_numpy_columns(hot_counts.sort_by("shingle"), "shingle", "documents")
    hot_lookup = spark.sparkContext.broadcast(hot_counts)

    def route_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = compute_shingle_sets(batch["text"], width)
        order = np.argsort(shingles)
        shingles, doc_ids = (
            shingles[order],
            np.repeat(batch["doc_id"].to_numpy(), sizes)[order],
        )
        is_hot = lookup_sorted(hot_lookup.value[0], shingles) >= 0
        group_ids = (shingles >> 32) * n_groups >> 31
        group_ids[is_hot] = hash_to_buckets(doc_ids[is_hot], n_groups)
        return pa.concat_batches(
            [
                route.send(group_ids[mask], shingles[mask], doc_ids[mask])
                for mask in (~is_hot, is_hot)
            ]
        )

    def emit_shared_shingles(blocks: pa.Table) -> pa.Table:
        shingles, doc_ids = unpack_blocks(blocks, 2)
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = doc_ids[order]
        _, lengths = find_runs(shingles)
        doc_freqs = np.repeat(lengths, lengths)
        hot_indices = lookup_sorted(hot_lookup.value[0], shingles)
        doc_freqs[hot_indices >= 0] = hot_lookup.value[1][hot_indices[hot_indices >= 0]]
        shared = np.flatnonzero(doc_freqs > 1)
        return pa.table(
            route_by_doc_id(doc_ids[shared], doc_freqs[shared], shingles[shared])
        )

    def route_by_doc_id(doc_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(doc_ids)
        doc_ids, *fields = (column[order] for column in (doc_ids, *fields))
        return route.send(hash_to_buckets(doc_ids, n_groups), doc_ids, *fields)

    shared_shingles = route.deliver(
        map_texts(texts, route_shingles, PACKED_BLOCK_SCHEMA)
    ).applyInArrow(emit_shared_shingles, PACKED_BLOCK_SCHEMA)
    set_sizes = map_partitions(
        target_sets.select("doc_id", "n_shingles"),
        lambda batches: (
            route_by_doc_id(*to_numpy_columns(rows, "doc_id", "n_shingles"))
            for rows in batches
        ),
        PACKED_BLOCK_SCHEMA,
    )
    return (
        route.deliver(shared_shingles)
        .cogroup(route.deliver(set_sizes))
        .applyInArrow(
            lambda shingles, sets: _compute_prefixes(shingles, sets, percent),
            "shingle long, doc_id long, n_shingles long, reach long",
        )
    )


def _compute_batch_stats(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, sizes = compute_shingle_sets(batch["text"], width)
    digests = list(
        map(xxhash.xxh3_128_digest, np.split(shingles, lengths_to_offsets(sizes)[1:-1]))
    )
    distinct_shingles, doc_freqs = np.unique(shingles, return_counts=True)
    frequencies = pa.record_batch(
        {"shingle": distinct_shingles, "documents": doc_freqs}
    )
    sets = pa.record_batch(
        {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
    )
    tables = {
        "sets": sets,
        "frequent": frequencies.filter(doc_freqs >= _MIN_BATCH_FREQUENCY),
    }
    return pa.record_batch(
        {
            name: to_list_array(rows.to_struct_array(), [len(rows)])
            for name, rows in tables.items()
        }
    )


def _compute_prefixes(
    shared_shingles: pa.Table, target_sets: pa.Table, percent: int
) -> pa.Table:
    """Return the shared shingles in each target set's prefix, where unshared ones sort first."""
    sets = unpack_blocks(target_sets, 2)
    records = unpack_blocks(shared_shingles, 3)
    set_ids, sizes = sets[:, np.argsort(sets[0])]
    set_indices = lookup_sorted(set_ids, records[0])
    records = records[:, set_indices >= 0]
    set_indices = set_indices[set_indices >= 0]
    is_candidate = (
        100 * np.bincount(set_indices, minlength=len(sizes)) >= percent * sizes
    )
    records = records[:, is_candidate[set_indices]]
    records = records[:, np.lexsort(records[::-1])]
    doc_ids, _, shingles = records[:, find_runs(*records)[0]]
    _, counts = find_runs(doc_ids)
    remaining = np.repeat(counts, counts) - concat_ranges(0, counts)
    sizes = sizes[lookup_sorted(set_ids, doc_ids)]
    max_match_size = (100 + percent) * remaining // percent - sizes
    prefixes = {
        "shingle": shingles,
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "reach": max_match_size,
    }
    return pa.table(prefixes).filter(100 * remaining >= percent * sizes)
