"""A word-level suffix tree over a corpus, partitioned into many small subtrees.

Prefixes are extended until the suffixes under each fit in memory, and adjacent prefixes are packed
into groups; see Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for
Very Long Strings" (2011). A task builds the subtrees of one group, down to the minimum duplicate
length. Internal nodes at that depth are duplicate windows, and merging consecutive windows in a
document gives its maximal repeats.

Each edge is labeled with a few bits of the hash of all words up to it, so a path fits in one
integer. Identical word sequences always have the same path, but different ones can collide. The
tree therefore has no false negatives, but its candidates must be verified against the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_numpy_columns,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_to_buckets,
)
from caretier.llm.common.frames import choose_num_groups
from caretier.llm.common.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShuffleRoute,
    group_size,
    unpack_blocks,
)
from caretier.llm.common.tasks import map_partitions, map_texts, slice_text_batches
from caretier.llm.common.words import WordIndex

DUPLICATE_SPAN_SCHEMA = (
    "doc_id long, start long, n_words long, source_id long, source_start long"
)

_PATH_BITS = 62
# Each counting pass extends the oversized prefixes to about 2^16 extensions in total.
_COUNTER_BITS = 16
# Encode paths for this many suffixes at a time, so each block fits in the CPU cache.
_CACHE_WORDS = 1 << 14


@dataclass(frozen=True)
class PathEncoding:
    """Encodes a path of ``depth`` words from the root as an integer with one label per word."""

    depth: int

    def __post_init__(self):
        if not 1 <= self.depth <= _PATH_BITS:
            raise ValueError(f"a window has 1 to {_PATH_BITS} words")

    @property
    def label_bits(self) -> int:
        """The number of bits per edge label."""
        return min(8, _PATH_BITS // self.depth)

    def leaves(self, batch: pa.RecordBatch, num_labels: int) -> tuple[np.ndarray, ...]:
        """Return the path prefix, document id and start of each suffix of ``depth`` or more words."""
        words = WordIndex(batch["text"])
        hashes = words.hashes()
        paths = np.zeros(max(0, len(hashes) - self.depth + 1), np.uint64)
        for start in range(0, len(paths), _CACHE_WORDS):
            block = paths[start : start + _CACHE_WORDS]
            prefix_hashes = np.zeros_like(block)
            for offset in range(start, start + num_labels):
                prefix_hashes += hashes[offset : offset + len(block)]
                prefix_hashes *= GOLDEN_GAMMA
                block <<= self.label_bits
                block |= prefix_hashes >> 64 - self.label_bits
        rows, window_starts = words.windows(self.depth)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        return (
            paths[window_starts].view(np.int64),
            doc_ids,
            window_starts - words.first[rows],
        )

    def shared_depths(self, paths: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in labels, of each path and its predecessor."""
        label_thresholds = 1 << self.label_bits * np.arange(self.depth)
        unshared_lengths = np.searchsorted(
            label_thresholds, paths[1:] ^ paths[:-1], side="right"
        )
        return np.append(0, self.depth - unshared_lengths)


@dataclass(frozen=True)
class SuffixPartitioning:
    """Maps prefix ranges, each identified by its lowest path, to groups.

    A full-depth node that is too large for one group is split into several ``parts``, each of which
    also receives the node's earliest leaf.
    """

    lowest_paths: np.ndarray
    groups: np.ndarray
    parts: np.ndarray
    earliest_leaves: np.ndarray

    @property
    def size(self) -> int:
        """The number of groups."""
        return int((self.groups + self.parts).max(initial=1))

    def deal(self, leaves: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Assign leaves to groups, returning group, path, document id and start, sorted by path."""
        order = np.argsort(leaves[0])
        paths, doc_ids, starts = (column[order] for column in leaves)
        range_indices = np.searchsorted(self.lowest_paths, paths, side="right") - 1
        groups = self.groups[range_indices]
        parts = self.parts[range_indices]
        split_rows = np.flatnonzero(parts > 1)
        groups[split_rows] += hash_to_buckets(
            doc_ids[split_rows] ^ starts[split_rows] << 32, parts[split_rows]
        )
        return groups, paths, doc_ids, starts


def partition_suffixes(
    texts: DataFrame, encoding: PathEncoding, per_group: int
) -> SuffixPartitioning:
    """Partition suffixes by variable-length prefix into groups of about ``per_group``.

    No group is expected to exceed twice that size. The plan has at most two rows per group.
    """
    oversized_prefixes = np.zeros(1, np.int64)
    length = 0
    lower_bounds, counts = [], []
    while len(oversized_prefixes) and length < encoding.depth:
        label_budget = (
            _COUNTER_BITS - (len(oversized_prefixes) - 1).bit_length()
        ) // encoding.label_bits
        step = min(max(1, label_budget), encoding.depth - length)
        length += step
        prefixes, sizes = _count_extensions(
            texts, encoding, oversized_prefixes, length, step
        )
        per_group = group_size(sizes.sum(), per_group)
        is_final = (sizes <= per_group) | (length == encoding.depth)
        lower_bounds.append(
            prefixes[is_final] << encoding.label_bits * (encoding.depth - length)
        )
        counts.append(sizes[is_final])
        oversized_prefixes = np.sort(prefixes[sizes > per_group])

    lower_bounds = np.concatenate(lower_bounds)
    counts = np.concatenate(counts)
    order = np.argsort(lower_bounds)
    lower_bounds, counts, total = lower_bounds[order], counts[order], int(counts.sum())
    target_size = max(
        1, math.ceil(total / choose_num_groups(texts.sparkSession, total, per_group))
    )
    groups = lengths_to_offsets(counts)[:-1] // target_size
    parts = np.where(counts > per_group, -(-counts // target_size), 1)
    run_starts, _ = find_runs(groups, parts)
    earliest_leaves = _find_earliest_leaves(texts, encoding, oversized_prefixes)
    return SuffixPartitioning(
        lower_bounds[run_starts], groups[run_starts], parts[run_starts], earliest_leaves
    )


def find_candidate_spans(texts: DataFrame, window: int, per_group: int) -> DataFrame:
    """Find maximal spans whose window paths all match those of a single earlier span.

    A window's source is the earliest leaf of its node, ordered by document id and then start. The
    result covers every window of a node that spans multiple documents, except the source itself.
    """
    encoding = PathEncoding(window)
    partitioning = partition_suffixes(texts, encoding, per_group)
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(partitioning)
    num_groups = partitioning.size
    route = ShuffleRoute.to(partitioning.size)

    def link_leaves(blocks: pa.Table) -> pa.Table:
        links = _link_deep_node_leaves(
            encoding, unpack_blocks(blocks, 3), broadcast_plan.value.earliest_leaves
        )
        links = links[:, np.argsort(links[0])]
        return pa.table(route.send(hash_to_buckets(links[0], num_groups), *links))

    def partition_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        return route.send(*broadcast_plan.value.deal(encoding.leaves(batch, window)))

    links = route.deliver(
        map_texts(texts, partition_leaves, PACKED_BLOCK_SCHEMA)
    ).applyInArrow(link_leaves, PACKED_BLOCK_SCHEMA)
    return route.deliver(links).applyInArrow(
        lambda blocks: _merge_consecutive_windows(blocks, window), DUPLICATE_SPAN_SCHEMA
    )


def _count_extensions(
    texts: DataFrame,
    encoding: PathEncoding,
    prefixes: np.ndarray,
    length: int,
    step: int,
) -> list[np.ndarray]:
    """Extend ``prefixes`` by ``step`` labels and count the suffixes under each extension."""
    extension_bits = step * encoding.label_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((len(prefixes), 1 << extension_bits), np.int64)
        for batch in slice_text_batches(batches):
            paths, _, _ = encoding.leaves(batch, length)
            slots = lookup_sorted(
                prefixes, paths >> extension_bits
            ) << extension_bits | paths & ((1 << extension_bits) - 1)
            np.add.at(counters.ravel(), slots[slots >= 0], 1)
        prefix_indices, extensions = np.nonzero(counters)
        extended_prefixes = prefixes[prefix_indices] << extension_bits | extensions
        yield pa.record_batch(
            {"prefix": extended_prefixes, "n": counters[prefix_indices, extensions]}
        )

    counts = map_partitions(texts, count_partition, "prefix long, n long")
    return to_numpy_columns(
        counts.groupBy("prefix").agg(F.sum("n").alias("n")).toArrow(), "prefix", "n"
    )


def _find_earliest_leaves(
    texts: DataFrame, encoding: PathEncoding, nodes: np.ndarray
) -> np.ndarray:
    """Return the earliest leaf (path, document id, start) under each of the sorted ``nodes``."""
    if not len(nodes):
        return np.empty((3, 0), np.int64)
    columns = ["path", "doc_id", "start"]

    def filter_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = encoding.leaves(batch, encoding.depth)
        return pa.record_batch(list(leaves), columns).filter(
            lookup_sorted(nodes, leaves[0]) >= 0
        )

    leaves = map_texts(texts, filter_leaves, "path long, doc_id long, start long")
    earliest_leaves = leaves.groupBy("path").agg(
        F.min(F.struct("doc_id", "start")).alias("leaf")
    )
    return np.array(
        to_numpy_columns(
            earliest_leaves.select("path", "leaf.*").toArrow().sort_by("path"), *columns
        )
    )


def _link_deep_node_leaves(
    encoding: PathEncoding, leaves: np.ndarray, split_node_leaves: np.ndarray
) -> np.ndarray:
    """Build subtrees from ``leaves`` and link each full-depth node's leaves to its earliest leaf.

    Subtrees are represented by their leaves sorted by path and the common prefix lengths of
    adjacent leaves: an internal node of depth d is a maximal run sharing at least d labels.
    ``split_node_leaves`` holds the earliest leaf of each node that is split across groups.
    """
    split_indices = lookup_sorted(split_node_leaves[0], leaves[0])
    leaves = np.hstack(
        [leaves, split_node_leaves[:, np.unique(split_indices[split_indices >= 0])]]
    )
    order = np.argsort(leaves[0])
    node_starts = np.flatnonzero(
        encoding.shared_depths(leaves[0, order]) < encoding.depth
    )
    node_sizes = np.diff(node_starts, append=len(order))
    node_starts, node_sizes = node_starts[node_sizes > 1], node_sizes[node_sizes > 1]
    paths, doc_ids, starts = leaves[:, order[concat_ranges(node_starts, node_sizes)]]

    def reduce_per_node(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values, lengths_to_offsets(node_sizes)[:-1]), node_sizes
        )

    source_ids = reduce_per_node(np.minimum, doc_ids)
    in_source = doc_ids == source_ids
    source_starts = reduce_per_node(
        np.minimum, np.where(in_source, starts, np.iinfo(np.int64).max)
    )
    is_shared = (reduce_per_node(np.maximum, doc_ids) > source_ids) | (
        lookup_sorted(split_node_leaves[0], paths) >= 0
    )
    should_link = is_shared & ~(in_source & (starts == source_starts))
    return np.stack([doc_ids, starts, source_ids, source_starts])[:, should_link]


def _merge_consecutive_windows(blocks: pa.Table, window: int) -> pa.Table:
    """Merge windows that are consecutive in both the document and its source."""
    links = unpack_blocks(blocks, 4)
    links = links[:, np.lexsort(links[1::-1])]
    doc_ids, starts, source_ids, source_starts = links[:, find_runs(*links)[0]]
    run_starts, run_lengths = find_runs(
        doc_ids, source_ids, starts - source_starts, starts - np.arange(len(starts))
    )
    return pa.table(
        {
            "doc_id": doc_ids[run_starts],
            "start": starts[run_starts],
            "n_words": run_lengths + window - 1,
            "source_id": source_ids[run_starts],
            "source_start": source_starts[run_starts],
        }
    )
