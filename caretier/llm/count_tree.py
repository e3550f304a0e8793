"""An R-tree of count vectors for the set similarity join within one tile.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
intersection size of two sets is at most the sum of their element-wise minima, and the upper corner
of a bounding box bounds that sum for all points inside it. See Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from caretier.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
)

_LEAF_POINTS = 8
_FAN_OUT = 4


class _Box(NamedTuple):
    points: np.ndarray
    upper: np.ndarray
    children: list["_Box"]


class CountTree:
    """Index of non-empty sets, built from their concatenated hashed ``tokens`` and ``sizes``."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, percent: int):
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._percent = percent
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(vocabulary), bool)
        # With about one token per bucket, the overlap bound for unrelated sets is half their size.
        num_buckets = 1 << int(sizes.mean()).bit_length()
        cells = parent_row_indices(sizes) * num_buckets + (tokens & (num_buckets - 1))
        counts = np.bincount(cells, minlength=len(sizes) * num_buckets).reshape(
            -1, num_buckets
        )
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        self._root = self._load(np.argsort(sizes, kind="stable"))

    def links(
        self, components: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of sets that meets the Jaccard threshold, with its intersection size.

        If ``components`` is given, sets in the same component count as already connected and each
        link merges two components. Only those links are searched for, so there are fewer links
        than sets.
        """
        components = None if components is None else components.copy()
        for point, candidates in self._search(self._root, self._root.points):
            candidates = candidates[candidates > point]
            if components is not None:
                candidates = candidates[components[candidates] != components[point]]
            if not len(candidates):
                continue
            candidates = self._prune(
                candidates, self._counts[point], self._sizes[[point]]
            )
            for neighbor, overlap in zip(*self._verify(point, candidates)):
                if components is not None:
                    if components[neighbor] == components[point]:
                        continue
                    components[components == components[neighbor]] = components[point]
                yield point, neighbor, overlap

    def _load(self, points: np.ndarray) -> _Box:
        """Bulk-load sorted points, sorting each child box by its highest-variance dimension."""
        children = []
        if len(points) > _LEAF_POINTS:
            for chunk in np.array_split(points, _FAN_OUT):
                split_dim = self._counts[chunk].var(axis=0).argmax()
                children.append(
                    self._load(
                        chunk[self._counts[chunk, split_dim].argsort(kind="stable")]
                    )
                )
        return _Box(points, self._counts[points].max(axis=0), children)

    def _search(
        self, box: _Box, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each point under ``box`` with the queries not pruned by any enclosing box."""
        if not box.children:
            yield from ((point, queries) for point in box.points)
        for child in box.children:
            candidates = self._prune(queries, child.upper, self._sizes[child.points])
            if len(candidates):
                yield from self._search(child, candidates)

    def _prune(
        self, queries: np.ndarray, upper: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the queries that could match sets of these ``sizes`` bounded by ``upper``."""
        max_overlap = np.minimum(self._counts[queries], upper).sum(
            axis=1, dtype=np.int64
        )
        return queries[
            self._reaches(max_overlap.clip(max=sizes.max()), queries, sizes.min())
        ]

    def _verify(
        self, point: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        point_tokens = self._tokens[self._starts[point] : self._starts[point + 1]]
        sizes = self._sizes[candidates]
        self._marked[point_tokens] = True
        hits = self._marked[
            self._tokens[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marked[point_tokens] = False
        overlaps = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        is_similar = self._reaches(overlaps, candidates, self._sizes[point])
        return candidates[is_similar], overlaps[is_similar]

    def _reaches(
        self, overlaps: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[candidates] + size - overlaps
        )
