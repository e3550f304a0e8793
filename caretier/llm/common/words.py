"""Vectorized word splitting and hashing on the Arrow buffers of a batch of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretier.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    hash64,
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09 to 0x0D)."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all text bytes as a flat array, and each text's offset. Nulls count as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the slices of ``content`` between consecutive offsets as a zero-copy binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    return WordIndex(texts).counts


class WordIndex:
    """Index of the words (maximal runs of word bytes), numbered consecutively across all texts.

    ``first`` holds the index of each text's first word, and ``counts`` holds its word count.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        self._content, offsets = flatten_text_bytes(texts)
        self._inside = is_word_byte(self._content)
        self._continues = np.zeros(len(self._content) + 1, bool)
        np.logical_and(self._inside[1:], self._inside[:-1], out=self._continues[1:-1])
        self._continues[offsets] = False
        self._starts = np.flatnonzero(self._inside > self._continues[:-1])
        bounds = np.searchsorted(self._starts, offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.flatnonzero(self._inside > self._continues[1:]) + 1 - self._starts

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each word."""
        return to_binary_array(
            self._content[self._inside], lengths_to_offsets(self.lengths)
        )

    def join(self, word_indices: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Join the selected words with spaces, using ``lengths`` as the word count of each row."""
        return pc.binary_join(
            to_list_array(self.spellings.take(word_indices), lengths), b" "
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = (self.counts - size + 1).clip(min=0)
        return parent_row_indices(counts), concat_ranges(self.first, counts)

    def stems(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as an integer."""
        return self._read(self._starts, self.lengths.clip(max=size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = hash64(self.stems(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        tails = self._read(
            self._starts[indices] + offsets,
            (self.lengths[indices] - offsets).clip(max=8),
        )
        np.add.at(
            hashes, indices, hash64(tails + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hash64(hashes)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate((self._content, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self._content), "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LEADING_BYTE_MASKS[sizes]
