"""Cached tokenization that encodes each distinct word once.

Tokens never span certain boundaries in a text, such as the end of a word. The units between those
boundaries repeat often, so each worker caches their token ids across batches.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretier.llm.common.words import to_binary_array, flatten_text_bytes


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4"), 4 * offsets.astype(np.int64))


def unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_ids`` into ids and offsets."""
    content, offsets = flatten_text_bytes(packed)
    return content.view("<u4"), offsets // 4


class CachingUnitEncoder:
    """Encode texts unit by unit, caching the ids of up to ``capacity`` recently used units.

    ``find_boundaries`` returns a mask of the bytes at which a unit may start. ``encode`` returns
    the list of token ids for each unit.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], pa.ListArray],
        capacity: int = 1_500_000,
    ):
        self._cuts = find_boundaries
        self._encode = encode
        self._capacity = capacity
        self._units = pa.array([], pa.binary())
        self._ids = encode([])
        self._idle_batches = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        content, offsets = flatten_text_bytes(texts)
        is_boundary = np.append(self._cuts(content), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        units = pc.dictionary_encode(to_binary_array(content, bounds))
        ids = self._look_up(units.dictionary).take(units.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _look_up(self, units: pa.BinaryArray) -> pa.ListArray:
        batch_indices = (
            pc.index_in(self._units, value_set=units).fill_null(-1).to_numpy()
        )
        slots = np.full(len(units), -1)
        slots[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        cache_misses = units.filter(slots < 0)
        slots[slots < 0] = len(self._units) + np.arange(len(cache_misses))
        self._units = pa.concat_arrays([self._units, cache_misses])
        uncached_strings = (
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached_strings)])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(cache_misses)))
        self._idle_batches[slots] = 0
        token_ids = self._ids.take(slots)
        if len(self._units) > self._capacity:
            recent_slots = np.sort(
                np.argsort(self._idle_batches)[: self._capacity * 3 // 4]
            )
            self._units, self._ids = self._units.take(recent_slots), self._ids.take(
                recent_slots
            )
            self._idle_batches = self._idle_batches[recent_slots]
        return token_ids
