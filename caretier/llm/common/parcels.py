"""Packed blocks for shuffling one record per corpus word at about ten bytes per record.

One Spark row per word would be several times larger than the text. A block is a single row holding
all of a batch's integer records for one group, with each field packed to its minimum byte width.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from caretier.llm.common.arrays import to_list_array, lengths_to_offsets, find_runs
from caretier.llm.common.tasks import SLICE_BYTES, coalesce_batches, map_partitions
from caretier.llm.common.words import to_binary_array, flatten_text_bytes

PACKED_BLOCK_SCHEMA = "group long, widths binary, bases array<long>, records binary"

# Limits the size of broadcast group metadata, which takes tens of bytes per group.
MAX_GROUPS = 1 << 20
# Partitioning a million-record batch into more groups than this leaves too few records per block.
MAX_DIRECT_GROUPS = 1 << 14


def group_size(records: int, target_size: int) -> int:
    """Return ``target_size`` records per group, raised if needed to stay within ``MAX_GROUPS``."""
    return max(target_size, math.ceil(records / MAX_GROUPS))


@dataclass(frozen=True)
class ShuffleRoute:
    """A direct shuffle, or a two-stage shuffle with ``span`` groups per intermediate group.

    The intermediate stage merges blocks from many batches to keep them full at any corpus size.
    """

    span: int

    @classmethod
    def to(cls, num_groups: int) -> Self:
        """Choose the route that shuffles the fewest bytes for ``num_groups`` groups."""
        return cls(1 if num_groups <= MAX_DIRECT_GROUPS else math.isqrt(num_groups) + 1)

    def send(self, group_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into blocks keyed by their destination or intermediate group."""
        if self.span == 1:
            return pack_blocks(group_ids, *columns)
        return pack_blocks(group_ids // self.span, *columns, group_ids)

    def deliver(self, blocks_df: DataFrame) -> GroupedData:
        """Group blocks by destination for unpacking, repacking them first on a two-stage route."""
        if self.span > 1:
            intermediate_df = blocks_df.hint("rebalance", "group").sortWithinPartitions(
                "group"
            )
            blocks_df = map_partitions(
                intermediate_df, _repack_blocks, PACKED_BLOCK_SCHEMA
            )
        return blocks_df.groupBy("group")


def pack_blocks(
    group_ids: np.ndarray, keys: np.ndarray, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one block per group. Keys are delta-encoded and pack best when sorted."""
    if (group_ids[1:] < group_ids[:-1]).any():
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
        )
        group_ids, keys, *fields = (
            column[order] for column in (group_ids, keys, *fields)
        )
    starts, lengths = find_runs(group_ids)
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = 0
    field_mins = [np.minimum.reduceat(field, starts) for field in fields]
    residuals = [
        deltas,
        *(field - np.repeat(mins, lengths) for field, mins in zip(fields, field_mins)),
    ]
    widths = [
        int(residual.view(np.uint64).max(initial=1)).bit_length() + 7 >> 3
        for residual in residuals
    ]
    records = np.hstack(
        [
            residual.view(np.uint8).reshape(-1, 8)[:, :width]
            for residual, width in zip(residuals, widths)
        ]
    )
    bases = np.column_stack([keys[starts], *field_mins])
    return pa.record_batch(
        {
            "group": group_ids[starts],
            "widths": pa.repeat(bytes(widths), len(starts)),
            "bases": to_list_array(bases.ravel(), np.full(len(starts), len(widths))),
            "records": to_binary_array(
                records.ravel(), lengths_to_offsets(lengths) * sum(widths)
            ),
        }
    )


def unpack_blocks(blocks: pa.Table, columns: int) -> np.ndarray:
    """Decode all keys and fields into an array of shape ``(columns, num_records)``."""
    layouts = pc.unique(blocks["widths"]).to_pylist()
    decoded = [
        _unpack_layout(blocks.filter(pc.equal(blocks["widths"], widths)), widths)
        for widths in layouts
    ]
    return np.hstack([np.empty((columns, 0), np.int64), *decoded])


def _repack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in coalesce_batches(
        batches, 2 * SLICE_BYTES, lambda batch: batch.nbytes
    ):
        records = unpack_blocks(blocks, len(blocks["bases"][0]))
        *columns, group_ids = records.take(np.argsort(records[0]), axis=1)
        yield pack_blocks(group_ids, *columns)


def _unpack_layout(blocks: pa.Table, widths: bytes) -> np.ndarray:
    buffer, offsets = flatten_text_bytes(blocks["records"].combine_chunks())
    records = buffer.reshape(-1, sum(widths))
    offsets = offsets // sum(widths)
    columns = np.zeros((len(widths), len(records)), np.int64)
    for column, packed in zip(columns, np.hsplit(records, np.cumsum(list(widths)))):
        column.view(np.uint8).reshape(-1, 8)[:, : packed.shape[1]] = packed
    np.cumsum(columns[0], out=columns[0])
    bases = (
        pc.list_flatten(blocks["bases"]).to_numpy().reshape(-1, len(widths)).T.copy()
    )
    bases[0] -= columns[0, offsets[:-1]]
    for column, base in zip(columns, bases):
        column += np.repeat(base, np.diff(offsets))
    return columns
