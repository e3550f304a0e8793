"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one small filter per shard, and each shard's filters
are merged losslessly. Only texts whose fingerprint occurs more than once are shuffled and compared
byte by byte. See Pandey et al., "A General-Purpose Counting Filter" (2017).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import find_runs
from caretier.llm.common.frames import (
    join_totals_skew_safe,
    select_document_texts,
    choose_num_groups,
    filter_texts_by_id,
)
from caretier.llm.common.tasks import coalesce_batches, map_partitions
from caretier.runtime import materialize

_FILTER_SCHEMA = (
    "shard long, remainder_bits long, occupied binary, run_ends binary, "
    "remainders binary, counts binary"
)


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, each split into a quotient (its home slot) and a remainder.

    Remainders with the same quotient form a sorted run, at or after their home slot. The n-th set
    bit in ``occupied`` gives the quotient of the run ending at the n-th set bit in ``run_ends``,
    so the full fingerprints can be reconstructed in sorted order.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build the smallest filter for sorted, distinct fingerprints of ``bits`` bits."""
        quotient_bits = min(bits, len(fingerprints).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        rank = np.arange(len(fingerprints))
        slots = rank + np.maximum.accumulate(quotients - rank)
        num_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)
        occupied, run_ends = np.zeros((2, num_slots), bool)
        remainders, slot_counts = np.zeros((2, num_slots), np.int64)
        starts, lengths = find_runs(quotients)
        occupied[quotients] = run_ends[slots[starts + lengths - 1]] = True
        remainders[slots], slot_counts[slots] = (
            fingerprints & ((1 << remainder_bits) - 1),
            counts,
        )
        arrays = np.packbits(occupied), np.packbits(run_ends), remainders, slot_counts
        return cls(remainder_bits, *(array.tobytes() for array in arrays))

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters of any size into one, summing the counts for each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter yields a sorted run, and the stable sort merges presorted runs.
        order = np.argsort(fingerprints, kind="stable")
        starts, _ = find_runs(fingerprints[order])
        return cls.of(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients, ends = (
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            for bitmap in (self.occupied, self.run_ends)
        )
        counts = np.frombuffer(self.counts, np.int64)
        slots = np.flatnonzero(counts)
        home_slots = quotients[np.searchsorted(ends, slots)]
        remainders = np.frombuffer(self.remainders, np.int64)[slots]
        return home_slots << self.remainder_bits | remainders, counts[slots]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and ASCII line breaks into a single space."""
    # The pattern skips single spaces to avoid a replacement at nearly every word.
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, per_filter: int
) -> DataFrame:
    """Return the values of the ``fingerprint`` column that occur more than once."""
    shards = choose_num_groups(
        fingerprints.sparkSession, fingerprints.count(), per_filter
    )
    build = partial(_build_filters, shards=shards, bits=bits, per_filter=per_filter)
    filters = map_partitions(
        fingerprints.select("fingerprint").coalesce(shards), build, _FILTER_SCHEMA
    )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        shard_filters = (
            QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()
        )
        values, counts = QuotientFilter.merge(shard_filters, bits).entries()
        return pa.table({"fingerprint": values[counts > 1]})

    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint long"
    )


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = 60,
    fingerprints_per_filter: int = 2_000_000,
) -> DataFrame:
    """Find exact duplicate documents and mark the smallest ``doc_id`` in each group as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are compared byte by byte after ``normalize_whitespace``, with nulls
    treated as empty. Fully duplicate rows count as one document, and rows with a null id and extra
    columns are ignored. Lowering ``fingerprint_bits`` sends more texts to verification but never
    changes the result.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    texts = select_document_texts(docs)
    digest = F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    digests = materialize(texts.select("doc_id", digest).distinct())
    prefix = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.withColumn(
        "fingerprint", F.shiftright(prefix, 60 - fingerprint_bits)
    )
    duplicate_fingerprints = find_duplicate_fingerprints(
        fingerprints, fingerprint_bits, fingerprints_per_filter
    )
    candidate_ids = materialize(
        join_totals_skew_safe(
            fingerprints, duplicate_fingerprints, "fingerprint", "left_semi"
        ).select("doc_id")
    )

    candidates = filter_texts_by_id(texts, candidate_ids).withColumn(
        "text", normalize_whitespace("text").cast("binary")
    )
    candidates = materialize(candidates.distinct())
    groups = candidates.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = join_totals_skew_safe(candidates, groups, "text").withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(
        verified.drop("text"), ["doc_id", "text_sha256"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], shards: int, bits: int, per_filter: int
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, per_filter):
        values, counts = np.unique(table["fingerprint"].to_numpy(), return_counts=True)
        order = np.argsort(values % shards, kind="stable")
        starts, _ = find_runs(values[order] % shards)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": values[indices[0]] % shards,
                    **QuotientFilter.of(
                        values[indices], counts[indices], bits
                    )._asdict(),
                }
                for indices in np.split(order, starts[1:])
            ]
        )
