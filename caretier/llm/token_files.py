"""Read and write token ids as fixed-length packed sequences in Arrow stream files.

A folder contains shards and a ``manifest.json`` that lists them in order. Each shard row is one
sequence: ``input_ids`` and ``mask`` are fixed-size lists, and ``doc_ids`` and ``doc_starts`` record
which documents begin in it and at what offsets. Documents can span multiple sequences. Only the
last sequence of a shard is padded, and the mask is false at padding positions.
"""

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from caretier.llm.common.arrays import to_list_array, parent_row_indices
from caretier.llm.common.frames import select_document_texts
from caretier.llm.common.tasks import map_partitions, slice_text_batches
from caretier.llm.common.units import CachingUnitEncoder, pack_ids
from caretier.sources import files

MANIFEST = "manifest.json"

_UNITS_PER_CALL = 256


class TokenEncoder:
    """Wraps a ``tokenizers.Tokenizer`` with a cache so each distinct word is encoded only once."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self.vocabulary_size = Tokenizer.from_buffer(definition).get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with ``end_id`` after each text, and each text's start offset."""
        ids, offsets = self._by_unit(texts)
        return np.insert(ids, offsets[1:], end_id), offsets[:-1] + np.arange(len(texts))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_unit(self) -> CachingUnitEncoder:
        """An encoder that caches words for plain byte-level tokenizers, otherwise whole texts."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(set(token.content).isdisjoint(" \n,.") for token in added_tokens)
        )
        find_boundaries = (
            _find_word_boundaries
            if is_plain_byte_level
            else lambda content: np.zeros(len(content), bool)
        )
        return CachingUnitEncoder(find_boundaries, self._encode_units)

    def _encode_units(self, units: list[str]) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        lengths = np.zeros(len(units), np.int64)
        for start in range(0, len(units), _UNITS_PER_CALL):
            chunk = units[start : start + _UNITS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return to_list_array(np.concatenate(ids), lengths)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> dict:
    """Tokenize each text in full, append ``end_id``, and write shards in ascending ``doc_id`` order.

    Returns the manifest, which is written last and lists only shards from successful tasks, so
    files left in ``folder`` by retries or earlier runs are never read. A null or empty text yields
    only ``end_id``. Rows that share an id are all written, ordered by text. Rows with a null id
    and any other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(files.read_bytes(spark, tokenizer_path))
    id_type = (
        pa.uint16()
        if max(encoder.vocabulary_size - 1, end_id) < 1 << 16
        else pa.uint32()
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    folder_uri = files.to_uri(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (
                batch["doc_id"].to_numpy(),
                *broadcast_encoder.value.encode(batch["text"], end_id),
            )
            for batch in slice_text_batches(batches)
        )
        sequences = _pack_sequences(pieces, sequence_length, id_type)
        if (first_batch := next(sequences, None)) is None:
            return
        filename = (
            f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrows"
        )
        filesystem, path = FileSystem.from_uri(folder_uri)
        filesystem.create_dir(path)
        counts = {"sequences": 0, "tokens": 0}
        with (
            filesystem.open_output_stream(f"{path}/{filename}") as sink,
            pa.ipc.new_stream(sink, first_batch.schema) as writer,
        ):
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                counts["sequences"] += len(batch)
                counts["tokens"] += batch["mask"].flatten().true_count
        yield pa.RecordBatch.from_pylist([{"file": filename, **counts}])

    texts = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    shards = map_partitions(
        texts, write_shard, "file string, sequences long, tokens long"
    )
    manifest = {
        "sequence_length": sequence_length,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shards.collect())],
    }
    files.write_document(spark, f"{folder}/{MANIFEST}", manifest)
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. ``ids`` holds its
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    shard_entries = files.read_json_file(spark, f"{folder}/{MANIFEST}")["shards"]
    starts = accumulate((shard["tokens"] for shard in shard_entries), initial=0)
    broadcast_shards = spark.sparkContext.broadcast(
        list(zip((shard["file"] for shard in shard_entries), starts))
    )
    folder_uri = files.to_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(folder_uri)
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            filename, start = broadcast_shards.value[shard_index]
            with filesystem.open_input_stream(f"{path}/{filename}") as source:
                yield from _unpack_documents(pa.ipc.open_stream(source), start)

    shard_indices = spark.range(
        0, len(shard_entries), numPartitions=max(1, len(shard_entries))
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(shard_indices, read_shards, schema)


class TokenSequences(Sequence):
    """A random-access training dataset of the sequences in a folder on a local or mounted disk.

    Each item is a sequence's token ids and mask, as Arrow arrays backed by the memory-mapped file.
    """

    def __init__(self, folder: str):
        self._folder = Path(folder)
        self._shards = json.loads((self._folder / MANIFEST).read_bytes())["shards"]
        self._starts = list(
            accumulate((shard["sequences"] for shard in self._shards), initial=0)
        )
        self._mapped: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        shard_index = bisect_right(self._starts, index) - 1
        if shard_index not in self._mapped:
            source = pa.memory_map(
                str(self._folder / self._shards[shard_index]["file"])
            )
            self._mapped[shard_index] = pa.ipc.open_stream(source).read_all()
        table = self._mapped[shard_index]
        row = index - self._starts[shard_index]
        return table["input_ids"][row].values, table["mask"][row].values


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer regex always splits."""
    previous_bytes = np.roll(content, 1)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    after_non_whitespace = (
        (previous_bytes > 0x20)
        & (np.roll(content, 2) != 0xC2)
        & (np.roll(content, 3) - 0xE1 > 2)
    )
    after_letter = (previous_bytes | 0x20) - ord("a") < 26
    is_whitespace = (content == ord(" ")) | (content == ord("\n"))
    return (
        is_whitespace & after_non_whitespace
        | ((content == ord(",")) | (content == ord("."))) & after_letter
    )


def _pack_sequences(
    pieces: Iterable[tuple[np.ndarray, ...]], length: int, id_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of (document ids, token ids, document starts) into batches of sequences."""

    def build_batch(size: int) -> pa.RecordBatch:
        in_batch = starts < size
        docs_per_sequence = np.bincount(
            starts[in_batch] // length, minlength=size // length
        )
        padded_ids = pa.array(np.pad(ids[:size], (0, max(0, size - len(ids)))), id_type)
        mask = np.zeros(size, bool)
        mask[: len(ids)] = True
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, length),
                "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
                "doc_ids": to_list_array(doc_ids[in_batch], docs_per_sequence),
                "doc_starts": to_list_array(
                    pa.array(starts[in_batch] % length, pa.int32()), docs_per_sequence
                ),
            }
        )

    doc_ids, ids, starts = (
        np.empty(0, np.int64),
        np.empty(0, np.int32),
        np.empty(0, np.int64),
    )
    for new_doc_ids, new_ids, new_starts in pieces:
        doc_ids, starts = np.append(doc_ids, new_doc_ids), np.append(
            starts, new_starts + len(ids)
        )
        ids = np.append(ids, new_ids)
        if aligned_size := len(ids) - len(ids) % length:
            yield build_batch(aligned_size)
            in_remainder = starts >= aligned_size
            doc_ids, starts, ids = (
                doc_ids[in_remainder],
                starts[in_remainder] - aligned_size,
                ids[aligned_size:],
            )
    if len(ids):
        yield build_batch(length)


def _unpack_documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents of a shard that begins at token offset ``start`` in the corpus."""

    def build_batch(offsets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(offsets) - 1],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_ids(ids, offsets),
            }
        )

    doc_ids, ids, starts = (
        np.empty(0, np.int64),
        np.empty(0, np.uint16),
        np.empty(0, np.int64),
    )
    for batch in sequences:
        flat_columns = {
            name: batch[name].flatten().to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        rows = parent_row_indices(batch["doc_starts"].value_lengths().to_numpy())
        new_starts = (
            len(ids) + rows * batch["mask"].type.list_size + flat_columns["doc_starts"]
        )
        doc_ids, starts = np.append(doc_ids, flat_columns["doc_ids"]), np.append(
            starts, new_starts
        )
        ids = np.append(ids, flat_columns["input_ids"][flat_columns["mask"]])
        # Keep the last document buffered because it may continue in the next batch.
        yield build_batch(starts)
        last_start = starts[-1]
        doc_ids, starts, ids, start = (
            doc_ids[-1:],
            starts[-1:] - last_start,
            ids[last_start:],
            start + last_start,
        )
    yield build_batch(np.append(starts, len(ids)))
