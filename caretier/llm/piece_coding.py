"""Encoding and decoding with a SentencePiece BPE vocabulary.

The sentencepiece library loads the model file and normalizes text. Merging and decoding are
implemented here, and a sample of full texts in every Arrow batch is validated against the library.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from caretier.llm.common.arrays import to_list_array
from caretier.llm.common.tasks import map_texts, make_text_udf
from caretier.llm.common.units import CachingUnitEncoder, pack_ids, unpack_ids
from caretier.sources import files

SPACE_MARK = "▁"

# Placeholder for control pieces during decoding. It never occurs in valid UTF-8, so it separates
# byte sequences just as a control piece does.
_CONTROL = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class PieceCodec:
    """A BPE encoder and decoder with byte fallback. Lookup tables are built lazily on first use."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("the vocabulary has no byte fallback")
        if min(processor.bos_id(), processor.eos_id()) < 0:
            raise ValueError("the vocabulary lacks a begin or an end id")

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Encode each text as packed token ids, adding the BOS and EOS ids."""
        normalized = pa.array(
            map(self._library.normalize, texts), pa.string(), size=len(texts)
        )
        ids, offsets = self._by_unit(normalized)
        bounds = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        return pack_ids(
            np.insert(ids, bounds, bos_eos_ids), offsets + 2 * np.arange(len(offsets))
        )

    def decode(self, packed: pa.BinaryArray) -> list[str]:
        """Decode each packed list of ids to text, replacing invalid UTF-8 bytes with U+FFFD."""
        ids, offsets = unpack_ids(packed)
        contents = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(offsets)), b""
        )
        texts = []
        for content, token_ids in zip(
            contents.to_pylist(), np.split(ids, offsets[1:-1])
        ):
            try:
                text = content.strip(_CONTROL).decode()
            except UnicodeDecodeError:
                text = content.decode(errors="surrogateescape")
                text = _INVALID_BYTE_PATTERN.sub("�", text).replace("\udcff", "")
            texts.append(text[1:] if self._opens_with_added_space(token_ids) else text)
        return texts

    def check(self, text: str, packed: pa.BinaryArray) -> None:
        """Raise unless sentencepiece encodes ``text`` to these ids and decodes them identically."""
        ids = self._library.encode(text, add_bos=True, add_eos=True)
        expected = ids, [self._library.decode(ids)]
        if (unpack_ids(packed)[0].tolist(), self.decode(packed)) != expected:
            raise ValueError(
                "sentencepiece disagrees: this is not a plain merge-type vocabulary"
            )

    def merge(self, unit: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        get_rank = self._ranks.get
        symbols = list(unit)
        end = len(unit)
        merge_heap = [
            (rank, left, left + 2)
            for left, rank in enumerate(map(get_rank, map(add, unit, unit[1:])))
            if rank
        ]
        heapify(merge_heap)
        # Symbols are stored at their start offsets, which form a doubly linked list.
        prev_start = list(range(-1, end))
        next_start = list(range(1, end + 2))
        while merge_heap:
            _, left, stop = heappop(merge_heap)
            right = next_start[left]
            if not symbols[left] or next_start[right] != stop:
                continue
            symbols[left], symbols[right] = unit[left:stop], ""
            next_start[left], prev_start[stop] = stop, left
            if left and (rank := get_rank(unit[prev_start[left] : stop])):
                heappush(merge_heap, (rank, prev_start[left], stop))
            if stop < end and (rank := get_rank(unit[left : next_start[stop]])):
                heappush(merge_heap, (rank, left, next_start[stop]))
        return list(filter(None, symbols))

    def _encode_units(self, units: list[str]) -> pa.ListArray:
        ids, lengths, get_id = [], [], self._ids.get
        for unit in units:
            symbols = self.merge(unit)
            unit_ids = list(map(get_id, symbols))
            if None in unit_ids:
                unit_ids = [
                    piece_id
                    for symbol in symbols
                    for piece_id in self._with_fallback(symbol)
                ]
            ids += unit_ids
            lengths.append(len(unit_ids))
        return to_list_array(pa.array(ids, pa.int32()), lengths)

    def _with_fallback(self, symbol: str) -> list[int]:
        if symbol in self._ids:
            return [self._ids[symbol]]
        return [self._byte_ids[byte] for byte in symbol.encode()]

    def _opens_with_added_space(self, ids: np.ndarray) -> bool:
        content_ids = (
            piece_id
            for piece_id in map(int, ids)
            if not self._library.is_control(piece_id)
        )
        first_piece = next(map(self._library.id_to_piece, content_ids), "")
        return self._adds_space and first_piece.startswith(SPACE_MARK)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _adds_space(self) -> bool:
        return self._library.normalize("a").startswith(SPACE_MARK)

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._library
        special_ids = {*self._byte_ids, self._library.unk_id()}
        return {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if piece_id not in special_ids and not processor.is_control(piece_id)
        }

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """Each piece's dense rank by descending score, starting at 1."""
        scores = np.array(self._library.get_score(list(self._ids.values())))
        _, ranks = np.unique(-scores, return_inverse=True)
        return dict(zip(self._ids, (ranks + 1).tolist()))

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        surfaces = [_CONTROL] * len(self._library)
        unk_id = self._library.unk_id()
        surfaces[unk_id] = self._library.decode([unk_id]).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte]).replace(_CONTROL, b"\xfe")
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _by_unit(self) -> CachingUnitEncoder:
        """An encoder that splits at character boundaries whose byte pair occurs in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        can_split[tuple(zip(*pairs))] = False

        def find_boundaries(content: np.ndarray) -> np.ndarray:
            return can_split.ravel().take(
                np.roll(content, 1).astype(np.uint16) << 8 | content
            )

        return CachingUnitEncoder(find_boundaries, self._encode_units)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    keys: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    check_every: int = 100,
) -> DataFrame:
    """Tokenize each row, returning its ``keys``, ``n_tokens`` and ``ids`` (little-endian uint32).

    The ids encode the full text, wrapped in BOS and EOS; a null text is treated as empty and gets
    only those two. ``round_trip`` adds ``decoded``, the text decoded from the ids. Every row is
    encoded, including duplicates and rows with a null id, and other columns are ignored. In each
    batch, the first text and every ``check_every``-th are validated against the sentencepiece
    library, and a mismatch fails the job.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(
        PieceCodec(files.read_bytes(spark, model_path))
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        ids = codec.value.encode(texts)
        for row in range(0, len(texts), check_every):
            codec.value.check(texts[row], ids[row : row + 1])
        n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
        columns = {key: batch[key] for key in keys} | {"n_tokens": n_tokens, "ids": ids}
        if round_trip:
            columns["decoded"] = pa.array(codec.value.decode(ids), pa.string())
        return pa.record_batch(columns)

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    schema = f"{docs.select(*keys).schema.toDDL()}, n_tokens long, ids binary"
    schema += ", decoded string" if round_trip else ""
    return map_texts(docs.select(*keys, text), encode_batch, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text`` by decoding the ``ids`` column. Null ids decode to empty text."""
    spark = encoded.sparkSession
    codec = spark.sparkContext.broadcast(
        PieceCodec(files.read_bytes(spark, model_path))
    )
    decode_udf = make_text_udf(
        spark, lambda ids: pa.array(codec.value.decode(ids)), "string"
    )
    return encoded.withColumn("text", decode_udf("ids"))
