"""Packing documents into token sequences of a fixed length by harmonic classes.

A piece of ``length`` tokens belongs to class ``k`` if ``k`` such pieces fill a
sequence but for a small slack; a sequence of class ``k`` takes exactly ``k``
pieces. Documents may be cut, so a length that fits no class well gives up a
piece of exactly ``capacity // k`` tokens and goes on with the rest. Every task
packs its own documents without a shuffle. What is left in unfilled sequences
at its end, less than one sequence per class, is laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sprintlens.llm.bpe import packed_ids, shared_encoder

SLACK = 1 / 64
ID_BYTES = 4
#: Packed tokens are handed on when there are so many, to bound the memory of a task.
TOKENS_AT_ONCE = 1 << 21
NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
SCHEMA = pa.schema([*((name, pa.int64()) for name in (*NUMBERS, "ids_crc32")), ("ids", pa.list_(pa.int32()))])


def harmonic_pieces(length: int, capacity: int, slack: float = SLACK) -> Iterator[tuple[int, int]]:
    """Cut ``length`` tokens into pieces ``(tokens, class)``."""
    while length:
        fit = max(1, capacity // length)
        if length <= capacity and fit * length >= (1 - slack) * capacity:
            yield length, fit
            return
        kind = 1 if length > capacity else fit + 1
        yield capacity // kind, kind
        length -= capacity // kind


class HarmonicPacker:
    """Packs the documents of one task; ``first_id`` is the id of its first sequence."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple[int, int, int, bytes]]] = {}
        self.packed: list[tuple[int, ...]] = []
        self.packed_ids: list[bytes] = []
        self.packed_tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        """Pack a document's token ids, given as little-endian unsigned 32-bit numbers."""
        start, total = 0, len(ids) // ID_BYTES
        for length, kind in harmonic_pieces(total, self.capacity):
            pieces = self.open.setdefault(kind, [])
            pieces.append((doc_id, start, total, ids[start * ID_BYTES : (start + length) * ID_BYTES]))
            start += length
            if len(pieces) == kind:
                self._close(self.open.pop(kind))

    def finish(self) -> None:
        """Lay the rest end to end; the last sequences are powers of two long and need no padding."""
        rest = [piece for kind in sorted(self.open) for piece in self.open[kind]]
        self.open.clear()
        left = sum(len(ids) for *_, ids in rest) // ID_BYTES
        room, sequence = self._next_length(left), []
        for doc_id, start, total, ids in rest:
            while ids:
                cut = ids[: room * ID_BYTES]
                sequence.append((doc_id, start, total, cut))
                size = len(cut) // ID_BYTES
                ids, start, room, left = ids[len(cut) :], start + size, room - size, left - size
                if not room:
                    self._close(sequence)
                    room, sequence = self._next_length(left), []

    def _next_length(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << max(0, left.bit_length() - 1)

    def _close(self, pieces: list[tuple[int, int, int, bytes]]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            self.packed.append((doc_id, start, length, total, self.next_id, offset))
            self.packed_ids.append(ids)
            offset += length
        self.packed_tokens += offset
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        """The pieces of the sequences filled since the last call."""
        rows, pieces, tokens = self.packed, self.packed_ids, self.packed_tokens
        self.packed, self.packed_ids, self.packed_tokens = [], [], 0
        columns = [pa.array(column, pa.int64()) for column in list(zip(*rows)) or [()] * len(NUMBERS)]
        columns.append(pa.array(map(crc32, pieces), pa.int64()))
        ends = np.cumsum([0, *(len(ids) // ID_BYTES for ids in pieces)], dtype=np.int32)
        ids = pa.Array.from_buffers(pa.int32(), tokens, [None, pa.py_buffer(b"".join(pieces))])
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), ids)], schema=SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Tokenize every text, add ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, start`` (ids of its document before it),
    ``length, doc_tokens, sequence_id, offset`` (place in the sequence), ``ids``,
    the piece's token ids, and ``ids_crc32``, their CRC-32 as little-endian 32-bit
    numbers. Null texts count as empty and give the single id ``end_id``; rows that
    repeat a doc_id are packed one by one. Sequence ids are unique, not gapless. An empty table gives an empty result.
    """
    end = packed_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, packed_ids)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                packer.add(doc_id, b"".join([*encoder.encode(text.as_py() or b""), end]))
                if packer.packed_tokens >= TOKENS_AT_ONCE:
                    yield packer.take()
            yield packer.take()
        packer.finish()
        yield packer.take()

    numbers = ", ".join(f"{name} long" for name in (*NUMBERS, "ids_crc32"))
    return documents.select("doc_id", "text").mapInArrow(run, f"{numbers}, ids array<int>")
