"""Packing of tokenised documents into training sequences by harmonic classes.

Class k takes pieces of capacity // k tokens, of which exactly k fill a sequence.
Each document is cut into the largest such pieces, so every class fills its
sequences by counting, without looking at other pieces, and every task packs its
own documents without a shuffle. What a task's last unfilled sequences hold (less
than one sequence for each class) is cut anew and chained.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.pretokens import read_bytes, vocabulary_file
from marketlens.llm.token_ids import encoder

#: Bits of a sequence's id below the number of the task that filled it.
_TASK_SHIFT = 33


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    key: Any
    start: int
    ids: array
    doc_tokens: int


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens; what it yields is (piece, sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self.unfilled: dict[int, list[Piece]] = {}

    def add(self, key: Any, ids: array) -> Iterator[tuple[Piece, int, int]]:
        """Cut a document into pieces; yield the sequences that this fills."""
        start = 0
        while start < len(ids):
            per_sequence = -(-self.capacity // min(len(ids) - start, self.capacity))
            size = self.capacity // per_sequence
            pieces = self.unfilled.setdefault(size, [])
            pieces.append(Piece(key, start, ids[start:start + size], len(ids)))
            start += size
            if len(pieces) == self.capacity // size:
                yield from self._sequence(self.unfilled.pop(size))

    def finish(self) -> Iterator[tuple[Piece, int, int]]:
        """Chain the pieces that are left; the last sequences are powers of two long."""
        left = [p for size in sorted(self.unfilled, reverse=True) for p in self.unfilled[size]]
        self.unfilled = {}
        total, sequence, room = sum(len(p.ids) for p in left), [], 0
        for piece in left:
            at = 0
            while at < len(piece.ids):
                if not room:
                    room = min(self.capacity, 1 << total.bit_length() - 1)
                    total -= room
                size = min(room, len(piece.ids) - at)
                sequence.append(piece._replace(start=piece.start + at, ids=piece.ids[at:at + size]))
                at, room = at + size, room - size
                if not room:
                    yield from self._sequence(sequence)
                    sequence = []

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        offset = 0
        for piece in pieces:
            yield piece, self.n_sequences, offset
            offset += len(piece.ids)
        self.n_sequences += 1


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its ids.

    Columns: ``key``, start (tokens of the document before the piece), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    Each document ends with ``end_id``. ``capacity`` is a power of two. Sequences
    hold ``capacity`` tokens less a remainder of the division by their number of
    pieces, or else a power of two, which needs no padding.

    A null or empty text is its end id alone. Repeated rows and keys and null keys
    are packed like any other, other columns are left out, and an empty table gives
    an empty result. A sequence holds documents of one input partition.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(content.value), HarmonicPacker(capacity)
        task = TaskContext.get().partitionId() << _TASK_SHIFT
        kind = pa.null()

        def batch_of(placed: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
            columns = zip(*((p.key, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens,
                             task + sequence, offset) for p, sequence, offset in placed),
                          strict=True)
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        placed: list[tuple[Piece, int, int]] = []
        for batch in batches:
            kind = batch.column(0).type
            for doc, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                  strict=True):
                ids = encode(whole)
                ids.append(end_id)
                placed.extend(packer.add(doc, ids))
                if len(placed) >= 5000:
                    yield batch_of(placed)
                    placed = []
        placed.extend(packer.finish())
        if placed:
            yield batch_of(placed)

    schema = (f"key {key_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return rows.mapInArrow(fill, schema).withColumnRenamed("key", key)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(*(F.crc32("ids").alias("ids_crc32") if c == "ids" else c
                           for c in pieces.columns))


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return piece_digests(pack(tables.documents(spark, folder),
                              vocabulary_file("byte_bpe_50k.json")))
