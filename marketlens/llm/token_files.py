"""Files of token ids in fixed-width bit packing, with random access.

A file holds blocks of ids, each id in as many bits as the vocabulary needs, then
a directory: where each block begins, and each document's key and first id. A
reader finds any run of ids from the directory and unpacks whole blocks at once.

Layout (integers are little-endian)::

    blocks | block offsets u64[] | keys i64[] | key is set u8[] | first ids u64[n + 1] |
    bits u32, ids per block u32, blocks u64, documents u64, b"BITPACK1"
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.pretokens import read_bytes, vocabulary_file
from marketlens.llm.shared_files import new_file, open_file
from marketlens.llm.token_ids import encoder, vocabulary_size
from marketlens.session import fresh_workspace

_END = struct.Struct("<IIQQ8s")
_MAGIC = b"BITPACK1"
BLOCK_IDS = 1 << 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of what `pack_bits` has made."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    each = np.zeros((n, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits,
                                   bitorder="little").reshape(n, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").reshape(n)


class TokenFileWriter:
    """Appends documents; holds one block of ids and the directory in memory."""

    def __init__(self, file, n_ids_in_vocabulary: int, block_ids: int = BLOCK_IDS):
        self.file, self.block_ids = file, block_ids
        self.bits = max(1, (n_ids_in_vocabulary - 1).bit_length())
        self.pending, self.written = array("I"), 0
        self.offsets, self.keys, self.is_set = array("Q"), array("q"), bytearray()
        self.firsts = array("Q", [0])

    def add(self, key: int | None, ids: array) -> None:
        self.keys.append(0 if key is None else key)
        self.is_set.append(key is not None)
        self.firsts.append(self.firsts[-1] + len(ids))
        self.pending.extend(ids)
        if len(self.pending) >= self.block_ids:
            whole = len(self.pending) // self.block_ids * self.block_ids
            for at in range(0, whole, self.block_ids):
                self._block(self.pending[at:at + self.block_ids])
            del self.pending[:whole]

    def _block(self, ids: array) -> None:
        data = pack_bits(np.frombuffer(ids, np.uint32), self.bits)
        self.offsets.append(self.written)
        self.file.write(data)
        self.written += len(data)

    def close(self) -> None:
        if self.pending:
            self._block(self.pending)
        for part in (self.offsets, self.keys, self.is_set, self.firsts):
            self.file.write(bytes(part))
        self.file.write(_END.pack(self.bits, self.block_ids, len(self.offsets), len(self.keys),
                                  _MAGIC))
        self.file.close()


class TokenFile:
    """Random access to the ids in a file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        end = file.read_at(_END.size, size - _END.size)
        self.bits, self.block_ids, n_blocks, n_docs, magic = _END.unpack(end)
        if magic != _MAGIC:
            raise ValueError("this is not a file of bit-packed token ids")
        length = 8 * n_blocks + 9 * n_docs + 8 * (n_docs + 1)
        self.body = size - _END.size - length
        directory = file.read_at(length, self.body)
        self.offsets = np.frombuffer(directory, "<u8", n_blocks)
        self.keys = np.frombuffer(directory, "<i8", n_docs, 8 * n_blocks)
        self.is_set = np.frombuffer(directory, np.uint8, n_docs, 8 * (n_blocks + n_docs))
        self.firsts = np.frombuffer(directory, "<u8", n_docs + 1, 8 * n_blocks + 9 * n_docs)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, read from the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        ends = [*self.offsets[1:].tolist(), self.body]
        begin = int(self.offsets[first])
        data = self.file.read_at(ends[last] - begin, begin)
        total = int(self.firsts[-1])
        blocks = [unpack_bits(data[int(self.offsets[b]) - begin:ends[b] - begin], self.bits,
                              min(self.block_ids, total - b * self.block_ids))
                  for b in range(first, last + 1)]
        skipped = first * self.block_ids
        return np.concatenate(blocks)[start - skipped:stop - skipped]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's key, first id's position and ids, in the order of the file."""
        firsts = self.firsts.tolist()
        n_docs, doc = len(self.keys), 0
        while doc < n_docs:
            stop = doc + 1  # as many documents at a time as a few blocks hold
            while stop < n_docs and firsts[stop + 1] - firsts[doc] <= 8 * self.block_ids:
                stop += 1
            ids = self.ids(firsts[doc], firsts[stop])
            for i in range(doc, stop):
                yield (int(self.keys[i]) if self.is_set[i] else None, firsts[i],
                       ids[firsts[i] - firsts[doc]:firsts[i + 1] - firsts[doc]])
            doc = stop


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise ``docs`` and write files to ``folder`` in ascending order of the long ``key``.

    Returns the list of files, one row each: file_no (their order), path, n_docs,
    n_ids, and start (the ids in all files before it). Each document ends with
    ``end_id``. A null text counts as empty, null keys come first, and rows with
    equal keys are ordered by their texts. An empty table gives no files.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_bytes(vocabulary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = encoder(content.value), None, ""
        number = TaskContext.get().partitionId()
        for batch in batches:
            for doc, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                  strict=True):
                if writer is None:
                    path, file = new_file(folder, f"ids-{number:06d}", ".bin")
                    writer = TokenFileWriter(file, vocabulary_size(content.value))
                ids = encode(whole)
                ids.append(end_id)
                writer.add(doc, ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"file_no": number, "path": path,
                                               "n_docs": len(writer.keys),
                                               "n_ids": writer.firsts[-1]}])

    rows = docs.select(F.col(key).cast("long").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    written = (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
               .mapInArrow(write, "file_no long, path string, n_docs long, n_ids long").collect())
    files, start = [], 0
    for row in sorted(written, key=lambda r: r.file_no):
        files.append((*row, start))
        start += row.n_ids
    return spark.createDataFrame(
        files, "file_no long, path string, n_docs long, n_ids long, start long")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, start (ids of all documents before it), n_tokens and ids (binary) per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    found, size = [], 0
                    for doc, first, ids in TokenFile(file).documents():
                        found.append({"key": doc, "start": row["start"] + first,
                                      "n_tokens": len(ids), "ids": ids.tobytes()})
                        size += len(ids)
                        if size >= 1 << 20:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                    if found:
                        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])
    n_files = max(1, files.count())
    return (files.select("path", "start").repartition(n_files)
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key))


def documents_in_token_files(spark, folder: str) -> DataFrame:
    """Write all documents as files of ids, read them back, and report what each one holds."""
    files = write_token_files(tables.documents(spark, folder),
                              fresh_workspace(spark, "token_files"),
                              vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
