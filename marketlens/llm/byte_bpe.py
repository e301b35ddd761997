"""Byte-level BPE encoding with a bucket queue over merge ranks, and decoding.

The symbols of all new pre-tokens form one linked list. Each pair that can merge
waits in the bucket of its rank, and a two-level bitmap marks the buckets in use,
so two find-first-set steps give the next rank however long the list is. A merge
leaves outdated entries behind, which are skipped when they come up. A full bucket
merges as one array.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.pretokens import (
    PieceTable,
    grouped,
    read_bytes,
    split_text,
    vocabulary_file,
)

_WORD = 8  # log2 of the buckets that one word of the lower bitmap covers
_IN_WORD = (1 << _WORD) - 1
#: Entries from which on a bucket is merged as one array.
_FULL = 32
#: Characters of text whose new pre-tokens share a queue.
_QUEUE_CHARS = 1 << 23


class RankedBpe:
    """Encoder and decoder for a vocabulary whose token ids are merge ranks."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        self.ids = ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {i: token for token, i in ids.items()}
        self.n_ids = max(self.tokens) + 1
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)])
        # The rank of each pair of tokens that is a token itself.
        self.pairs = {ids[token[:i]] * self.n_ids + ids[token[i:]]: rank for token, rank in ids.items()
                      for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids}
        self.pair_keys = np.array(sorted(self.pairs))
        self.pair_ranks = np.array([self.pairs[key] for key in self.pair_keys.tolist()])
        # Tokens that may merge on at once with a lower rank; the others never change the order.
        self.goes_on_lower = np.zeros(self.n_ids, bool)
        for part in np.divmod(self.pair_keys, self.n_ids):
            self.goes_on_lower[part[part > self.pair_ranks]] = True
        self.pieces = PieceTable(self.encode_pieces)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; -1 where they do not merge."""
        wanted = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], -1)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each pre-token: the lowest rank merges first, leftmost among equals."""
        encoded = [p.encode() for p in pieces]
        whole = [self.ids.get(piece, -1) for piece in encoded]
        data = b"".join(piece for piece, token in zip(encoded, whole, strict=True) if token < 0)
        lengths = np.array([len(piece) if token < 0 else 0 for piece, token in zip(encoded, whole, strict=True)],
                           np.int64)
        begins = np.append(0, np.cumsum(lengths))
        symbol = self.of_byte[np.frombuffer(data, np.uint8)]
        is_first = np.zeros(len(data) + 1, np.uint8)  # no pair reaches over the beginning of a pre-token
        is_first[begins] = 1
        stays = _Merging(self, symbol, is_first).run() if data else np.zeros(0, bool)
        ids = symbol[stays].astype("<u4").tobytes()
        at = (4 * np.append(0, np.cumsum(stays))[begins]).tolist()
        return [ids[a:b] if token < 0 else token.to_bytes(4, "little")
                for token, a, b in zip(whole, at, at[1:], strict=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for group in grouped(texts, _QUEUE_CHARS):
            yield from map(b"".join, self.pieces.of([split_text(t) for t in group]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes for which the ids stand."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def _is_new(ordered: np.ndarray) -> np.ndarray:
    """Which sorted values differ from the one before."""
    return np.diff(ordered, prepend=-1) != 0


class _Merging:
    """The linked list of symbols and the queue of its pairs; ``symbol`` ends up with the tokens.

    All arrays are indexed by the byte with which a symbol begins.
    """

    def __init__(self, codec: RankedBpe, symbol: np.ndarray, is_first: np.ndarray):
        n = len(symbol)
        self.codec, self.symbol, self.is_first = codec, symbol, is_first
        self.end = np.arange(1, n + 1)  # where the symbol ends
        self.before = np.arange(-1, n)  # where the symbol to the left begins
        self.waiting = np.full(n, -1)  # the rank of the pair with the symbol to the right; -1: none
        self.stays = np.ones(n, bool)
        self.piece = np.cumsum(is_first)
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0
        self.offer(np.flatnonzero(is_first[1:n] == 0))

    def offer(self, at: np.ndarray) -> None:
        """Put the pairs that begin at these symbols into their buckets."""
        ranks = self.codec.ranks(self.symbol[at], self.symbol[self.end[at]])
        self.waiting[at] = ranks
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        first = np.flatnonzero(_is_new(ranks[order]))
        ends = np.append(first[1:], len(at)).tolist() if len(at) else []
        at = at[order].tolist()
        for rank, start, stop in zip(ranks[order][first].tolist(), first.tolist(), ends, strict=True):
            if rank in self.buckets:
                self.buckets[rank] += at[start:stop]
            else:
                self.buckets[rank] = at[start:stop]
                self.mark(rank)

    def mark(self, rank: int) -> None:
        word = rank >> _WORD
        self.words[word] = self.words.get(word, 0) | 1 << (rank & _IN_WORD)
        self.top |= 1 << word

    def run(self) -> np.ndarray:
        """Merge until no pair is left; return which bytes still begin a symbol."""
        while self.top:
            word = (self.top & -self.top).bit_length() - 1
            bits = self.words[word]
            rank = (word << _WORD) + (bits & -bits).bit_length() - 1
            self.words[word] = bits & bits - 1
            if not self.words[word]:
                self.top ^= 1 << word
            bucket = self.buckets.pop(rank)
            if len(bucket) >= _FULL:
                self.merge_all(rank, np.sort(np.array(bucket)))
            else:
                self.merge_each(rank, bucket)
        return self.stays

    def merge_all(self, rank: int, at: np.ndarray) -> None:
        """Merge all pairs of one rank; of those that overlap (a a a), the first, third and so on."""
        at = at[_is_new(at) & (self.waiting[at] == rank)]
        if not len(at):
            return
        if self.codec.goes_on_lower[rank]:  # only the first of each pre-token is sure to be next
            first = _is_new(self.piece[at])
            if not first.all():
                self.buckets[rank] = at[~first].tolist()
                self.mark(rank)
            at = at[first]
        else:
            first = np.flatnonzero(np.append(True, at[1:] != self.end[at[:-1]]))
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) % 2 == 0]
        middle = self.end[at]
        stop = self.end[at] = self.end[middle]
        self.symbol[at] = rank
        self.stays[middle] = False
        self.waiting[at] = self.waiting[middle] = -1
        self.before[stop] = at
        left = self.before[at[self.is_first[at] == 0]]
        changed = np.sort(np.concatenate([left, at[self.is_first[stop] == 0]]))
        self.offer(changed[_is_new(changed)])

    def merge_each(self, rank: int, bucket: list[int]) -> None:
        """Merge the pairs of one rank from the left until one with a lower rank comes up."""
        end, before, waiting, symbol, stays = map(
            memoryview, (self.end, self.before, self.waiting, self.symbol, self.stays))
        is_first, buckets = self.is_first.data, self.buckets
        rank_of, n_ids = self.codec.pairs.get, self.codec.n_ids
        bucket.sort(reverse=True)
        lowest = rank
        while bucket and lowest >= rank:
            start = bucket.pop()
            if waiting[start] != rank:
                continue  # one of the two symbols has changed since
            middle = end[start]
            stop = end[start] = end[middle]
            symbol[start], stays[middle] = rank, False
            waiting[middle] = waiting[start] = -1
            changed = []
            if not is_first[stop]:
                before[stop] = start
                changed.append((start, rank_of(rank * n_ids + symbol[stop])))
            if not is_first[start]:
                left = before[start]
                waiting[left] = -1
                changed.append((left, rank_of(symbol[left] * n_ids + rank)))
            for at, new in changed:
                if new is None:
                    continue
                waiting[at] = new
                if new in buckets:
                    buckets[new].append(at)
                else:
                    buckets[new] = [at]
                    self.mark(new)
                lowest = min(lowest, new)
        if bucket:  # a lower rank has come up and goes first
            buckets[rank] = bucket
            self.mark(rank)


@lru_cache(maxsize=2)
def _codec(content: bytes) -> RankedBpe:
    return RankedBpe(content)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ids (binary, little-endian unsigned 32-bit) and decoded (binary) for each row.

    ``decoded`` is made from the ids alone, so it shows whether the encoding is
    lossless. A null text counts as empty and has no ids. Rows are independent:
    repeated rows and keys, null keys and other columns change nothing, and an
    empty table gives an empty result.
    """
    return _encoded(docs, vocabulary, key, text, lambda data: data, "binary")


def encoding_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """As `encode_texts`, with n_tokens and the SHA-256 of either column in place of the data."""
    return _encoded(docs, vocabulary, key, text,
                    lambda data: hashlib.sha256(data).hexdigest(), "string")


def _encoded(docs: DataFrame, vocabulary: str, key: str, text: str, shown, kind: str) -> DataFrame:
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary))
    names = ["ids", "decoded"] if kind == "binary" else ["ids_sha256", "decoded_sha256"]
    arrow_kind = pa.binary() if kind == "binary" else pa.string()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            n_tokens, ids_shown, decoded_shown = [], [], []
            for ids in codec.encode(batch.column(1).to_pylist()):
                n_tokens.append(len(ids) // 4)
                ids_shown.append(shown(ids))
                decoded_shown.append(shown(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens, pa.int64()),
                 pa.array(ids_shown, arrow_kind), pa.array(decoded_shown, arrow_kind)],
                ["key", "n_tokens", *names])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_tokens long, {names[0]} {kind}, {names[1]} {kind}"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def encoded_documents(spark, folder: str) -> DataFrame:
    """Encode and decode all documents; equal digests across runs show that nothing was lost."""
    return encoding_digests(tables.documents(spark, folder),
                            vocabulary_file("byte_bpe_50k.tiktoken"))
