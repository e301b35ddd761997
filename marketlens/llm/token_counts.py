"""Token counts of texts under a byte-pair vocabulary, without building the tokens.

Distinct pre-tokens are held as one ragged NumPy array of symbols. In each round,
every pre-token applies its own lowest-ranked pair, all of them at once; what
counts in the end is how many symbols survive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.pretokens import (
    PieceTable,
    byte_symbols,
    grouped,
    read_bytes,
    split_text,
    vocabulary_file,
)

_NO_PAIR = np.iinfo(np.int32).max


class MergeRanks:
    """The merges of a tokenizer file, looked up for whole arrays of symbol pairs."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        ids = file["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.n_ids = max(ids.values()) + 1
        keys = np.array([ids[a] * self.n_ids + ids[b] for a, b in merges], np.int64)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.of_byte[byte] = ids[symbol]
        added = [t["content"] for t in file.get("added_tokens", [])]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or _NO_PAIR."""
        wanted = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_PAIR)

    def count_symbols(self, pieces: list[str]) -> list[int]:
        """How many tokens each pre-token becomes."""
        encoded = [p.encode() for p in pieces]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        owner = np.repeat(np.arange(len(encoded)), counts)
        symbol = self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)]
        rank = np.full(len(symbol), _NO_PAIR, np.int32)  # of the pair that begins here
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(start, append=len(owner))
            lowest = np.minimum.reduceat(rank, start)
            counts[owner[start]] = length
            lowest = np.repeat(lowest, length)
            if (done := lowest == _NO_PAIR).any():
                owner, symbol, rank, lowest = (x[~done] for x in (owner, symbol, rank, lowest))
            at = _without_overlaps(np.flatnonzero(rank == lowest))
            if not len(at):
                break
            symbol[at] = self.made[rank[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            owner, symbol, rank = owner[stays], symbol[stays], rank[stays]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):  # the pairs that a merge has changed
                right = np.minimum(left + 1, len(symbol) - 1)
                inner = (right > left) & (owner[left] == owner[right])
                rank[left] = np.where(inner, self.rank(symbol[left], symbol[right]), _NO_PAIR)
        return counts.tolist()


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """Of pairs that begin at neighbouring symbols (a a a), the first, third and so on."""
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    in_run = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    return at[in_run % 2 == 0]


@lru_cache(maxsize=2)
def _counter(content: bytes) -> tuple[re.Pattern, PieceTable]:
    ranks = MergeRanks(content)
    return ranks.added, PieceTable(ranks.count_symbols)


def count_texts(texts: list[str], content: bytes) -> Iterator[int]:
    """The number of tokens of each text; an added token inside a text counts once."""
    added, counts = _counter(content)
    for group in grouped(texts):
        parts = [added.split(t) for t in group]
        pieces = [[p for part in x for p in split_text(part)] for x in parts]
        yield from (sum(n) + len(x) - 1 for n, x in zip(counts.of(pieces), parts, strict=True))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row.

    A null text counts as empty and has no tokens. Rows are independent: repeated
    rows and keys, null keys and other columns change nothing, and an empty table
    gives an empty result.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            n_tokens = pa.array(count_texts(texts, content.value), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n_tokens],
                                             ["key", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"),
                       F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(count, f"key {key_type}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark, folder: str) -> DataFrame:
    """Token counts of all documents, to find those that exceed a context of 1024 tokens."""
    return count_tokens(tables.documents(spark, folder), vocabulary_file("byte_bpe_50k.json"))
