"""Near-duplicates by SimHash fingerprints and an inverted index over their bytes.

Fingerprints of 8 bytes that differ in at most d bits agree in at least 8 - d
bytes at the same positions. The index therefore has an entry for each choice of
8 - d positions with the bytes found there: fingerprints that meet in an entry
share the guaranteed number of positional bytes, all others are never compared.
What is left is to verify the bits of the remaining d bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.components import connected_components
from marketlens.llm.sorted_groups import whole_groups
from marketlens.session import cut_lineage

#: As many hashes are counted at once as an 8-bit sum can hold, in blocks of this many sums.
_SUMMED, _BLOCK = 255, 255 * 256


def shingles(text: str, length: int) -> Iterable[bytes]:
    """Runs of ``length`` words in ASCII lower case; of fewer words, all of them; of none, none."""
    words = text.encode().lower().split()
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))


def simhash(text: str, length: int, seed: int = 42) -> int:
    """Each bit is 1 if it is set in over half of the shingles' XXH64 hashes."""
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles(text, length)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // _SUMMED * _SUMMED
        sums = bits[:whole].reshape(-1, _SUMMED, 64).sum(axis=1, dtype=np.uint8)
        ones += sums.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, length: int = 3, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and fingerprint (the 64 bits as a long) of each row; null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t, length) for t in batch.column(1).to_pylist()), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(compute, f"key {key_type}, fingerprint long")
            .withColumnRenamed("key", key))


def _free_bytes(max_distance: int) -> list[tuple[int, ...]]:
    """For each kind of index entry, the positions that it leaves open."""
    return list(combinations(range(8), max_distance))


def _differences(max_distance: int) -> list[np.ndarray]:
    """For each kind of entry, the bit differences to look for in it.

    A difference that fits several kinds is looked for in the first one only, so
    each link is found once.
    """
    kinds = {free: [] for free in _free_bytes(max_distance)}
    for bits in chain.from_iterable(combinations(range(64), n) for n in range(1, max_distance + 1)):
        touched = {bit // 8 for bit in bits}
        free = next(free for free in kinds if touched <= set(free))
        kinds[free].append(sum(1 << bit for bit in bits))
    return [np.array(masks, np.uint64) for masks in kinds.values()]


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``fingerprint`` values up to ``max_distance`` bits apart."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    kept = [~sum(0xFF << 8 * byte for byte in free) & (1 << 64) - 1
            for free in _free_bytes(max_distance)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in kept]
    entries = distinct.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("kind", "bytes"))
    differences = _differences(max_distance)

    def links_in(kind: np.ndarray, entry: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        same = (kind[1:] == kind[:-1]) & (entry[1:] == entry[:-1])
        shared = np.append(same, False) | np.insert(same, 0, False)
        a, b = [], []
        for k in np.unique(kind[shared]).tolist():
            members = np.sort(found[shared & (kind == k)])
            for difference in differences[k]:
                wanted = members ^ difference
                at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
                hit = (members[at] == wanted) & (members < wanted)
                a.append(members[hit])
                b.append(wanted[hit])
        columns = [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (a, b)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, entry, found in whole_groups(batches, 2):
            yield links_in(kind, entry, found.view(np.uint64))

    return (entries.select("kind", "bytes", "fingerprint").repartition("kind", "bytes")
            .sortWithinPartitions("kind", "bytes").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, length: int = 3, max_distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, fingerprint (16 hexadecimal digits) and component_id for each row.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits;
    component_id is the smallest key that a chain of links reaches. Null and empty
    texts have the fingerprint zero and are linked like others. Rows with equal keys
    may lie in different components, null keys are never a component_id unless all
    keys of a component are null, other columns are left out, and an empty table
    gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, length, key, text), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    linked = connected_components(near_links(distinct, max_distance))
    members = cut_lineage(distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .withColumn("component", F.coalesce("component", "fingerprint")), "members")
    first = members.groupBy("component").agg(F.min("first_key").alias("component_id"))
    groups = members.join(first, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_document_copies(spark, folder: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same."""
    return near_duplicates(tables.documents(spark, folder))
