"""Removal of long passages that occur more than once in a corpus.

A string of ``min_bytes`` bytes that also starts elsewhere is removed wherever it
stands. The strings at all positions are told apart by bucket identifiers, as in
suffix sorting by bucket-pointer refinement: a bucket holds the positions that agree
in their first q bytes, and its members are refined by the identifiers that are found
q bytes later, which doubles q each time. Identifiers are hashes, so tasks name equal
buckets alike, and only buckets with several members are refined any further:

1. Each string belongs to an anchor, the position of the smallest identifier among
   those inside it. Neighbouring strings share an anchor and travel as one run.
2. Sorting the runs by the anchor's bucket shows which buckets have one member only,
   and which runs stand elsewhere as a whole.
3. The strings of the other runs, at the ends of repeated passages, are refined to
   their full length and sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.sorted_groups import whole_groups
from marketlens.session import cut_lineage

#: Bytes in the first buckets.
FIRST = 8
#: Rows among which a task looks for equals before it sends them on.
LOCAL_ROWS = 200_000
#: What is known of a row before the sort: nothing, that the same task holds an equal row
#: and this one stands for them, or that it is such an equal row.
ALONE, FIRST_OF_EQUALS, EQUAL = 0, 1, 2
#: What the sort tells of a run: it stands elsewhere, or its strings must be looked at.
REPEATED, OPEN = 0, 1


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def refined(ids: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Identifiers of ``wanted`` bytes at each position, from those of ``size`` bytes."""
    while size < wanted:
        later = min(size, wanted - size)
        ids = _mixed(ids[:len(ids) - later], ids[later:])
        size += later
    return ids


def bucket_ids(data: bytes, wanted: int) -> np.ndarray:
    """Identifiers of the strings of ``wanted`` bytes (FIRST or more) at all positions."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    first = np.ndarray(len(data) - FIRST + 1, "<u8", padded, strides=(1,))
    return refined(_mixed(first, first >> np.uint64(29)), FIRST, wanted)


def runs(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, and the anchor's bucket."""
    gram = max(FIRST, min_bytes // 2)
    ids = bucket_ids(data, gram)
    # The position in the lower half makes the leftmost of equal identifiers the smallest.
    lowest = ids & np.uint64(0xFFFFFFFF00000000) | np.arange(len(ids), dtype=np.uint64)
    size, wanted = 1, min_bytes - gram + 1
    while size < wanted:
        later = min(size, wanted - size)
        lowest = np.minimum(lowest[:len(lowest) - later], lowest[later:])
        size += later
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    return start, np.append(start[1:], len(anchor)) - 1, ids[anchor[start]]


def _sent(bucket: np.ndarray, content: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort; equal rows but the first go anywhere, so no bucket gets them all."""
    order = np.lexsort((content, bucket))
    same = (bucket[order][1:] == bucket[order][:-1]) & (content[order][1:] == content[order][:-1])
    state = np.zeros(len(order), np.int8)
    state[order[:-1][same]] = FIRST_OF_EQUALS
    state[order[1:][same]] = EQUAL
    slot = np.where(state == EQUAL, _mixed(bucket, np.arange(len(bucket), dtype=np.uint64)), bucket)
    columns = [slot.view(np.int64), content.view(np.int64), state, *rest]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      ["slot", "content", "state", "row", "start", "stop"][:len(columns)])


def _find_runs(min_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            for row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                if len(data) < min_bytes:
                    continue
                start, stop, bucket = runs(data, min_bytes)
                content = np.fromiter(
                    (xxhash.xxh3_64_intdigest(data[a:b + min_bytes])
                     for a, b in zip(start.tolist(), stop.tolist(), strict=True)), np.uint64, len(start))
                held.append((bucket, content, np.full(len(start), row),
                             start.astype(np.int32), stop.astype(np.int32)))
                n_held += len(start)
                if n_held >= LOCAL_ROWS:
                    yield _sent(*map(np.concatenate, zip(*held, strict=True)))
                    held, n_held = [], 0
        if held:
            yield _sent(*map(np.concatenate, zip(*held, strict=True)))
    return find


def _equal_neighbours(slot: np.ndarray, content: np.ndarray, state: np.ndarray):
    """Which sorted rows have an equal one, and where a new bucket or content begins."""
    new_slot = np.append(True, slot[1:] != slot[:-1])
    new = new_slot | np.append(True, content[1:] != content[:-1])
    repeated = (state != ALONE) | ~new
    repeated[:-1] |= ~new[1:]
    return repeated, new, new_slot


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """The sorted rows, which of them have an equal one, and which stand for open contents.

    The columns are slot, content, state and others. A bucket with several contents
    leaves each of them open, and one row stands for it. Rows are judged as they come:
    only the last one is held back, until it is known whether the next one equals it.
    """
    last, divided = None, False  # whether the last row's bucket has shown a second content
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy() for column in batch.columns]
        if last:
            columns = [np.concatenate(pair) for pair in zip(last, columns, strict=True)]
        slot, content, state, *rest = columns
        repeated, new, new_slot = _equal_neighbours(slot, content, state)
        bucket, is_open = np.cumsum(new_slot), new & ~new_slot
        # The first content of a bucket becomes open with the second one.
        second = np.flatnonzero(is_open)[np.diff(bucket[is_open], prepend=int(divided)) != 0]
        divided = bool(is_open[bucket == bucket[-1]].any()) or divided and bucket[-1] == 1
        is_open[second - 1] = True
        last = [column[-1:] for column in (slot, content, np.where(repeated, EQUAL, ALONE).astype(np.int8), *rest)]
        repeated[-1] = False
        yield rest, repeated, is_open
    if last:
        yield last[3:], last[2] != ALONE, np.array([False])


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rest, repeated, is_open in _judged(batches):
        kind = np.repeat(np.array([REPEATED, OPEN], np.int8), [repeated.sum(), is_open.sum()])
        columns = [np.concatenate([c[repeated], c[is_open]]) for c in rest]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kind, *columns)],
                                         ["kind", "row", "start", "stop"])


def _find_strings(min_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            for row, text, is_open in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode() if is_open else b""
                for start, stop in map(_start_and_stop, is_open or ()):
                    ids = bucket_ids(data[start:stop + min_bytes], min_bytes)
                    held.append((ids, np.full(len(ids), row),
                                 np.arange(start, stop + 1, dtype=np.int32)))
                    n_held += len(ids)
                if n_held >= LOCAL_ROWS:
                    ids, *rest = map(np.concatenate, zip(*held, strict=True))
                    yield _sent(ids, np.zeros_like(ids), *rest).drop_columns(["content"])
                    held, n_held = [], 0
        if held:
            ids, *rest = map(np.concatenate, zip(*held, strict=True))
            yield _sent(ids, np.zeros_like(ids), *rest).drop_columns(["content"])
    return find


def _judge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slot, state, row, start in whole_groups(batches, 1):
        repeated, *_ = _equal_neighbours(slot, np.zeros_like(slot), state)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[repeated]) for c in (row, start, start)], ["row", "start", "stop"])


def _start_and_stop(run: int) -> tuple[int, int]:
    return run >> 32, run & 0xFFFFFFFF


def _spans(found: list[int] | None, min_bytes: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that repeated strings cover."""
    spans: list[list[int]] = []
    for start, last in map(_start_and_stop, sorted(found or ())):
        stop = last + min_bytes
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return [(start, stop) for start, stop in spans]


def _on_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the characters that they cover in part."""
    found = []
    for start, stop in spans:
        while start < stop and data[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        if start < stop:
            found.append((start, stop))
    return found


def remove_repeated(docs: DataFrame, min_bytes: int = 200, text: str = "text",
                    whole_characters: bool = False, from_files: bool = False) -> DataFrame:
    """The rows with kept (binary: the bytes of ``text`` that stay) and removed (spans).

    Each byte that lies in a string of ``min_bytes`` bytes which also starts elsewhere
    in the corpus, the same text included, is removed; texts are judged as they come,
    in UTF-8. removed is an array of (start, stop) in bytes. With ``whole_characters``,
    a character that is covered in part stays, so kept is text. A null text counts as
    empty. Columns named kept or removed are replaced, others stay as they are.
    Repeated rows repeat each other's text. An empty table gives an empty result.

    ``docs`` is read several times, and rows are known by their places in the files.
    Say ``from_files`` if it comes straight from Parquet files; other tables are
    written to the shared folder first.
    """
    if min_bytes < 2 * FIRST:
        raise ValueError(f"min_bytes must be at least {2 * FIRST}")
    docs = docs if from_files else cut_lineage(docs, "documents")
    marked = tables.with_row_numbers(docs, "__row")
    texts = marked.select(F.col("__row").alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    found = (texts.mapInArrow(_find_runs(min_bytes), "slot long, content long, state byte, "
                                                     "row long, start int, stop int")
             .repartition("slot").sortWithinPartitions("slot", "content")
             .mapInArrow(_judge_runs, "kind byte, row long, start int, stop int"))
    found = cut_lineage(found, "runs")
    # Spark deletes the shuffle files behind a stored table once the JVM has noticed that
    # nothing refers to them. Asking it now keeps them from piling up with those to come.
    docs.sparkSession._jvm.System.gc()

    run = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")  # one number takes less room
    is_open = found.where(F.col("kind") == OPEN).groupBy("row").agg(F.collect_list(run).alias("open"))
    strings = (texts.join(is_open, "row").select("row", "text", "open")
               .mapInArrow(_find_strings(min_bytes), "slot long, state byte, row long, start int")
               .repartition("slot").sortWithinPartitions("slot")
               .mapInArrow(_judge_strings, "row long, start int, stop int"))
    covered = (found.where(F.col("kind") == REPEATED).select("row", "start", "stop").union(strings)
               .groupBy("row").agg(F.collect_list(run).alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for whole, strings_found in zip(batch.column(text).to_pylist(),
                                            batch.column("__found").to_pylist(), strict=True):
                data, spans = (whole or "").encode(), _spans(strings_found, min_bytes)
                if whole_characters:
                    spans = _on_characters(data, spans)
                ends = [0, *(end for span in spans for end in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            rest = batch.drop_columns(["__found"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
                [*rest.schema.names, "kept", "removed"])

    own = [c for c in docs.columns if c not in ("kept", "removed")]
    covered = covered.withColumnsRenamed({"row": "__row", "found": "__found"})
    joined = (marked.join(covered, "__row", "left")
              .select(*own, "__found"))
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*own).schema)
    return joined.mapInArrow(cut, columns + "kept binary, removed array<struct<start:int,stop:int>>")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur elsewhere."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeated(docs, from_files=True).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
