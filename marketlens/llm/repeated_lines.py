"""Removal of lines that stand in several documents, which can be taken back.

An index remembers which document holds which line, so a document that is added or
deleted later changes exactly the lines that it should: when the first document with a
line goes, the next one gets its line back. The index has three tables:

- references: each line of each document, as a 128-bit digest;
- counts: for each line the exact number of its references, and its first document;
- filters: a cuckoo filter over the counted lines for each shard of them.

A new load asks the filters first. Most lines are new, and what a filter does not know is
surely not counted yet, so only the others are looked up in the counts. A deletion takes
lines that nobody holds any more out of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.cuckoo_filter import GOOD_SIZE, CuckooFilter
from marketlens.session import cut_lineage, fresh_workspace

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """The digest by which lines are compared: without white space around them, A-Z in lower case.

    A line of fewer characters has none and is never removed.
    """
    line = line.strip(_WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def _references(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """line and doc for each different line of each row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, row = [], []
            for n, whole in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line, min_chars) for line in whole.split("\n")} - {None}
                lines.extend(own)
                row.extend([n] * len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch.column(0).take(pa.array(row, pa.int64()))], ["line", "doc"])

    rows = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(read, f"line binary, doc {rows.schema['doc'].dataType.simpleString()}")


def _counted(references: DataFrame) -> DataFrame:
    """Number and first document of each line; partial sums spare the shuffle a common line's rows."""
    return references.groupBy("line").agg(F.count("*").alias("n"), F.min("doc").alias("first_doc"))


def _filtered(lines: DataFrame, filters: DataFrame, shards: int, change: str) -> DataFrame:
    """Bring the filters up to date: shard and filter for each shard with lines or a filter.

    ``change`` is "add", "forget", or "add unknown": then lines that a filter already knows are left
    as they are and returned too, in the column line.
    """

    def update(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        members = CuckooFilter(held["filter"].iloc[0] if len(held) else None)
        hashes = np.frombuffer(b"".join(new["line"]), np.int64)[::2]
        known = members.contains(hashes) & (change == "add unknown")
        if change == "forget":
            members.remove(hashes)
        else:
            members.add(hashes[~known])
        shard = (new if len(new) else held)["shard"].iloc[0]
        return pd.DataFrame({"shard": shard, "line": [None, *new["line"][known]],
                             "filter": [members.prints.tobytes(), *[None] * known.sum()]})

    sharded = lines.select("line", F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard"))
    return cut_lineage(sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        update, "shard long, line binary, filter binary"), "filters")


def _only_filters(found: DataFrame) -> DataFrame:
    return found.where("filter is not null").select("shard", "filter")


@dataclass(frozen=True)
class LineIndex:
    """The lines of a corpus and who holds them, as tables in a folder.

    Each change writes a new index to another folder and leaves the old one as it is, so a job that
    fails loses nothing and a change can be taken back.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str, min_chars: int) -> LineIndex:
        read = lambda name: spark.read.parquet(f"{folder}/{name}")
        return cls(read("references"), read("counts"), read("filters"), min_chars)

    @classmethod
    def create(cls, docs: DataFrame, folder: str, min_chars: int = 10, key: str = "doc_id",
               text: str = "text") -> LineIndex:
        """An index of some documents; lines of fewer than ``min_chars`` characters are left out."""
        nothing = _references(docs.limit(0), key, text, min_chars)
        filters = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        return cls(nothing, _counted(nothing), filters, min_chars).insert(docs, folder, key, text)

    def insert(self, docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> LineIndex:
        """The index with more documents, which it must not hold yet; written to a new ``folder``."""
        new = cut_lineage(_references(docs, key, text, self.min_chars), "references")
        load = cut_lineage(_counted(new), "load")
        shards, filters = self.filters.count(), self.filters
        wanted = max(1, (1 << (self.counts.count() + load.count()).bit_length()) // GOOD_SIZE)
        if wanted > shards:
            shards, filters = wanted, _only_filters(_filtered(self.counts, filters.limit(0), wanted, "add"))
        found = _filtered(load, filters, shards, "add unknown")
        filters = _only_filters(found)
        known = found.where("line is not null").select("line")
        mistaken = known.join(self.counts, "line", "left_anti")
        if not mistaken.isEmpty():
            filters = _only_filters(_filtered(mistaken, filters, shards, "add"))
        both = self.counts.join(known, "line", "left_semi").union(load.join(known, "line", "left_semi"))
        both = both.groupBy("line").agg(F.sum("n").alias("n"), F.min("first_doc").alias("first_doc"))
        counts = self.counts.union(load).join(known, "line", "left_anti").union(both)
        return self._written(folder, self.references.union(new), counts, filters)

    def delete(self, documents: DataFrame, folder: str, key: str = "doc_id") -> LineIndex:
        """The index without the documents whose keys are given; written to a new ``folder``."""
        gone = F.col("doc").eqNullSafe(F.col("__key"))
        keys = documents.select(F.col(key).alias("__key")).distinct()
        left = self.references.join(keys, gone, "left_anti")
        touched = cut_lineage(self.references.join(keys, gone, "left_semi").select("line").distinct(), "touched")
        recounted = cut_lineage(_counted(left.join(touched, "line", "left_semi")), "recounted")
        forgotten = touched.join(recounted, "line", "left_anti")
        filters = _filtered(forgotten, self.filters, self.filters.count(), "forget")
        counts = self.counts.join(touched, "line", "left_anti").union(recounted)
        return self._written(folder, left, counts, _only_filters(filters))

    def _written(self, folder: str, references: DataFrame, counts: DataFrame, filters: DataFrame) -> LineIndex:
        for name, table in (("references", references), ("counts", counts), ("filters", filters)):
            table.write.parquet(f"{folder}/{name}")
        return self.open(references.sparkSession, folder, self.min_chars)

    def without_repeats(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Indexed documents with ``text`` as it is without the lines that an earlier document holds.

        Adds n_lines (before) and n_dropped; columns of these names are replaced, others stay.
        """
        repeated = self.counts.where("n > 1").select("line", "first_doc")
        # Documents are always shuffled here, whatever the number of dropped lines; Spark splits
        # the rows of a very common line.
        dropped = (self.references.join(repeated.hint("merge"), "line")
                   .where(~F.col("doc").eqNullSafe(F.col("first_doc")))
                   .groupBy("doc").agg(F.collect_set("line").alias("__dropped"))
                   .withColumnRenamed("doc", "__doc"))
        own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        joined = docs.select(*own).join(dropped.hint("merge"), F.col(key).eqNullSafe(F.col("__doc")), "left")
        min_chars = self.min_chars

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept, n_lines, n_dropped = [], [], []
                for whole, drop in zip(batch.column(text).to_pylist(), batch.column("__dropped").to_pylist(),
                                       strict=True):
                    lines = (whole or "").split("\n")
                    if drop:
                        drop = set(drop)
                        left = [line for line in lines if line_key(line, min_chars) not in drop]
                        whole = "\n".join(left)
                    kept.append(whole)
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(left) if drop else 0)
                rest = batch.drop_columns(["__dropped"])
                rest = rest.set_column(own.index(text), text, pa.array(kept, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    [*own, "n_lines", "n_dropped"])

        columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*own).schema)
        return joined.select(*own, "__dropped").mapInArrow(cut, columns + "n_lines long, n_dropped long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The documents without the lines that a document with a smaller ``key`` holds too.

    Lines are compared without ASCII white space around them and with A-Z in lower case; those of
    fewer than ``min_chars`` characters stay, and so do repeats within a document. Adds n_lines
    (before) and n_dropped. A null text stays null and counts as one empty line. Rows with equal
    keys are one document; those without a key are one that comes last. An empty table gives an
    empty result.
    """
    index = LineIndex.create(docs, fresh_workspace(docs.sparkSession, "lines"), min_chars, key, text)
    return index.without_repeats(docs, key, text)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that stand in an earlier one."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
