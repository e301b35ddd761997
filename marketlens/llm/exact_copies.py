"""Exact de-duplication by sorting the normalised content.

Spark samples splitters and range-partitions the rows by the beginning of their
normalised text, and by a slice number among texts that begin alike. An external
sort then places equal texts next to each other, where neighbours are compared in
full. Equal texts share a slice, but for a text that many rows share: its rows go to
all slices, each is sorted and reduced by itself, and the results are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.session import cut_lineage

_WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A text is dealt out in slices if it has at least one in so many of all rows.
FREQUENT_SHARE = 1000
#: Slices among which texts that begin alike are dealt: so many, or one for so many of all rows.
SLICES, SLICE_ROWS = 64, 1_000_000
#: Characters of a text's beginning that a splitter holds.
SPLITTER_CHARS = 32


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row the group of rows with the same text, white space aside.

    Columns: ``key``, keep_id (the row that stays: most characters in the original
    text, then smallest key), group_size, kept, and text_sha256 of the normalised
    text. Null and empty texts are equal. Rows that repeat the key that stays are
    all marked as kept; a null key sorts last. Other columns are left out, and an
    empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                       without_white_space(F.col(text)).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))

    # At most FREQUENT_SHARE digests have such a share of the rows, so this side stays small.
    counts = rows.groupBy("text_sha256").agg(F.count("*").alias("n"))
    total = docs.count()
    frequent = (counts.where(F.col("n") * FREQUENT_SHARE >= total).where("n > 1")
                .select("text_sha256", F.lit(True).alias("frequent")))
    sliced = rows.join(F.broadcast(frequent), "text_sha256", "left").withColumn(
        "slice", F.pmod(F.when(F.col("frequent"), F.xxhash64("key"))
                        .otherwise(F.xxhash64("text_sha256")), F.lit(max(SLICES, total // SLICE_ROWS))))
    sliced = sliced.withColumn("beginning", F.substring("content", 1, SPLITTER_CHARS))

    best_first = [F.desc("chars"), F.asc_nulls_last("key")]
    equal = Window.partitionBy("beginning", "slice", "content")
    found = (sliced.repartitionByRange("beginning", "slice")
             .withColumns({
                 "place": F.row_number().over(equal.orderBy(*best_first)),
                 "best": F.first(F.struct("chars", "key")).over(equal.orderBy(*best_first)),
             })
             .withColumn("size", F.count("*").over(equal)))
    # Of a frequent text, the first row of each slice keeps the content, to be compared again.
    found = cut_lineage(found.select(
        "key", "text_sha256", "frequent", "best", "size",
        F.when(F.col("frequent") & (F.col("place") == 1), F.col("content")).alias("content")),
        "copies")
    combined = (found.where("content is not null").groupBy("content")
                .agg(F.first("text_sha256").alias("text_sha256"), F.sum("size").alias("all_size"),
                     F.min(F.struct((-F.col("best.chars")).alias("chars"),
                                    F.col("best.key").isNull().alias("no_key"),
                                    F.col("best.key").alias("key"))).alias("all_best"))
                .drop("content"))
    keep = F.coalesce("all_best.key", "best.key")
    return (found.join(F.broadcast(combined), "text_sha256", "left")
            .select(F.col("key").alias(key), keep.alias("keep_id"),
                    F.coalesce("all_size", "size").alias("group_size"),
                    F.col("key").eqNullSafe(keep).alias("kept"), "text_sha256"))


def document_copies(spark, folder: str) -> DataFrame:
    """Which documents are copies of each other, and which one of each group stays."""
    return mark_copies(tables.documents(spark, folder))
