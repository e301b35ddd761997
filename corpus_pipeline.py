"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the source tables) and returns the rows
that go on; all but the last return the columns of documents. Each row is judged by
itself, whether its doc_id is null, repeated or neither. ``docs`` is a table read
straight from Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.exact_copies import mark_copies
from marketlens.llm.packing import pack
from marketlens.llm.pretokens import vocabulary_file
from marketlens.llm.repeated_passages import remove_repeated
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.toxicity import fit_toxicity, judged_texts
from marketlens.session import fresh_workspace

#: Documents with this score or more go.
TOXIC_SCORE = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique row number, and a unique key that sorts them by doc_id, nulls last."""
    rows = tables.with_row_numbers(docs, "__row")
    return rows.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                             F.col("__row").alias("row")))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for the rows whose numbers are in ``dropped``."""
    return keyed.join(dropped, "__row", "left_anti").drop("__row", "__key")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject."""
    model = fit_toxicity(docs, judged_texts(docs, tables.labels(spark, folder)))
    return docs.where(model.score("text") < TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, white space aside."""
    keyed = _keyed(docs)
    copies = mark_copies(keyed, key="__key").where("not kept")
    return _without(keyed, copies.select(F.col("__key.row").alias("__row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of nearly equal wording."""
    keyed = _keyed(docs)
    copies = near_duplicates(keyed, key="__key").where("__key.row != component_id.row")
    return _without(keyed, copies.select(F.col("__key.row").alias("__row")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur elsewhere."""
    text = F.when(F.col("text").isNotNull(), F.decode("kept", "UTF-8"))
    changed = remove_repeated(docs, whole_characters=True, from_files=True).withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2048 tokens, with their ids."""
    return pack(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is a table that the next one reads."""
    docs = tables.documents(spark, folder)
    place = fresh_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
