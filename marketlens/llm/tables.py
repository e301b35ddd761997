"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a row's number that tell its place in the file.
_PLACE_BITS = 40


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Human judgements of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched web page: page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector: vec_id, embedding, label."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per turn of a conversation: conv_id, turn, role, text."""
    return spark.read.parquet(f"{folder}/conversations.parquet")


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """A table that comes straight from Parquet files, with a unique number for each row.

    A number is made of the file's place among the sorted paths and the row's place in
    the file. Each reading therefore finds the same numbers, however Spark splits the files.
    """
    path = F.col("_metadata.file_path")
    paths = sorted(r["path"] for r in rows.select(path.alias("path")).distinct().collect())
    files = rows.sparkSession.createDataFrame(list(enumerate(paths)), "__file long, __path string")
    number = F.shiftleft("__file", _PLACE_BITS) + F.col("__place")
    return (rows.select("*", path.alias("__path"), F.col("_metadata.row_index").alias("__place"))
            .join(F.broadcast(files), "__path")
            .select(*rows.columns, number.alias(name)))
