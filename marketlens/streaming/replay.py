"""Stored tables replayed through the continuous jobs, to fill their results from history.

The rows land as files in the order of their arrival. The job runs to the end of the
first half, stops, and resumes from its recorded progress with the second half.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.models import LinearModel
from marketlens.plans.cleaning import Dictionaries, cleaned_campaign
from marketlens.plans.modelling import linear_education_model
from marketlens.session import fresh_workspace
from marketlens.sources import tables
from marketlens.sources.tables import LABEL_COLUMNS
from marketlens.streaming import jobs

# A part of the customer table that one task merges.
CUSTOMERS_PER_BUCKET = 1_000_000


def halves_by_time(rows: DataFrame, time: str) -> list[DataFrame]:
    """The earlier and the later rows, each in ranges of time; about as many on either side."""
    seconds = F.col(time).cast("double")
    middle = rows.select(seconds.alias("t")).approxQuantile("t", [0.5], 0.01)
    is_early = seconds < F.lit(middle[0] if middle else 0.0)
    return [half.repartitionByRange(time) for half in (rows.where(is_early), rows.where(~is_early))]


def halves_by_file(lines: DataFrame) -> list[DataFrame]:
    """Two sets of export files; all lines of a file land together."""
    is_early = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    return [half.repartition("file_name") for half in (lines.where(is_early), lines.where(~is_early))]


def replay(name: str, halves: list[DataFrame],
           start: Callable[[DataFrame, jobs.StreamPaths], StreamingQuery],
           files_per_batch: int | None = 4) -> jobs.StreamPaths:
    """Run a job over the halves with a restart in between; returns where its results are.

    Files of one half arrive in any order. A job that depends on the order takes each half as
    one batch, with None for ``files_per_batch``.
    """
    spark = halves[0].sparkSession
    root = fresh_workspace(spark, name)
    paths = jobs.StreamPaths(f"{root}/out", f"{root}/checkpoint")
    for half in halves:
        half.write.mode("append").parquet(f"{root}/landing")
        stream = jobs.file_stream(spark, f"{root}/landing", half.schema, files_per_batch)
        start(stream, paths).awaitTermination()
    return paths


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the change feed have held a null so far."""
    halves = halves_by_time(tables.campaign_updates(spark, data_dir), "received_at")
    paths = replay("null_profile", halves, jobs.null_profile_stream)
    return spark.read.parquet(paths.table("profile"))


def stream_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dictionaries of the export, with an index for each label that changes bring."""
    dictionary = Dictionaries.learn(tables.campaign_raw(spark, data_dir)).table
    halves = halves_by_time(tables.campaign_updates(spark, data_dir), "received_at")
    paths = replay("category_dictionary", halves, lambda stream, paths: jobs.category_dictionary_stream(
        dictionary, stream, LABEL_COLUMNS, paths), files_per_batch=None)
    return jobs.read_labels(spark, paths)


def stream_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table, kept current while changes arrive."""
    raw = tables.campaign_raw(spark, data_dir)
    halves = halves_by_time(tables.campaign_updates(spark, data_dir), "received_at")
    buckets = max(jobs.CUSTOMER_BUCKETS, raw.count() // CUSTOMERS_PER_BUCKET)
    paths = replay("customer_updates", halves, lambda stream, paths: jobs.customer_updates_stream(
        raw, stream, paths, buckets=buckets))
    return jobs.read_customers(spark, paths)


def _ingested(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    halves = halves_by_file(tables.export_lines(spark, data_dir))
    paths = replay("export_lines", halves, jobs.ingest_lines_stream)
    return spark.read.parquet(paths.table(table)).drop("batch")


def stream_ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows of export files, ingested as they land."""
    return _ingested(spark, data_dir, "accepted")


def stream_quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of export files that could not be parsed, listed as the files land."""
    return _ingested(spark, data_dir, "quarantine")


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes, cleaned as they arrive against the cleaned export.

    Each batch reads all donors, so each half of the history is one batch.
    """
    dictionaries = Dictionaries.learn(tables.campaign_raw(spark, data_dir))
    cleaned = cleaned_campaign(spark, data_dir)
    halves = halves_by_time(tables.campaign_updates(spark, data_dir), "received_at")
    paths = replay("clean_updates", halves, lambda stream, paths: jobs.clean_updates_stream(
        stream, dictionaries, cleaned, paths), files_per_batch=None)
    return spark.read.parquet(paths.table("cleaned")).drop("batch")


def stream_score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospects, scored as requests arrive by a model that is fitted and saved beforehand."""
    dictionaries = Dictionaries.learn(tables.campaign_raw(spark, data_dir))
    model_path = fresh_workspace(spark, "education_model")
    linear_education_model(cleaned_campaign(spark, data_dir)).save(spark, model_path)
    model = LinearModel.load(spark, model_path)
    halves = halves_by_time(tables.prospects(spark, data_dir), "requested_at")
    paths = replay("prospects", halves, lambda stream, paths: jobs.score_prospects_stream(
        stream, dictionaries, model, paths))
    return spark.read.parquet(paths.table("scores")).drop("batch")
