"""Continuous jobs on Structured Streaming, exactly once across restarts.

Each job takes a streaming DataFrame (any source: files landing in a folder,
a message bus) and two paths: where results go and where Spark records
progress. Progress and operator state live in the checkpoint folder, so a
restarted query resumes after the last committed micro-batch. Every batch
writes to a folder named after its batch id, replacing it, so a batch that is
replayed after a failure overwrites its own output instead of adding to it.

Repeated deliveries of a change carry its receive time, so a batch compares its
changes with what other batches wrote for the same days, however late it comes. The
latest change per customer is a streaming ``max`` aggregation keyed by customer
(state partitioned by key, one row per customer), and the null profile is a
global streaming aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import normalized_op
from marketlens.operators.donor_blocks import donor_blocks
from marketlens.operators.knn import TileSizes
from marketlens.operators.models import LinearModel
from marketlens.operators.running_totals import running_totals
from marketlens.plans.cleaning import Dictionaries
from marketlens.plans.modelling import prospect_scores
from marketlens.plans.updates import (
    MERGED_COLUMNS,
    impute_changes,
    latest_export_rows,
)
from marketlens.session import cut_lineage, is_complete
from marketlens.sources.export_lines import parse_export_lines
from marketlens.sources.tables import ATTRIBUTES, IMPUTE_COLUMNS

# Parts of the customer table, at least.
CUSTOMER_BUCKETS = 64
_ATTRS_BUT_ID = [c for c in ATTRIBUTES if c != "ID"]


@dataclass
class StreamPaths:
    """Output folder and progress (checkpoint) folder of one continuous job."""

    output: str
    checkpoint: str

    def batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.output.rstrip('/')}/{name}/batch={batch_id}"

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files landing in a folder, as a stream.

    A micro-batch takes a bounded number of files, or with None all that have landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, paths: StreamPaths, handler, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, paths: StreamPaths, name: str,
                 schema: T.StructType | str) -> DataFrame:
    """Everything the committed batches wrote under ``name`` (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(paths.table(name))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------------------
# Running null profile of the change feed
# ---------------------------------------------------------------------------


def null_profile_stream(changes: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Keep, per column, whether any row received so far held a null.

    A global streaming aggregate in complete mode; each batch replaces the
    one-row profile table, and the aggregate state survives restarts.
    """
    profile = changes.agg(*[
        F.bool_or(F.col(c).isNull()).alias(c) for c in changes.columns
    ])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.table("profile"))

    return _start(profile, paths, handle, mode="complete", available_now=available_now)


# ---------------------------------------------------------------------------
# Label dictionaries that grow with the change feed
# ---------------------------------------------------------------------------

LABELS_SCHEMA = ("column_name string, label string, label_index int, first_seen timestamp, "
                 "batch bigint")


def category_dictionary_stream(dictionary: DataFrame, changes: DataFrame, columns: list[str],
                               paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Give new labels of ``columns`` an index as they arrive; an index never changes once given.

    The table starts with ``dictionary`` (column_name, label, label_index). Each batch adds
    the labels of upserts that the table lacks, numbered on in the order of their first change
    by ``received_at``, then ``change_id``. Batches must come in the order of ``received_at``.
    A batch that is replayed looks only at labels of batches before it, so it gives the same
    indices again. `read_labels` gives the current table.
    """
    spark = changes.sparkSession
    initial = paths.batch_folder("labels", -1)
    if not is_complete(spark, initial):
        (dictionary.select("column_name", "label", "label_index",
                           F.lit(None).cast("timestamp").alias("first_seen"))
         .write.mode("overwrite").parquet(initial))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, paths, "labels", LABELS_SCHEMA).where(F.col("batch") < batch_id)
        labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))
                           for c in columns])
        arrived = (batch.where(normalized_op(F.col("op")) == "upsert")
                   .select("received_at", "change_id", F.inline(labels)).where("label is not null")
                   .groupBy("column_name", "label")
                   .agg(F.min(F.struct("received_at", "change_id")).alias("first")))
        new = (arrived.join(known, ["column_name", "label"], "left_anti")
               .select("column_name", "label", "first.*", F.lit(1).alias("one")))
        placed = running_totals(new, "column_name", [F.col("received_at"), F.col("change_id"), F.col("label")],
                                {"place": "one"})
        last = known.groupBy("column_name").agg(F.max("label_index").alias("last"))
        index = F.coalesce("last", F.lit(-1)) + F.col("place")
        (placed.join(F.broadcast(last), "column_name", "left")
         .select("column_name", "label", index.cast("int").alias("label_index"),
                 F.col("received_at").alias("first_seen"))
         .write.mode("overwrite").parquet(paths.batch_folder("labels", batch_id)))

    return _start(changes, paths, handle, available_now=available_now)


def read_labels(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The label dictionaries as of the last batch; ``first_seen`` is null for those of the start."""
    return read_batches(spark, paths, "labels", LABELS_SCHEMA).drop("batch")


# ---------------------------------------------------------------------------
# Customer table maintained from the change feed
# ---------------------------------------------------------------------------


def customer_updates_stream(raw: DataFrame, changes: DataFrame, paths: StreamPaths,
                            available_now: bool = True, buckets: int = CUSTOMER_BUCKETS) -> StreamingQuery:
    """Merge the change feed into the customer table as changes arrive.

    The target starts as the export's latest row per customer (written once, and
    anew if an earlier start was cut off). After each batch, `read_customers` gives
    the current table.
    Spark keeps, per customer, the newest change seen so far (by
    ``changed_at`` then ``change_id``); each batch writes the customers whose
    newest change moved. A late change older than the one applied never wins,
    repeated deliveries change nothing, and a newest delete stays a delete.

    All tables lie in ``buckets`` parts by customer, and a batch reads and writes only those
    that hold its customers. The number stays the same across restarts; each part should fit a task.
    """
    spark = raw.sparkSession
    bucket = F.pmod(F.xxhash64("ID"), F.lit(buckets)).cast("int")
    if not is_complete(spark, paths.table("initial")):
        _write_buckets(latest_export_rows(raw).withColumn("bucket", bucket), paths.table("initial"))
    if not is_complete(spark, paths.table("customers")):
        _write_buckets(merged_customers(raw, paths), paths.table("customers"))
    effective = changes.withColumn("op", normalized_op(F.col("op"))).filter(
        F.col("op").isin("upsert", "delete")
    )
    newest = effective.groupBy("ID").agg(
        F.max(F.struct("changed_at", "change_id", "op", *_ATTRS_BUT_ID)).alias("w")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = paths.batch_folder("newest", batch_id)
        moved = batch.select("ID", "w.*").withColumn("bucket", bucket)
        _write_buckets(moved, written)
        touched = [r.bucket for r in spark.read.schema(moved.schema).parquet(written)
                   .select("bucket").distinct().collect()]
        if touched:
            _write_buckets(merged_customers(raw, paths, touched), paths.table("customers"), "dynamic")

    return _start(newest, paths, handle, mode="update", available_now=available_now)


def _write_buckets(rows: DataFrame, table: str, replaced: str = "static") -> None:
    """Write a table by bucket, in place of the earlier one or, with "dynamic", of the same buckets."""
    (rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
     .option("partitionOverwriteMode", replaced).parquet(table))


def read_customers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The customer table as of the last batch."""
    return spark.read.parquet(paths.table("customers")).where("not deleted").drop("deleted", "bucket")


def merged_customers(raw: DataFrame, paths: StreamPaths, buckets: list[int] | None = None) -> DataFrame:
    """Initial rows, overridden by the newest change per customer, in the given buckets or all.

    ``deleted`` marks deleted customers.
    """
    spark = raw.sparkSession
    attributes = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw.select(ATTRIBUTES).schema)
    initial = spark.read.schema(f"{attributes}, bucket int").parquet(paths.table("initial"))
    newest = read_batches(spark, paths, "newest", f"{attributes}, changed_at timestamp, change_id bigint, "
                                                  "op string, batch bigint, bucket int")
    if buckets is not None:
        initial, newest = (df.where(F.col("bucket").isin(buckets)) for df in (initial, newest))
    winners = newest.groupBy("bucket", "ID").agg(
        F.max(F.struct("changed_at", "change_id", "op", *_ATTRS_BUT_ID)).alias("w")
    ).select("bucket", "ID", "w.*")
    kept = initial.join(winners, ["bucket", "ID"], "left_anti").select(
        *ATTRIBUTES, F.lit(None).cast("timestamp").alias("changed_at"), F.lit(False).alias("deleted"), "bucket")
    changed = winners.select(*MERGED_COLUMNS, (F.col("op") == "delete").alias("deleted"), "bucket")
    return kept.unionByName(changed)


# ---------------------------------------------------------------------------
# Export files ingested as they land
# ---------------------------------------------------------------------------


def ingest_lines_stream(lines: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Parse export files as they land; append accepted rows and the quarantine per batch.

    A file arrives whole within one batch, so its header is always present.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_export_lines(batch)
        parsed.accepted.write.mode("overwrite").parquet(paths.batch_folder("accepted", batch_id))
        parsed.rejected.write.mode("overwrite").parquet(
            paths.batch_folder("quarantine", batch_id))

    return _start(lines, paths, handle, available_now=available_now)


# ---------------------------------------------------------------------------
# Changes cleaned against the cleaned export
# ---------------------------------------------------------------------------


def clean_updates_stream(changes: DataFrame, dictionaries: Dictionaries, cleaned: DataFrame,
                         paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clean upserts as they arrive; a repeated delivery of a change is cleaned once.

    Dictionaries and donor rows are fixed before the stream starts. A change is
    never too late: its copies share ``received_at``, so each batch leaves out the
    changes that other batches wrote for the same days.
    """
    spark = changes.sparkSession
    blocks = donor_blocks(cleaned, IMPUTE_COLUMNS, IMPUTE_COLUMNS, TileSizes().donors)
    written = T.StructType([T.StructField("change_id", T.LongType()),
                            T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", F.to_date("received_at"))
        days = [r.day for r in batch.select("day").distinct().collect()]
        earlier = read_batches(spark, paths, "changes", written).where(
            (F.col("batch") != batch_id) & F.col("day").isin(days))
        new = (batch
               .join(earlier.drop("batch"), ["change_id", "day"], "left_anti"))
        new = cut_lineage(new, "new_changes")
        impute_changes(new, dictionaries, cleaned, blocks=blocks).write.mode("overwrite").parquet(
            paths.batch_folder("cleaned", batch_id))
        new.select("change_id", "day").distinct().write.mode("overwrite").partitionBy("day").parquet(
            paths.batch_folder("changes", batch_id))

    return _start(changes, paths, handle, available_now=available_now)


# ---------------------------------------------------------------------------
# Prospects scored as requests arrive
# ---------------------------------------------------------------------------


def score_prospects_stream(prospects: DataFrame, dictionaries: Dictionaries,
                           model: LinearModel, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Score prospects with a model fixed before the stream; late requests score like any other."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        prospect_scores(batch, dictionaries, model).write.mode("overwrite").parquet(
            paths.batch_folder("scores", batch_id))

    return _start(prospects, paths, handle, available_now=available_now)
