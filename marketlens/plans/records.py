"""Audits of the raw export: profiles, previews, rule checks, label variants and repeats.

Repeated-record logic is aggregation, never a window over the group: a group
of identical copies (or the shared guest account) may hold a large share of all
rows, and partial aggregation collapses it on the executors before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import in_closed_range, written_date
from marketlens.operators.categories import (
    cardinality_estimate,
    label_variants,
    unite_label_variants,
)
from marketlens.operators.columns import mask_ranges
from marketlens.operators.profile import missing_patterns, preview
from marketlens.sources import tables
from marketlens.sources.tables import ATTRIBUTES, IMPLAUSIBLE_RANGES, LABEL_COLUMNS


def dedupe_records(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per group of rows equal in ``columns`` (nulls equal), keeping the smallest key."""
    return df.groupBy(*columns).agg(F.min(key).alias(key)).select(key, *columns)


def duplicate_ids(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """IDs with two or more records: ``n_records`` and ``n_versions`` (distinct records)."""
    versions = df.groupBy(id_col, *[c for c in columns if c != id_col]).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy(id_col)
        .agg(F.sum("copies").cast("bigint").alias("n_records"),
             F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .filter(F.col("n_records") >= 2)
    )


def rule_violations(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record and broken rule, before any cleaning."""
    id_lo, id_hi = IMPLAUSIBLE_RANGES["ID"]
    inc_lo, inc_hi = IMPLAUSIBLE_RANGES["Income"]
    label_missing = F.lit(False)
    for c in LABEL_COLUMNS:
        label_missing = label_missing | F.col(c).isNull()
    rules = F.array(
        F.when(label_missing, F.lit("label_missing")),
        F.when(F.col("Income").isNull(), F.lit("income_missing")),
        F.when(in_closed_range(F.col("Income"), inc_lo, inc_hi), F.lit("income_masked")),
        F.when(in_closed_range(F.col("ID"), id_lo, id_hi), F.lit("id_masked")),
    )
    return df.select(key, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


# ---------------------------------------------------------------------------
# Query functions
# ---------------------------------------------------------------------------


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 records with the smallest record_id, values as stored."""
    return preview(tables.campaign_raw(spark, data_dir), n, order_by=["record_id"])


def validate_campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that will be masked, lack an income, or lack a label."""
    raw = tables.campaign_raw(spark, data_dir).select("record_id", "ID", "Income", *LABEL_COLUMNS)
    return rule_violations(raw)


def missing_together_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer fields are missing together once implausible values are blanked out."""
    return missing_patterns(mask_ranges(tables.campaign_raw(spark, data_dir), IMPLAUSIBLE_RANGES))


def label_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that differ only by case or surrounding white space."""
    raw = tables.campaign_raw(spark, data_dir).select(*LABEL_COLUMNS)
    return label_variants(raw, LABEL_COLUMNS)


def standardize_customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with one spelling for each education and marital status, and real enrolment dates."""
    raw = tables.campaign_raw(spark, data_dir)
    united = unite_label_variants(raw, ["Education", "Marital_Status"])
    return united.withColumn("Dt_Customer", written_date(F.col("Dt_Customer")))


def category_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct labels per label column, from mergeable sketches."""
    raw = tables.campaign_raw(spark, data_dir).select(*LABEL_COLUMNS)
    return cardinality_estimate(raw, LABEL_COLUMNS)


def duplicate_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers on two or more records, with their number of distinct versions."""
    raw = tables.campaign_raw(spark, data_dir)
    return duplicate_ids(raw, "ID", ATTRIBUTES)


def dedupe_campaign_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records dropped, keeping the first exported copy."""
    raw = tables.campaign_raw(spark, data_dir)
    return dedupe_records(raw, "record_id", ATTRIBUTES)
