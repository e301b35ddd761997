"""Label dictionaries: frequency-rank indexing, one-hot encoding and label audits.

A label's index is its zero-based rank by row count descending, ties by label
ascending in code-point order; labels compare exactly as stored. One aggregation
counts the labels of all columns at once (partial aggregation map-side, so a hot
label never reaches a reducer as raw rows), and the dictionary is a DataFrame that
is joined back. Spark broadcasts it where it is small; otherwise adaptive execution
splits hot labels of the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import fold_label
from marketlens.operators.running_totals import running_totals
from marketlens.session import cut_lineage


def _stacked_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
        for c in columns
    ])
    return df.select(F.explode(entries).alias("e")).select("e.column_name", "e.label")


def label_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, label, n_rows)`` for every distinct label of each column, nulls included."""
    return _stacked_labels(df, columns).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def build_dictionary(df: DataFrame, columns: list[str], skip_nulls: bool = False) -> DataFrame:
    """``(column_name, label, n_rows, label_index)`` learned on every row of ``df``.

    A null label is an error, raised here before any index is used, unless
    ``skip_nulls``: then null labels take no rank and index to null.
    """
    counts = label_counts(df, columns)
    if skip_nulls:
        counts = counts.filter(F.col("label").isNotNull())
    dictionary = cut_lineage(_ranked(counts), "dictionary")
    nulls = dictionary.filter(F.col("label").isNull()).select("column_name").collect()
    if nulls:
        names = sorted(r["column_name"] for r in nulls)
        raise ValueError(f"null label in column(s) {names}; labels must be present to be indexed")
    return dictionary


def _ranked(counts: DataFrame) -> DataFrame:
    """The label counts with ``label_index``."""
    placed = running_totals(counts.withColumn("one", F.lit(1)), "column_name",
                            [F.desc("n_rows"), F.asc("label")], {"place": "one"})
    return placed.select("column_name", "label", "n_rows",
                         (F.col("place") - 1).cast("int").alias("label_index"))


def standard_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, label, standard)`` for labels that a more frequent spelling replaces.

    Labels with the same folded form are variants; the one on the most rows stands
    for all, of several the smallest.
    """
    counts = label_counts(df, columns).where("label is not null").withColumn(
        "folded", fold_label(F.col("label")))
    best = counts.groupBy("column_name", "folded").agg(
        F.min(F.struct((-F.col("n_rows")).alias("rank"), "label"))["label"].alias("standard"))
    return (counts.join(best, ["column_name", "folded"]).where("label != standard")
            .select("column_name", "label", "standard"))


def unite_label_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each variant spelling in ``columns`` replaced by its standard label."""
    standard = cut_lineage(standard_labels(df, columns), "standard_labels")
    out = df
    for column in columns:
        own = standard.where(F.col("column_name") == column).select(
            F.col("label").alias(column), F.col("standard").alias("__standard"))
        out = (out.join(own, column, "left")
               .withColumn(column, F.coalesce("__standard", column)).drop("__standard"))
    return out.select(*df.columns)


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of labels per column of a dictionary (a few rows to the driver)."""
    rows = dictionary.groupBy("column_name").count().collect()
    return {r["column_name"]: int(r["count"]) for r in rows}


def apply_dictionary(df: DataFrame, dictionary: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add the index column ``mapping[c]`` (int) for each label column ``c``.

    Labels compare exactly; a label missing from the dictionary gets a null index.
    """
    out = df
    for column, index_name in mapping.items():
        part = dictionary.filter(F.col("column_name") == F.lit(column)).select(
            F.col("label").alias(f"__label_{index_name}"),
            F.col("label_index").alias(index_name),
        )
        out = out.join(part, out[column].cast("string") == part[f"__label_{index_name}"], "left")
        out = out.drop(f"__label_{index_name}")
    return out


def index_categories(df: DataFrame, mapping: dict[str, str],
                     dictionary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Frequency-rank indices learned on the whole of ``df``; returns (indexed, dictionary)."""
    dictionary = build_dictionary(df, list(mapping)) if dictionary is None else dictionary
    return apply_dictionary(df, dictionary, mapping), dictionary


def one_hot_array(index_col: str, n_labels: int) -> F.Column:
    """One-hot list of ``n_labels - 1`` doubles; the last-ranked label is all zeros."""
    slots = n_labels - 1
    if slots <= 0:
        return F.array().cast("array<double>")
    # A window on a constant list with a single 1; lists grow with the labels, so each is copied as a whole.
    zeros = F.array_repeat(F.lit(0.0), slots)
    around = F.concat(zeros, F.array(F.lit(1.0)), zeros)
    return F.slice(around, F.lit(slots + 1) - F.coalesce(F.col(index_col), F.lit(slots)), F.lit(slots))


def label_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Folded forms (trimmed, lower-cased) that cover two or more stored labels.

    ``(column_name, folded, n_labels, n_rows)``: how many distinct stored labels
    fold together and how many rows carry any of them.
    """
    counts = label_counts(df, columns).filter(F.col("label").isNotNull())
    return (
        counts.withColumn("folded", fold_label(F.col("label")))
        .groupBy("column_name", "folded")
        .agg(F.count(F.lit(1)).alias("n_labels"), F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_labels") >= 2)
        .select("column_name", "folded", F.col("n_labels").cast("bigint"),
                F.col("n_rows").cast("bigint"))
    )


def cardinality_estimate(df: DataFrame, columns: list[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null labels per column.

    One pass with mergeable sketches; no exact distinct set is built.
    """
    stacked = _stacked_labels(df, columns)
    return stacked.groupBy("column_name").agg(
        F.approx_count_distinct("label", rsd).cast("bigint").alias("approx_labels")
    )
