"""The usual range of each column, learned from quantile sketches that can be merged.

A sketch is a small summary of any number of values. Sketches of two tables together say the
same as one of both, so a range can be kept up to date without reading old tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import nan_to_null

#: Size of a sketch: the share of values below a bound is then off by 0.0002 at most, with 99% certainty.
SKETCH_SIZE = 32_768


def sketch_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name`` and ``sketch`` of the present values of each column, in one pass; NaN is missing."""
    sketches = df.agg(*[F.kll_sketch_agg_double(nan_to_null(F.col(c).cast("double")), SKETCH_SIZE).alias(c)
                        for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in columns])
    return sketches.select(F.explode(pairs).alias("e")).select("e.*")


def merge_sketches(a: DataFrame, b: DataFrame) -> DataFrame:
    """The sketches of two tables as those of both together."""
    return a.unionByName(b).groupBy("column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))


def learned_ranges(sketches: DataFrame, outside: float = 0.001) -> DataFrame:
    """``column_name``, ``lower`` and ``upper``: a share of ``outside`` lies beyond either bound.

    Both are values of the column; they are null where it has none.
    """
    bound = lambda share: F.when(F.kll_sketch_get_n_double("sketch") > 0,
                                 F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    return sketches.select("column_name", bound(outside).alias("lower"), bound(1 - outside).alias("upper"))


def count_outside(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ranges with the number of present values in ``df`` (``n_changes``) and of those outside."""
    known = ranges.collect()  # one row for each column
    value = {r["column_name"]: nan_to_null(F.col(r["column_name"]).cast("double")) for r in known}
    beyond = lambda r: (value[r["column_name"]] < F.lit(r["lower"])) | (value[r["column_name"]] > F.lit(r["upper"]))
    counts = df.agg(*[F.count(value[r["column_name"]]).alias(f"n{i}") for i, r in enumerate(known)],
                    *[F.count_if(beyond(r)).alias(f"o{i}") for i, r in enumerate(known)])
    rows = F.array(*[F.struct(
        F.lit(r["column_name"]).alias("column_name"), F.lit(r["lower"]).cast("double").alias("lower"),
        F.lit(r["upper"]).cast("double").alias("upper"), F.col(f"n{i}").alias("n_changes"),
        F.col(f"o{i}").alias("n_outside")) for i, r in enumerate(known)])
    return counts.select(F.explode(rows).alias("e")).select("e.*")
