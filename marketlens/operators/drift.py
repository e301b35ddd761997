"""How far the values of two tables have drifted apart, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import nan_to_null
from marketlens.operators.running_totals import running_totals
from marketlens.session import cut_lineage


def _cells(df: DataFrame, features: list[str], in_before: int) -> DataFrame:
    entries = F.array(*(F.struct(F.lit(f).alias("feature"),
                                 nan_to_null(F.col(f).cast("double")).alias("value"))
                        for f in features))
    return df.select(F.explode(entries).alias("e")).select(
        "e.*", F.lit(in_before).alias("before"), F.lit(1 - in_before).alias("after"))


def distribution_drift(before: DataFrame, after: DataFrame, features: list[str]) -> DataFrame:
    """``feature``, missing_before, missing_after and distance for each numeric column.

    The missing columns are shares of all rows; null and NaN are missing. distance is
    the largest difference between the two shares of present values up to any value
    (Kolmogorov-Smirnov), null where a table has none. Equal values are counted
    before anything is sorted, so frequent ones weigh no more than rare ones.
    """
    counts = cut_lineage(
        _cells(before, features, 1).union(_cells(after, features, 0)).groupBy("feature", "value")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after")), "value_counts")
    present = lambda side: F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0))
    totals = counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"all_{side}") for side in ("before", "after")),
        *(present(side).alias(f"present_{side}") for side in ("before", "after")))
    reached = running_totals(counts.where("value is not null"), "feature", [F.asc("value")],
                             {"up_to_before": "before", "up_to_after": "after"})
    share = lambda side: F.try_divide(f"up_to_{side}", f"present_{side}")
    farthest = reached.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.abs(share("before") - share("after"))).alias("distance"))
    missing = lambda side: F.try_divide(F.col(f"all_{side}") - F.col(f"present_{side}"), f"all_{side}")
    return totals.join(farthest, "feature", "left").select(
        "feature", missing("before").alias("missing_before"), missing("after").alias("missing_after"),
        "distance")
