"""Running totals within a few large groups, computed by all tasks together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def running_totals(df: DataFrame, group: str, order: list[Column],
                   totals: dict[str, str]) -> DataFrame:
    """Add for each entry of ``totals`` a column: the sum of another one up to and including the row.

    Rows of a ``group`` are added up in ``order``, which must leave no ties. A
    distributed sort cuts the groups into ordered parts, each part is added up by
    itself, and the sums of earlier parts come from a table of one row per group and part.
    """
    placed = cut_lineage(df.repartitionByRange(F.col(group), *order)
                         .withColumn("__part", F.spark_partition_id()), "ordered")
    earlier = (Window.partitionBy(group).orderBy("__part")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy(group, "__part").agg(
        *(F.sum(summed).alias(f"__{name}") for name, summed in totals.items())).select(
        group, "__part",
        *(F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}") for name in totals))
    so_far = (Window.partitionBy(group, "__part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.join(F.broadcast(parts), [group, "__part"]).select(
        *df.columns, *((F.sum(summed).over(so_far) + F.col(f"__{name}")).alias(name)
                       for name, summed in totals.items()))
