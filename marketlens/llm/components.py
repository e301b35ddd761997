"""Connected components of a table of links, by randomised contraction.

In each round every node joins its neighbour of the lowest random rank, unless
its own rank is lower, and the links are redrawn between the groups so formed. A
fixed share of the nodes goes in each round whatever the shape of the graph, so a
long chain takes a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def _rank(node: str, turn: int) -> Column:
    """A random order of the nodes, another one in each round."""
    return F.xxhash64(node, F.lit(turn))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each node in the links ``a``, ``b``.

    ``component`` is one of the nodes of the component. Links hold in both
    directions; repeated links and links of a node to itself change nothing, links
    with a null end are left out, and no links give an empty result.
    """
    links = links.where("a is not null and b is not null")
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    members, turn = None, 0
    while members is None or not both.isEmpty():
        lowest = F.min(F.struct(_rank("b", turn).alias("rank"), F.col("b").alias("node")))
        leaders = cut_lineage(both.groupBy("a").agg(lowest.alias("best")).select(
            F.col("a").alias("node"),
            F.when(F.col("best.rank") < _rank("a", turn), F.col("best.node")).otherwise(F.col("a"))
            .alias("leader")), "leaders")
        if members is None:
            members = leaders.withColumnRenamed("leader", "component")
        else:
            moved = leaders.select(F.col("node").alias("component"), "leader")
            members = members.join(moved, "component", "left").select(
                "node", F.coalesce("leader", "component").alias("component"))
        of_a = leaders.select(F.col("node").alias("a"), F.col("leader").alias("leader_a"))
        of_b = leaders.select(F.col("node").alias("b"), F.col("leader").alias("leader_b"))
        both = cut_lineage(
            both.join(of_a, "a").join(of_b, "b").where("leader_a != leader_b")
            .select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")).distinct(), "links")
        turn += 1
    return members
