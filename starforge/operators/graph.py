"""Connected components by contraction.

Each round every node points to the smallest of its neighbours and itself.  Pointers are followed
to their ends, which become the nodes of the next round; links within one of them are dropped and
parallel links merged.  At least half of the nodes that still have links go every two rounds, so
both the number of rounds and the links left shrink fast, whatever the shape of the graph.  Intermediate
tables are written, so the plan does not grow and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id of each node's component.

    ``nodes`` has a ``node`` column, ``edges`` has ``src`` and ``dst`` (undirected, both in
    ``nodes``); node ids are comparable (numbers).
    """
    labels = stored(nodes.select("node").distinct().withColumn("component", F.col("node")), "labels")
    links = stored(edges.select("src", "dst").where("src != dst").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        ends = _followed(stored(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("end"))
                                     .select("node", F.least("node", "end").alias("end")), "pointers"))
        links = stored(
            links.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst").where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
        labels = stored(labels.join(ends.toDF("component", "end"), "component", "left")
                             .select("node", F.coalesce("end", "component").alias("component")), "labels")
    return labels


def merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups`` (node, component) after adding ``edges`` (src, dst), whose nodes may be new.

    Works on one node for each group that an edge touches, whatever the size of the groups.
    """
    named = edges.select("src", "dst").join(groups.toDF("src", "a"), "src", "left").join(groups.toDF("dst", "b"), "dst", "left") \
        .select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst"))
    named = stored(named.where("src != dst").distinct(), "links")
    merged = connected_components(named.select(F.explode(F.array("src", "dst")).alias("node")), named)
    known = groups.join(merged.toDF("component", "_to"), "component", "left").select("node", F.coalesce("_to", "component").alias("component"))
    return known.unionByName(merged.join(groups, "node", "left_anti"))


def _followed(pointers: DataFrame) -> DataFrame:
    """``pointers`` (node, end) with every end replaced by where it leads to in the end."""
    while True:
        ahead = pointers.toDF("end", "further")
        pointers = stored(pointers.join(ahead, "end").select("node", F.col("further").alias("end"), (F.col("further") != F.col("end")).alias("moved")), "pointers")
        if pointers.where("moved").isEmpty():
            return pointers.select("node", "end")
        pointers = pointers.select("node", "end")
