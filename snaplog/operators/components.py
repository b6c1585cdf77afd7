"""Connected components of an edge list, by min-label propagation with pointer jumping.

Every node starts with its own label.  Each round a node takes the least
label among itself and its neighbours and tells it to its former label, then
takes the label of its label (pointer jumping).  So whole groups join at once,
and chains of labels shorten geometrically; rounds end when no label changes.
Labels only ever point to nodes of the same component, and at the fixed point
every node carries its component's least node.

Each round is a few joins and aggregates.  Labels are stored and read back each
round: plans stay short, and Spark knows how large the labels are.  An estimate
carried over from round to round would double its digits each time, until it
fills the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplog.session import store


def connected_components(nodes: DataFrame, edges: DataFrame, label_col: str = "label") -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, label)``; label is the least node id in its component.

    Node ids must be comparable (strings compare by code point).  Edges are
    treated as undirected.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = store(both.where(F.col("src") != F.col("dst")).distinct())
    labels = store(nodes.select("node").distinct().withColumn(label_col, F.col("node")))
    while True:
        offered = both.join(labels.select(F.col("node").alias("src"), F.col(label_col).alias("_offer")), "src").select(
            F.col("dst").alias("node"), "_offer")
        best = offered.groupBy("node").agg(F.min("_offer").alias("_offer"))
        spread = labels.withColumnRenamed(label_col, "_old").join(best, "node", "left").select(
            "node", "_old", F.least("_old", F.coalesce("_offer", "_old")).alias(label_col))
        told = spread.select(F.explode(F.array_distinct(F.array("node", "_old"))).alias("_via"), F.col(label_col).alias("_hop"))
        hop = told.groupBy("_via").agg(F.min("_hop").alias("_hop"))
        updated = store(spread.join(hop, spread[label_col] == hop["_via"], "left").select(
            "node", F.least(label_col, "_hop").alias(label_col)))
        changed = updated.join(labels.withColumnRenamed(label_col, "_old"), "node").where(
            F.col(label_col) != F.col("_old")).limit(1).count()
        labels = updated
        if not changed:
            return labels
