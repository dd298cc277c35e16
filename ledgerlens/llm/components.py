"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node, component (smallest node reachable) for every node in `links` (a, b).

    Every round gives a node the smallest label among its neighbours and then
    follows that label to the label's own label, so long chains shrink fast.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        moved = written(lower.join(target, "low", "left").select(
            "node", F.least("low", "jump").alias("component"), (F.least("low", "jump") < F.col("component")).alias("changed")), "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
